"""Phrase mining against plain Python."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from jobscope.llm.collocations import Summary, mine_phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, words int"


def expected(rows, min_count: int, most: int) -> list[tuple]:
    count, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                count.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in count.items() if a >= min_count and len(key[1]) > 1}
    longer = collections.Counter()
    for (lang, p), a in phrases.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, p[i : i + k]] = max(longer[lang, p[i : i + k]], a)
    found = []
    for (lang, p), a in phrases.items():
        if 100 * longer[lang, p] < 80 * a:
            cuts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // sum(cut), k) for k, cut in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(p).encode(), *cuts[k]))
    rank, rows = collections.Counter(), []
    for lang, score, a, p, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            rows.append((lang, rank[lang], p.decode(), -a, left, right, total[lang], -score))
    return rows


def test_phrases(spark):
    """Made-up word lists with ties, odd white space, other scripts, null languages and repeated rows."""
    rng = random.Random(3)
    vocabulary = ["New", "york", "Größe", "東京", "a", "b", "c", "it's", "\x01", "#"]
    word = lambda: rng.choices(vocabulary, range(10, 0, -1))[0]
    texts = ["".join(word() + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " . "]) for _ in range(300)) for _ in range(30)]
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts] + [(None, "en"), ("", None), ("x" * 5000, "fr"), (" \t\n", "es")]
    rows += rows[:3]
    docs = spark.createDataFrame([(i, *row, 1, "p", 2) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = sorted(map(tuple, mine_phrases(docs, min_count=12, most=40).collect()))
    assert found == sorted(expected(rows, 12, 40)) != []
    assert mine_phrases(docs.where("false")).count() == 0


def test_summary_keeps_every_frequent_key():
    """Far more distinct keys than counters, and some keys spread over all merged summaries."""
    rng = np.random.default_rng(4)
    summary, count = Summary(wanted=20), collections.Counter()
    for _ in range(60):
        keys, n = np.unique(np.r_[rng.integers(1 << 31, size=20_000), rng.integers(50, size=30)].astype(np.uint32), return_counts=True)
        summary.add(keys, n.astype(np.uint32))
        count.update(dict(zip(keys.tolist(), n.tolist(), strict=True)))
    found = set(summary.frequent().tolist())
    assert {k for k, n in count.items() if n >= 20} <= found
    assert len(summary.parts[0][0]) <= 2 * summary.mass // 20 + 1 < len(count)

"""Operators whose results follow from the texts alone, against plain Python."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from jobscope.llm.chosen_path import near_duplicates
from jobscope.llm.fingerprints import fingerprint, likeness, with_next
from jobscope.llm.line_index import CuckooFilter, LineIndex, drop_frequent_lines
from jobscope.llm.passages import drop_repeated_units
from jobscope.llm.quality import judge_quality
from jobscope.llm.repeats import remove_repeats

from .conftest import sentence

WORD = r"[^\x20\x09-\x0D]+"


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts(docs, texts):
    found = by_id(judge_quality(docs))
    for i, text in texts:
        words = re.findall(WORD, text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (row.base_failed and row.kept)


def test_quality_of_texts_without_common_words(spark):
    """Made-up prose, a fifth of it common words, and a long list of keywords in the same letters."""
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.22 else sentence(rng, 1, "thofandi") for _ in range(200))
    rows = [(i, prose(), "en") for i in range(40)] + [(40, sentence(rng, 250, "thofandi"), "en")]
    found = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r.kept] == [40]
    assert not found[40].base_failed and found[40].class_distance < 0.27


def test_quality_judges_both_distances_against_one_language(spark):
    """The keywords must fail also if there are texts in a language of quite other words, made up here."""
    rng = random.Random(6)
    prose = lambda common: " ".join(rng.choice(common) if rng.random() < 0.22 else sentence(rng, 1, "thofandi") for _ in range(200))
    rows = [(i, prose(["the", "of", "and", "to", "in"]), "en") for i in range(40)] + [(40, sentence(rng, 250, "thofandi"), "en")]
    rows += [(i, prose(["ja", "og", "det", "som"]), "xx") for i in range(41, 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [i for i, r in by_id(judge_quality(docs)).items() if not r.kept] == [40]
    unknown = by_id(judge_quality(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")))
    assert all(r.kept and r.word_distance is None for r in unknown.values())


def test_fingerprints(docs, texts):
    found = by_id(fingerprint(docs))
    same = collections.defaultdict(set)
    for i, text in texts:
        same[text or ""].add(found[i].fingerprint)
    assert all(len(x) == 1 for x in same.values())
    rows = by_id(with_next(fingerprint(docs), ["text", "hashes"]).withColumn("own", likeness("hashes", "hashes")))
    order = sorted(texts, reverse=True)
    assert all(rows[i].next_text == (order[(k + 1) % len(order)][1] or "") and rows[i].own == 1 for k, (i, _) in enumerate(order))


def test_frequent_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    count = collections.Counter(k for _, t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    found = by_id(drop_frequent_lines(docs, min_docs=10))
    for i, text in texts:
        assert found[i].text == "\n".join(x for x in (text or "").split("\n") if count[key(x)] < 10)
    assert sum(r.n_dropped for r in found.values()) == 24  # the footer and the passage of twelve texts


def test_line_index_is_reversible(docs):
    first, rest = docs.where("doc_id < 20"), docs.where("doc_id >= 20")
    state = lambda index: sorted(index.counts.collect())
    both = LineIndex(min_docs=5).insert(docs)
    less = both.delete(first)
    assert state(less) == state(LineIndex(min_docs=5).insert(rest))
    assert state(less.insert(first)) == state(both)
    lines = lambda index, mb: sorted((r.doc_id, r.line) for r in index.frequent_lines(docs, most_mb=mb).collect())
    assert lines(less, 64) == lines(less, -1) != []


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, (3000, 2))
    own = CuckooFilter.sized(2000)
    assert own.add(keys[:2000]) and own.holds(keys[:2000]).all() and own.holds(keys[2000:]).mean() < 0.01
    own.remove(keys[:1000])
    assert own.holds(keys[1000:2000]).all() and own.holds(keys[:1000]).mean() < 0.01


def test_repeated_units(docs, texts):
    found, seen = by_id(drop_repeated_units(docs)), set()
    for i, text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = tuple(line.encode().lower().split())
            if len(words) < 10 or words not in seen:
                kept.append(line)
            if len(words) >= 10:
                seen.add(words)
        assert found[i].text == "\n".join(kept)
        assert found[i].n_dropped == len(found[i].removed)


def test_repeated_passages_of_short_lines(spark):
    """Made-up verse, a paragraph broken elsewhere, Chinese text, and a text that repeats itself."""
    verse = "one two three\nfour five\n\nsix seven eight\nnine ten eleven\ntwelve"
    wrapped = "a b c d e f\ng h i j k l m"
    chinese = "天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往"
    found = [
        (1, f"start\n{verse}\nend", f"start\n{verse}\nend"), (2, f"other\n{verse}\nlast", "other\nlast"),
        (3, f"x\n\n{wrapped}\n\ny", f"x\n\n{wrapped}\n\ny"), (4, "z\n\na b c\nd e f g h i\nj k l m\n\nw", "z\n\n\nw"),
        (5, chinese, chinese), (6, f"{chinese}\nnew", "new"),
        (7, "\n".join(["la la"] * 30), "\n".join(["la la"] * 5)), (8, "four five\nsix seven eight\nthirteen", "four five\nsix seven eight\nthirteen"),
    ]
    kept = by_id(drop_repeated_units(spark.createDataFrame([x[:2] for x in found], "doc_id long, text string")))
    assert {i: kept[i].text for i in kept} == {i: text for i, _, text in found}
    assert all(r.n_dropped == len(r.removed) for r in kept.values())


def check_repeated_strings(docs, texts):
    found, seen = by_id(remove_repeats(docs)), set()
    for i, text in texts:
        raw = (text or "").encode()
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, x in enumerate(own) if x in seen for j in range(50)}
        seen.update(own)
        assert found[i].kept == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert found[i].n_removed == len(gone) == sum(x.length for x in found[i].removed)


def test_repeated_strings(docs, texts):
    check_repeated_strings(docs, texts)


def test_repeated_strings_in_texts_that_repeat_themselves(spark):
    """Words said over and over, and passages that a later text holds several times, whole or in part."""
    rng = random.Random(8)
    found = ["At " * 22, "At " * 200, "x" * 60, "x" * 400 + "y", "ab" * 40, "b" + "ab" * 90 + "c"]
    for _ in range(40):
        passage = sentence(rng, 30)[:90]
        block = sentence(rng, 4) + passage + sentence(rng, 4)
        found += [sentence(rng, 5) + passage[:60] + sentence(rng, 5), block + block, block + sentence(rng, 9) + block]
        phrase = sentence(rng, rng.randint(1, 5)) + " "
        found += [phrase * rng.randint(3, 9), sentence(rng, 3) + phrase * rng.randint(5, 30)]
    texts = list(enumerate(found))
    check_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = re.findall(WORD.encode(), (text or "").encode().lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = by_id(near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(found[i].n_shingles == len(s) and found[i].kept == (group[i] == i) for i, s in sets.items())


def test_empty_and_repeated_rows(no_docs, repeated_docs):
    for operator in (judge_quality, fingerprint, drop_frequent_lines, drop_repeated_units, remove_repeats, near_duplicates):
        assert operator(no_docs).count() == 0
        rows = operator(repeated_docs).collect()
        assert len(rows) == 4 and len({str(r) for r in rows if r.doc_id == 1}) == 1


def test_repeated_passages_inside_lines(spark):
    """A made-up passage that starts and ends in mid-line, between other sentences."""
    passage = "The red fox ran over the old bridge. It met no one there! Was the mill still open, or had all of them left?"
    found = [(1, f"First words here. {passage} Last words."), (2, f"Something else.  {passage} More text\nnext line"), (3, passage.upper()), (4, None)]
    kept = by_id(drop_repeated_units(spark.createDataFrame(found, "doc_id long, text string")))
    assert {i: r.text for i, r in kept.items()} == {1: found[0][1], 2: "Something else.  More text\nnext line", 3: "", 4: ""}
    assert [(x.start, x.length, x.first_doc_id) for x in kept[2].removed] == [(17, len(passage) + 1, 1)]
    assert [kept[i].n_removed for i in (1, 2, 3)] == [0, len(passage) + 1, len(passage)]

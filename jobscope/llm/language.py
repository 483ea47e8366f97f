"""Language identification of words and documents by a linear-chain conditional random field.

Each word's features are its character n-grams, its affixes (n-grams that
touch the gap beside the word) and its entry in a lexicon learned from the
training texts.  Learned transitions tie neighbouring words, so the marginals
of the forward-backward algorithm label words in text that switches between
languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.letters import Words, mixed, ngram_buckets, read_words, word_hashes
from jobscope.llm.shared import map_texts, texts_of

UNDETERMINED = "und"
_GRAM_BITS, _WORD_BITS, _BLOCK = 16, 17, 32


class LanguageModel(NamedTuple):
    """Weights of a trained field; about 3 MB for four languages, whatever it was trained on."""

    languages: list[str]
    grams: np.ndarray  # bucket x language
    lexicon: np.ndarray  # bucket x language; 0 for words that training rarely met
    transitions: np.ndarray  # language x next language


def marginals(scores: np.ndarray, sequence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of each transition.

    ``sequence`` numbers the sequence of each word, in order.  Words are dealt
    to blocks of fixed length; each block's product of transition matrices
    carries the messages between blocks, so a very long text takes hardly
    longer than as many short ones.
    """
    n, k = scores.shape
    step = np.exp(transitions - transitions.max()).astype(scores.dtype)
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    first = np.r_[True, sequence[1:] != sequence[:-1]]
    begin = np.flatnonzero(first)
    place = np.arange(n) - np.repeat(begin, np.diff(np.r_[begin, n]))
    head = np.flatnonzero(place % _BLOCK == 0)
    block = np.cumsum(place % _BLOCK == 0) - 1
    grid = np.ones((_BLOCK, len(head), k), scores.dtype)
    grid[place % _BLOCK, block] = emit
    real = np.zeros((_BLOCK, len(head), 1), bool)
    real[place % _BLOCK, block] = True
    order = place[head] // _BLOCK
    product = np.tile(np.eye(k, dtype=scores.dtype), (len(head), 1, 1))
    for t in range(_BLOCK):  # message into a block -> message out of it
        ended = np.flatnonzero(~real[t, :, 0])
        kept = product[ended]
        product = (product.reshape(-1, k) @ step).reshape(-1, k, k)
        if not t:
            product[order == 0] = 1  # no transition leads to a sequence's first word
        product *= grid[t][:, None, :]
        product[ended] = kept
        if t % 4 == 3:
            product /= product.sum(axis=(1, 2), keepdims=True)
    into, back = (np.full((len(head), k), 1 / k, scores.dtype) for _ in range(2))
    by_order = np.argsort(order, kind="stable")
    edges = np.searchsorted(order[by_order], np.arange(order.max(initial=0) + 2))
    for i in range(1, len(edges) - 1):
        at = by_order[edges[i] : edges[i + 1]]
        out = np.einsum("bi,bij->bj", into[at - 1], product[at - 1])
        into[at] = out / out.sum(axis=1, keepdims=True)
    for i in range(len(edges) - 2, 0, -1):
        at = by_order[edges[i] : edges[i + 1]]
        out = np.einsum("bij,bj->bi", product[at], back[at])
        back[at - 1] = out / out.sum(axis=1, keepdims=True)
    ahead, behind = np.empty_like(grid), np.empty_like(grid)
    message = into
    for t in range(_BLOCK):
        message = message @ step
        if not t:
            message[order == 0] = 1
        message *= grid[t]
        message /= message.sum(axis=1, keepdims=True)
        ahead[t] = message
    message = back
    for t in range(_BLOCK - 1, -1, -1):
        behind[t] = message
        new = (grid[t] * message) @ step.T
        message = np.where(real[t], new / new.sum(axis=1, keepdims=True), message)
    a, b = ahead[place % _BLOCK, block], behind[place % _BLOCK, block]
    both = a * b
    both /= both.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first)
    pair = a[inner - 1, :, None] * step * (emit[inner] * b[inner])[:, None, :]
    return both, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _scores(words: Words, grams: np.ndarray, starts: np.ndarray, lexical: np.ndarray, model: LanguageModel) -> np.ndarray:
    per_letter = np.take(model.grams, grams[:, 0], axis=0)
    for i in range(1, grams.shape[1]):
        per_letter += np.take(model.grams, grams[:, i], axis=0)
    return np.add.reduceat(per_letter, starts, axis=0) + np.take(model.lexicon, lexical, axis=0)


def fit_language_model(texts: list[str], langs: list[str], rounds: int = 6, joined: int = 4, rate: float = 0.15, seed: int = 0) -> LanguageModel:
    """Fit the field to texts of known language by gradient ascent on the likelihood.

    ``joined`` texts at a time, in random order, form one training sequence,
    so that transitions between languages are learned too.
    """
    languages = sorted(set(langs))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << _GRAM_BITS, k)), np.zeros((1 << _WORD_BITS, k)), np.zeros((k, k)))
    known = np.bincount(mixed(word_hashes(read_words(texts)), _WORD_BITS), minlength=1 << _WORD_BITS) >= 3 if texts else None
    label_of = np.array([languages.index(x) for x in langs])
    squares = [np.full_like(x, 1e-6) for x in model[1:]]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 16 * joined):
            part = order[at : at + 16 * joined]
            words = read_words([texts[i] for i in part])
            if not len(words.start):
                continue
            grams, starts = ngram_buckets(words, _GRAM_BITS)
            lexical = mixed(word_hashes(words), _WORD_BITS)
            sequence = words.text // joined
            truth = label_of[part][words.text]
            found, moves = marginals(_scores(words, grams, starts, lexical, model), sequence, model.transitions)
            wrong = -found
            wrong[np.arange(len(truth)), truth] += 1
            same = sequence[1:] == sequence[:-1]
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[:-1][same], truth[1:][same]), 1)
            by_letter = np.repeat(wrong, words.end - words.start, axis=0)
            steps = [np.zeros_like(x) for x in model[1:]]
            for j in range(k):
                for i in range(grams.shape[1]):
                    steps[0][:, j] += np.bincount(grams[:, i], by_letter[:, j], 1 << _GRAM_BITS)
                steps[1][:, j] = np.bincount(lexical, wrong[:, j], 1 << _WORD_BITS) * known
            steps[2] = seen - moves
            for weights, square, up in zip(model[1:], squares, steps, strict=True):
                up -= 1e-3 * weights
                square += up * up
                weights += rate * up / np.sqrt(square)
    return LanguageModel(languages, model.grams.astype(np.float32), model.lexicon.astype(np.float32), model.transitions)


def sample_rows(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label``, chosen by a hash of ``doc_id``; all rows where there are fewer."""
    counts = rows.groupBy(label).count().collect()  # one row for each language or class
    share = F.lit(0)
    for row in counts:
        share = F.when(F.col(label) == row[label], F.lit(int(min(1.0, most / row["count"]) * (1 << 20)))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)


def train_language_model(docs: DataFrame, usable: Column | None = None, docs_per_language: int = 250) -> LanguageModel:
    """Fit a model to a bounded sample of ``docs``: about ``docs_per_language`` texts of each value of ``lang``.

    Only rows with a text, a ``lang`` and ``usable`` true take part.  Without
    any such row the model knows no language and calls every text
    undetermined.
    """
    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.lit(True) if usable is None else usable))
    sample = sample_rows(rows.select("doc_id", "text", "lang"), "lang", docs_per_language).orderBy("doc_id", "text", "lang").collect()
    return fit_language_model([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, whole: bool = False) -> DataFrame:
    """Label every word of every text and sum the labels up by document.

    Columns: ``doc_id``; ``lang_pred``, the language with the largest share of
    the words' probability (the first in order on a tie), ``und`` for a text
    that is null or has no letter; ``score``, that share (0 for ``und``);
    ``n_words``; ``runs``, the text's stretches of one language as
    ``(first_word, n_words, lang)``.  One row for each row of ``docs``;
    ``whole`` adds that row as ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch) -> list:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        n, k = batch.num_rows, len(model.languages)
        words = read_words(batch.column(1).to_pylist())
        count = np.bincount(words.text, minlength=n)
        best, score, runs = np.full(n, k), np.zeros(n), [[] for _ in range(n)]
        if k and len(words.start):
            grams, starts = ngram_buckets(words, _GRAM_BITS)
            found, _ = marginals(_scores(words, grams, starts, mixed(word_hashes(words), _WORD_BITS), model), words.text, model.transitions)
            share = np.stack([np.bincount(words.text, found[:, j], n) for j in range(k)], axis=1) / np.maximum(count, 1)[:, None]
            best, score = np.where(count > 0, share.argmax(axis=1), k), np.clip(share.max(axis=1), 0, 1)
            own = found.argmax(axis=1)
            turn = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (words.text[1:] != words.text[:-1])]))
            begin = np.cumsum(count) - count
            for i, length in zip(turn.tolist(), np.diff(np.concatenate([turn, [len(own)]])).tolist(), strict=True):
                runs[words.text[i]].append({"first_word": i - int(begin[words.text[i]]), "n_words": length, "lang": names[own[i]]})
        run = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())]))
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array(count, pa.int64()), pa.array(runs, run)]

    schema = "lang_pred string, score double, n_words long, runs array<struct<first_word: long, n_words: long, lang: string>>"
    # The arrays of a slice take about 100 times as much memory as its text.
    return map_texts(texts_of(docs, whole), label, schema, most=1 << 18)

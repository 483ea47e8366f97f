"""Phrases whose words occur together more often than their parts would suggest.

Counting every n-gram of a large corpus exactly would need a counter for each
of them, though few are frequent.  So the n-grams are dealt to parts by their
hashes, and each part keeps a Misra-Gries summary: when it holds more counters
than twice its mass over the wanted count, all counters are lowered and empty
ones go.  Summaries of text slices merge by adding counters.  As a part's
counters are never lowered by the wanted count or more in all, each n-gram
that occurs so often keeps one.  A second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.letters import Words, word_hashes
from jobscope.llm.shared import forget, groups_of, stored

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
#: A-Z in lower case, all that separates pieces as a line break, a tab as a space.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_SLICE = 1 << 21
_ROW = 256  # hashes in a row at most, so that Arrow batches stay small


class Grams(NamedTuple):
    """All n-grams of a slice of texts."""

    letters: np.ndarray  # the folded texts, with single spaces between the words of a piece
    start: np.ndarray  # of each word, in ``letters``
    end: np.ndarray
    text: np.ndarray  # the text that each word is in
    first: np.ndarray  # each n-gram's first word
    words: np.ndarray  # how many words it has
    hashes: np.ndarray  # of its language and words


def read_grams(texts: list[str], langs: list[str], longest: int) -> Grams:
    raw = [t.encode() for t in texts]
    letters = np.frombuffer(b"\n".join([*raw, b""]).translate(_FOLD), np.uint8)
    blank = letters == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    ends = np.cumsum(keep)[np.cumsum([len(t) + 1 for t in raw]) - 1]
    letters = letters[keep]
    inside = np.concatenate([[False], (letters != 32) & (letters != 10), [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = turns[::2], turns[1::2]
    text = np.searchsorted(ends, start, "right")
    known = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    own = word_hashes(Words(letters, start, end, start))
    total = (np.array([known[lang] for lang in langs], np.uint64)[text] ^ own) * _MIX
    total ^= total >> np.uint64(32)
    follows = (start[1:] - end[:-1] == 1) & (letters[end[:-1]] == 32)
    at, firsts, sizes, hashes = np.arange(len(start)), [], [], []
    for size in range(1, longest + 1):
        if size > 1:
            on = np.flatnonzero(at + size - 1 < len(start))
            on = on[follows[at[on] + size - 2]]
            at, total = at[on], (total[on] * np.uint64(31) + own[at[on] + size - 1]) * _MIX
            total ^= total >> np.uint64(32)
        firsts.append(at), sizes.append(np.full(len(at), size, np.int64)), hashes.append(total)
    return Grams(letters, start, end, text, *map(np.concatenate, (firsts, sizes, hashes)))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit keys in order, and the sums of their counts, at most 2**32 - 1."""
    both = np.sort((keys.astype(np.uint64) << np.uint64(32)) | counts)
    keys = (both >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(both & _LOW, first) if len(first) else both
    return keys[first], np.minimum(sums, _LOW).astype(np.uint32)


class Summary:
    """A Misra-Gries summary of keys; every key that was added ``wanted`` times or more survives."""

    def __init__(self, wanted: int):
        self.wanted, self.lowered, self.mass, self.waiting = wanted, 0, 0, 0
        self.parts = [(np.zeros(0, np.uint32), np.zeros(0, np.uint32))]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary into this one."""
        self.parts.append((keys, counts))
        self.mass += int(counts.sum(dtype=np.int64))
        self.waiting += len(keys)
        if self.waiting > max(1 << 18, len(self.parts[0][0])):
            self.settle()

    def settle(self) -> None:
        keys, counts = merged(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))
        room = 2 * self.mass // self.wanted + 1
        if len(keys) > room:
            least = int(np.partition(counts, len(counts) - room - 1)[len(counts) - room - 1])
            least = min(least, self.wanted - 1 - self.lowered)
            self.lowered += least
            left = counts > least
            keys, counts = keys[left], counts[left] - np.uint32(least)
        self.parts, self.waiting = [(keys, counts)], 0

    def frequent(self) -> np.ndarray:
        """Keys that may have been added ``wanted`` times, all that were among them."""
        self.settle()
        keys, counts = self.parts[0]
        return keys[counts.astype(np.int64) + self.lowered >= self.wanted]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class Survivors(NamedTuple):
    """A Bloom filter of n-gram hashes, at most 64 MB; what it lets through in vain is counted and then dropped."""

    table: np.ndarray
    part_bits: int
    bits: int  # of the places within a part

    def places(self, part: np.ndarray, key: np.ndarray, probe: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B1, 0x85EBCA77)[probe])
        return (part << np.uint64(self.bits)) | (((key * odd) & _LOW) >> np.uint64(32 - self.bits))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may have survived."""
        on = np.arange(len(hashes))
        for probe in range(2):
            at = self.places(*split_hash(hashes[on], self.part_bits), probe)
            on = on[(self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        return on


def split_hash(hashes: np.ndarray, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each hash is in, and 32 more of its bits."""
    return hashes >> np.uint64(64 - part_bits), (hashes >> np.uint64(32 - part_bits)) & _LOW


def surviving_grams(rows: DataFrame, min_count: int, longest: int) -> Survivors:
    """Find the n-grams of ``rows`` (``text``, ``lang``) that may occur ``min_count`` times."""
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    part_bits = int(np.clip(np.ceil(np.log2(size / min_count / (1 << 19) + 1)), 6, 16))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=_SLICE):
            hashes = np.sort(read_grams(batch.column(0).to_pylist(), batch.column(1).to_pylist(), longest).hashes)
            if not len(hashes):
                continue
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            counts = np.diff(np.r_[first, len(hashes)]).astype(np.uint32)
            part, keys = split_hash(hashes[first], part_bits)
            begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            place = np.arange(len(part)) - np.repeat(begin, np.diff(np.r_[begin, len(part)]))
            cut = np.flatnonzero(place % _ROW == 0)
            offsets = np.r_[cut, len(part)]
            yield pa.RecordBatch.from_arrays([pa.array(part[cut].astype(np.int32)), _binary(keys.astype(np.uint32), offsets), _binary(counts, offsets)], ["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, summary = None, None

        def found() -> pa.RecordBatch:
            keys = summary.frequent()
            offsets = np.unique(np.r_[np.arange(0, len(keys), _ROW), len(keys)])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(offsets) - 1, own, np.int32)), _binary(keys, offsets)], ["part", "keys"])

        for batch in batches:
            parts = batch.column(0).to_numpy()
            edges = np.r_[np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]), len(parts)] if len(parts) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if parts[a] != own:
                    if summary:
                        yield found()
                    own, summary = int(parts[a]), Summary(min_count)
                summary.add(*(np.frombuffer(b"".join(batch.column(i).slice(a, b - a).to_pylist()), np.uint32) for i in (1, 2)))
        if summary:
            yield found()

    partial = rows.mapInArrow(summarise, "part int, keys binary, counts binary")
    dealt = partial.repartition("part").sortWithinPartitions("part")
    kept = stored(dealt.mapInArrow(merge, "part int, keys binary"), "frequent-grams")
    n = kept.agg(F.coalesce(F.sum(F.length("keys")), F.lit(0))).first()[0] // 4
    bits = int(np.clip(np.ceil(np.log2(16 * n + 1)) - part_bits, 3, 29 - part_bits))
    shape = Survivors(np.zeros(0, np.uint8), part_bits, bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = None, np.zeros(1 << bits, bool)
        marked = lambda: pa.RecordBatch.from_pydict({"part": pa.array([own], pa.int32()), "marks": [np.packbits(table, bitorder="little").tobytes()]})
        for batch in batches:
            for part, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if part != own:
                    if own is not None:
                        yield marked()
                    own, table = part, np.zeros(1 << bits, bool)
                for probe in range(2):
                    table[shape.places(np.uint64(0), np.frombuffer(keys, np.uint32).astype(np.uint64), probe)] = True
        if own is not None:
            yield marked()

    # One row for each part, 64 MB in all at most.
    marks = kept.repartition("part").sortWithinPartitions("part").mapInArrow(mark, "part int, marks binary")
    table = np.zeros(1 << (part_bits + bits - 3), np.uint8)
    for row in marks.toLocalIterator():
        table[row.part << (bits - 3) : (row.part + 1) << (bits - 3)] = np.frombuffer(row.marks, np.uint8)
    forget(kept)
    return shape._replace(table=table)


def count_grams(docs: DataFrame, min_count: int = 30, longest: int = 4) -> DataFrame:
    """Exact counts of all n-grams of up to ``longest`` words that occur ``min_count`` times or more in their language.

    Columns: ``lang`` (``und`` for null), ``phrase`` (words joined by spaces),
    ``words``, ``n``.  A row with an empty phrase and 0 words holds a
    language's number of words.  A null text has none.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    survivors = docs.sparkSession.sparkContext.broadcast(surviving_grams(rows, min_count, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=_SLICE):
            langs = batch.column(1).to_pylist()
            grams = read_grams(batch.column(0).to_pylist(), langs, longest)
            on = survivors.value.holds(grams.hashes)
            on = on[np.argsort(grams.hashes[on], kind="stable")]
            same = grams.hashes[on]
            first = np.flatnonzero(np.r_[True, same[1:] != same[:-1]]) if len(same) else np.zeros(0, np.int64)
            counts, one = np.diff(np.r_[first, len(same)]), on[first]
            begin, words = grams.start[grams.first[one]], grams.words[one]
            length = grams.end[grams.first[one] + words - 1] - begin
            offsets = np.r_[0, np.cumsum(length)]
            data = grams.letters[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]
            phrases = _binary(data, offsets).cast(pa.string())
            own = pa.array(langs, pa.string()).take(pa.array(grams.text[grams.first[one]]))
            yield pa.RecordBatch.from_arrays([own, phrases, pa.array(words.astype(np.int32)), pa.array(counts)], ["lang", "phrase", "words", "n"])
            total = np.bincount(grams.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(total)], ["lang", "phrase", "words", "n"])

    found = rows.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def mine_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, most: int = 2000, inside: int = 80) -> DataFrame:
    """The best phrases of each language.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    breaks; a phrase is two to ``longest`` neighbouring words of a piece that
    occur ``min_count`` times or more.  Cutting it in two gives parts that
    occur ``l`` and ``r`` times; its score is 2,000,000 ``a`` / (``l`` +
    ``r``), rounded down, by the cut where that is lowest (the first on a
    tie).  A phrase is left out if a longer one holds it and occurs at least
    ``inside`` percent as often.

    Columns: ``lang`` (``und`` for null), ``rank`` (from 1, by score, then
    ``a``, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's number of words), ``score``.  At most ``most`` rows a language.
    Null and empty texts add nothing; a row that is repeated counts again.
    """
    counts = stored(count_grams(docs, min_count, longest), "gram-counts")
    part = lambda words, start, length: F.array_join(F.slice(words, start, length), " ")
    split = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(split, F.lit(1), F.col("k")).alias("left"), part(split, F.col("k") + 1, F.col("words")).alias("right"))
    known = counts.where(F.col("words").between(1, longest - 1))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    exact: Column = F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    scored = cuts.withColumn("exact", exact).withColumn("score", F.expr("exact div (cast(l as decimal(20,0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    held = phrases.where("words > 2").select("lang", "a", F.explode(_parts_of(split, F.col("words"), part)).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = best.join(held, ["lang", "phrase"], "left").where(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {int(inside)}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", "n")
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def _parts_of(words: Column, size: Column, part) -> Column:
    """All shorter phrases of two words or more that a phrase holds."""
    lengths = F.sequence(F.lit(2), size - 1)
    return F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: part(words, i, k))))

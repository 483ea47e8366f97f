"""Remove byte strings that repeat across documents, by prefix doubling over selected positions.

A suffix array built by prefix doubling names every position by its first
byte, then by pairs of names at growing offsets, until names are unique or
long enough.  Names here are 64-bit hashes of such pairs, so tasks can double
them without talking to each other, and Spark compares names only at a few
stages:

1. the first ``_SEED`` bytes at selected positions.  Of the positions in a
   window of the wanted length the one with the smallest name is selected;
   equal windows select equal positions, so 1 position in 15 is enough.
   Positions with a unique name are finished: no string over them repeats.
2. the stretch of windows that share a selected name.  A stretch that
   occurs in an earlier document is removed as a whole.
3. for those stretches that differ from others with the same position name,
   first their halves on both sides of the position, then the single windows
   of the halves that occur in several documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import forget, groups_of, map_texts, stored, texts_of

_SEED = 24
#: Bytes of text named at once, so that the arrays stay in a core's cache.
_GROUP = 1 << 16
_PLACES = "doc_id long, name long, own long, first long, count long"
_ODD, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(11).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _pairs(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of the pairs of each position's name and that ``offset`` further on."""
    return _mixed(names[: len(names) - offset], names[offset:])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _ODD
    out += b
    out ^= out >> np.uint64(32)
    out *= _TURN
    return out


class Texts:
    """Several texts in a row, with names for the first ``_SEED`` bytes at each position.

    All texts of a group are named at once: with short texts, a call for each
    would cost more than the naming.
    """

    def __init__(self, column: pa.Array, length: int):
        raw = column.cast(pa.binary()).to_pylist()
        self.length = length
        self.sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # The bytes after the last text only keep every look ahead inside the array.
        names, size = _BYTES[np.frombuffer(b"".join([*raw, bytes(length)]), np.uint8)], 1
        while size * 2 <= _SEED:
            names, size = _pairs(names, size), size * 2
        self.seeds = _pairs(names, _SEED - size) if size < _SEED else names

    def text_at(self, position: np.ndarray) -> np.ndarray:
        """Which text holds each position."""
        return np.searchsorted(self.starts, position, "right") - 1

    def strings(self, at: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings of ``length`` bytes, at least ``_SEED``, that start at the positions ``at``."""
        names = self.seeds[at]
        for offset in (*range(_SEED, length - _SEED, _SEED), length - _SEED):
            names = _mixed(names, self.seeds[at + offset])
        return names

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of neighbouring windows that share a selected position.

        Returns each one's position name, its own name, its first window and
        its number of windows.
        """
        least, size, width = self.seeds, 1, self.length - _SEED + 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if size < width:
            least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
        n = int(self.sizes.sum())
        windows = self.sizes - self.length + 1
        some = windows > 0
        step = np.zeros(n + 1, np.int8)
        step[self.starts[some]] = 1
        step[(self.starts + windows)[some]] = -1
        inside = np.cumsum(step[:n], dtype=np.int8) > 0
        turns = np.ones(n, bool)
        turns[1:] = (least[1:n] != least[: n - 1]) | (inside[1:] != inside[:-1]) if n else True
        turn = np.flatnonzero(turns)
        end = np.append(turn[1:], n)
        turn, end = turn[inside[turn]], end[inside[turn]]
        # In a text that repeats itself a stretch may be longer than two windows can span.
        parts = -((turn - end) // width)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        turn = np.repeat(turn, parts) + nth * width
        count = np.minimum(np.repeat(end, parts) - turn, width)
        own = _mixed(self.strings(turn, self.length), self.strings(turn + count - 1, self.length)) + count.astype(np.uint64)
        return least[turn], own, turn, count


def _table(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _seed_names(rows: DataFrame, length: int) -> DataFrame:
    """The names of each text's selected positions, each once a text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=_GROUP):
            texts = Texts(batch.column(1), length)
            name, _, first, _ = texts.stretches()
            text = texts.text_at(first)
            order = np.lexsort((name, text))
            name, text = name[order], text[order]
            fresh = np.ones(len(name), bool)
            fresh[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
            yield _table(["name"], name[fresh])

    return rows.mapInArrow(read, "name long")


def _halves(texts: Texts, name: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split stretches at their selected positions and name what all windows of a half have in common.

    That is the selected position's bytes and half of the window's other
    bytes, before it or after it.  In a text that repeats itself a stretch may
    hold the selected name several times; each window then goes by the first
    one inside it, so that equal windows are always in halves of equal names.
    """
    more, width = (texts.length - _SEED) // 2, texts.length - _SEED + 1
    reach = first[:, None] + np.arange(2 * width - 1)
    nth, place = np.nonzero(texts.seeds[reach].view(np.int64) == name[:, None])
    begin = np.zeros(len(nth), np.int64)
    begin[1:] = np.where(nth[1:] == nth[:-1], place[:-1] + 1, 0)
    some = begin < count[nth]
    nth, place, begin = nth[some], place[some], begin[some]
    at, last = first[nth] + place, first[nth] + np.minimum(place, count[nth] - 1)
    name, first = name[nth], first[nth] + begin
    early, late = np.flatnonzero(first <= at - more), np.flatnonzero(last > at - more)
    start = np.concatenate([first[early], np.maximum(first, at - more + 1)[late]])
    end = np.concatenate([np.minimum(last, at - more)[early], last[late]])
    own = texts.strings(np.concatenate([at[early] - more, at[late]]), _SEED + more)
    return np.concatenate([name[early], name[late]]), own, start, end - start + 1


def _windows(texts: Texts, name: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The single windows of stretches."""
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(name, count), texts.strings(at, texts.length), at, np.ones(len(at), np.int64)


def _placed(doc_ids: pa.Array, texts: Texts, name: np.ndarray, own: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_PLACES``: positions count from the start of their own text."""
    text = texts.text_at(first)
    return _table(["doc_id", "name", "own", "first", "count"], doc_ids.to_numpy()[text], name, own, first - texts.starts[text], count)


def _places(rows: DataFrame, open_: DataFrame, parts: Callable[..., tuple[np.ndarray, ...]], length: int) -> DataFrame:
    """Cut the stretches ``open`` of each text into ``parts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=_GROUP):
            texts = Texts(batch.column(1), length)
            name, first, count = (batch.column(2).flatten().field(i).to_numpy() for i in range(3))
            first = first + np.repeat(texts.starts, batch.column(2).value_lengths().to_numpy())
            yield _placed(batch.column(0), texts, *parts(texts, name, first, count))

    texts = rows.join(open_.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "open")
    return texts.mapInArrow(read, _PLACES)


def repeated_spans(docs: DataFrame, length: int = 50, most_names: int = 16_000_000) -> DataFrame:
    """Windows of ``length`` bytes that also start in a document with a smaller ``doc_id``.

    One row for each document with any: ``doc_id`` and ``spans``, runs of
    windows as ``first`` and ``count``.

    Names that occur in several documents are sent to every task if there are
    at most ``most_names``; otherwise all positions pass the first stage,
    with the same result.
    """
    rows = texts_of(docs).where("doc_id is not null")
    shared = stored(_seed_names(rows, length).groupBy("name").count().where("count > 1").select("name"), "shared-names")
    known = None
    if shared.count() <= most_names:
        names = np.sort(np.asarray(shared.toArrow().column(0).combine_chunks()).astype(np.int64))
        known = docs.sparkSession.sparkContext.broadcast(names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=_GROUP):
            texts = Texts(batch.column(1), length)
            found = texts.stretches()
            if known is not None:
                order = np.argsort(found[0].view(np.int64))  # neighbours in the search are then neighbours in memory
                name = found[0].view(np.int64)[order]
                at = np.searchsorted(known.value, name)
                keep = order[np.searchsorted(known.value, name, "right") > at]
                found = tuple(x[keep] for x in found)
            yield _placed(batch.column(0), texts, *found)

    found = stored(rows.mapInArrow(read, _PLACES), "stretches")
    earliest = stored(found.groupBy("name", "own").agg(F.min(F.struct("doc_id", "first")).alias("at"), F.count("*").alias("n"), F.min("count").alias("count")), "earliest")
    again = found.join(earliest.where("n > 1").select("name", "own", "at"), ["name", "own"]).where(F.struct("doc_id", "first") > F.col("at"))
    # Only further occurrences in the document that holds a stretch first keep its name: they aren't repeats as a whole, but parts of them may be.
    inner = F.when(F.col("doc_id") == F.col("at.doc_id"), F.col("name")).alias("name")
    again = stored(again.select("doc_id", inner, "first", "count"), "later-stretches")
    forget(shared, found)
    whole = again.where("name is null").drop("name")
    unclear = earliest.groupBy("name").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a != b").select("name")
    places = F.collect_list(F.struct("name", "first", "count")).alias("open")
    open_ = earliest.select("at.doc_id", "name", "at.first", "count").unionByName(again.where("name is not null")).join(unclear, "name")
    open_ = stored(open_.groupBy("doc_id").agg(places), "open-stretches")
    forget(earliest)
    halves = stored(_places(rows, open_, _halves, length), "half-stretches")
    common = halves.groupBy("own").agg(F.min("doc_id").alias("before"), F.max("doc_id").alias("last")).where("before < last").select("own")
    left = stored(halves.join(common, "own").groupBy("doc_id").agg(places), "open-halves")
    forget(open_, halves)
    windows = stored(_places(rows, left, _windows, length), "windows")
    forget(left)
    before = windows.groupBy("name", "own").agg(F.min("doc_id").alias("before"), F.max("doc_id").alias("last"))
    before = stored(before.where("before < last").select("name", "own", "before"), "repeated-windows")
    rest = windows.join(before, ["name", "own"]).where("doc_id > before").select("doc_id", "first", F.lit(1).cast("long").alias("count"))
    lists = whole.unionByName(rest).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    lists = stored(lists, "spans")
    forget(again, windows, before)
    return lists


def remove_repeats(docs: DataFrame, length: int = 50, whole: bool = False, characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Strings are judged on the input and never cross documents.  Columns:
    ``doc_id``; ``kept``, the remaining bytes (binary: a cut may fall inside a
    character); ``n_bytes``; ``n_removed``; ``removed``, the maximal removed
    runs as ``start`` and ``length`` in bytes.  ``whole`` adds the input row as
    ``row``.  ``characters`` widens every cut to whole characters.  Null counts as an empty text.  Rows that share a ``doc_id`` are
    cut alike; a row without one is left whole.
    """
    spans = repeated_spans(docs, length)

    def cut(batch: pa.RecordBatch) -> list:
        kept, sizes, gone, runs = [], [], [], []
        for text, places in zip(batch.column(1).to_pylist(), batch.column(batch.schema.get_field_index("spans")), strict=True):
            raw, own = text.encode(), []
            left = raw
            if places.is_valid:
                first, count = (places.values.field(i).to_numpy() for i in range(2))
                depth = np.zeros(len(raw) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, np.minimum(first + count + length - 1, len(raw)), -1)
                covered = np.cumsum(depth[:-1]) > 0
                if characters:
                    nth = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80) - 1
                    covered = (np.bincount(nth, covered) > 0)[nth]
                turn = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
                own = [{"start": int(a), "length": int(b - a)} for a, b in zip(turn[::2], turn[1::2], strict=True)]
                left = np.frombuffer(raw, np.uint8)[~covered].tobytes()
            kept.append(left)
            sizes.append(len(raw))
            gone.append(len(raw) - len(left))
            runs.append(own)
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, span)]

    rows = texts_of(docs, whole).join(spans.hint("shuffle_hash"), "doc_id", "left")
    return map_texts(rows, cut, "kept binary, n_bytes long, n_removed long, removed array<struct<start: long, length: long>>")

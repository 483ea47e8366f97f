"""Compress vectors to a few bytes by product quantisation with an Orchard search.

A vector is cut into parts, and each part is replaced by the number of its
nearest codebook entry.  To find that entry, the search keeps for every entry
a list of the others by distance.  It walks the list of the best entry so far,
goes over to the list of a better one as soon as it meets one, looks at no
entry twice, and stops where the list is beyond twice the distance to the
best: by the triangle inequality nothing nearer can follow.

Components are whole numbers, so that results don't depend on the order of
sums or on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.cover_tree import usable
from jobscope.llm.shared import stored

_SCALE = 1024
#: Components beyond this would overflow the sums of squares.
_LARGEST = 1 << 17


class Codebooks(NamedTuple):
    """For each part of a vector its entries, rows of whole numbers."""

    parts: list[np.ndarray]
    length: int  # of the vectors

    def cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.parts), axis=1)


def orchard_search(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; the first of equally near ones."""
    n, k = len(points), len(entries)
    between = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    beyond = (np.take_along_axis(between, lists, axis=1) - 1) // 4  # at least the best distance: past twice its root
    best, visited, at = np.zeros(n, np.int64), np.zeros((n, k), bool), np.zeros(n, np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    visited[:, 0] = True
    on = np.arange(n)
    while len(on):
        on = on[at[on] < k]
        on = on[beyond[best[on], at[on]] < distance[on]]
        entry = lists[best[on], at[on]]
        at[on] += 1
        new = ~visited[on, entry]
        look, entry = on[new], entry[new]
        visited[look, entry] = True
        found = ((points[look] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[look]) | (found == distance[look]) & (entry < best[look])
        look = look[better]
        best[look], distance[look], at[look] = entry[better], found[better], 0
    return best, distance


def _whole(vectors: pa.Array) -> np.ndarray:
    """Components times 1024, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * _SCALE).astype(np.int64).reshape(len(vectors), -1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _good(vectors: DataFrame, length: int | None = None) -> Column:
    vector = F.col("embedding")
    small = ~F.exists(vector, lambda x: F.abs(x) > _LARGEST)
    return F.coalesce(usable(vector) & small & ((F.size(vector) == length) if length else (F.size(vector) > 0)), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Learn codebooks from all ``vectors`` (``vec_id``, ``embedding``); None if none is usable.

    They start as the ``entries`` vectors with the smallest ``vec_id``.  In
    each round every part goes to its nearest entry, and each entry moves to
    its parts' mean, rounded down; an unused one stays.  A task sends one sum
    for each entry.
    """
    order = [F.asc_nulls_last("vec_id"), "embedding"]
    first = [r.embedding for r in vectors.where(_good(vectors)).select("vec_id", "embedding").orderBy(*order).limit(entries).collect()]
    if not first:
        return None
    length = len(first[0])
    start = np.floor(np.array([v for v in first if len(v) == length], float) * _SCALE).astype(np.int64)
    books = Codebooks(np.array_split(start, parts, axis=1), length)
    rows = vectors.where(_good(vectors, length)).select("embedding")
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            total, count = [np.zeros_like(b) for b in books.parts], [np.zeros(len(b), np.int64) for b in books.parts]
            for batch in _slices(batches):
                for i, points in enumerate(books.cut(_whole(batch.column(0)))):
                    best, _ = orchard_search(points, books.parts[i])
                    np.add.at(total[i], best, points)
                    np.add.at(count[i], best, 1)
            for i, (t, n) in enumerate(zip(total, count, strict=True)):
                used = np.flatnonzero(n)
                sums = [*t[used].T, n[used]]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(used) * len(sums), i, np.int32), "entry": np.tile(used.astype(np.int32), len(sums)),
                    "position": np.repeat(np.arange(len(sums), dtype=np.int32), len(used)), "total": np.concatenate(sums),
                })

        found = rows.mapInArrow(sums, "part int, entry int, position int, total long").groupBy("part", "entry", "position").agg(F.sum("total").alias("total"))
        moved = [np.column_stack([b, np.zeros(len(b), np.int64)]) for b in books.parts]
        for r in found.collect():  # a number for each component of each entry
            moved[r.part][r.entry, r.position] = r.total
        books = books._replace(parts=[np.where(m[:, -1:] > 0, m[:, :-1] // np.maximum(m[:, -1:], 1), b) for m, b in zip(moved, books.parts, strict=True)])
        shared.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace each vector by the numbers of its parts' nearest entries.

    Columns: ``vec_id``; ``label``; ``codes``, one byte for each part;
    ``error``, the squared distances to the entries, summed.  Vectors that are
    null or of another length, and those that hold null, non-finite or very
    large components (beyond 131072), are left out.  Repeated rows are encoded
    as often as they occur.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    rows = vectors.where(_good(vectors, books.length)).select("vec_id", "label", "embedding")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in _slices(batches):
            found = [orchard_search(points, book) for points, book in zip(books.cut(_whole(batch.column(2))), books.parts, strict=True)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found))], ["vec_id", "label", "codes", "error"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes binary, error long")


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the ``error`` summed over all vectors of the same label; those without one go together."""
    encoded = stored(encoded, "vector-codes")
    total = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return encoded.join(total, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")

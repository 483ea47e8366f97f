"""Helpers that several operators share."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.session import forget, stored

__all__ = ["BLANK", "UnitIds", "forget", "groups_of", "let", "map_texts", "stored", "texts_of", "words_of"]

#: White space as a regular expression's class: space and U+0009 to U+000D.
BLANK = r"\x20\x09-\x0D"


def texts_of(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one; ``whole`` adds the whole row as the column ``row``."""
    row = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if whole else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *row)


def map_texts(rows: DataFrame, each: Callable[[pa.RecordBatch], list], schema: str, most: int = 1 << 20) -> DataFrame:
    """Compute new columns from slices of ``rows`` (``doc_id``, ``text`` and more), one row for each row.

    ``each`` turns a slice of about ``most`` bytes of text into the arrays of
    ``schema``.  ``doc_id``, and ``row`` if there is one, pass through.
    """
    passed = [c for c in ("doc_id", "row") if c in rows.columns]
    types = StructType([rows.schema[c] for c in passed] + StructType.fromDDL(schema).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups_of(batches, most=most):
            own = [batch.column(batch.schema.get_field_index(c)) for c in passed]
            yield pa.RecordBatch.from_arrays([*own, *each(batch)], types.names)

    return rows.mapInArrow(run, types)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once a row however often ``body`` uses it, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """What stands between white space, as an array."""
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def groups_of(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``most`` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


class UnitIds:
    """Token ids of text units (words, say), each encoded once while it stays remembered.

    ``encode`` turns a list of units into a list of id lists.  At most about
    ``most`` units are remembered; then the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 500_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.start, self.length, self.ids = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    def __call__(self, units: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and how many each unit has.  Of an Arrow array only distinct units are looked up."""
        order = None
        if isinstance(units, pa.Array):
            coded = units.dictionary_encode()
            units, order = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
        if len(self.index) > self.most:
            self.forget()
        known = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, units), np.int64, len(units))
        if len(self.index) > known:
            new = self.encode([*islice(reversed(self.index), len(self.index) - known)][::-1])
            length = np.fromiter(map(len, new), np.int64, len(new))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.int32, int(length.sum()))])
        at = at if order is None else at[order]
        length = self.length[at]
        before = np.cumsum(length) - length
        return self.ids[np.repeat(self.start[at] - before, length) + np.arange(int(length.sum()))], length

"""Reversible line de-duplication: exact reference counts behind sharded cuckoo filters.

A reference-count table says exactly how many documents hold each line.
Cuckoo filters, one for each shard of the keys, hold those lines that reach
the limit.  Unlike a Bloom filter they can forget, so taking documents out
again restores the state before.  Documents are first tested against the
small filters; only the few lines that pass are looked up in the table.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.shared import stored
from jobscope.llm.units import lines_of, without_lines

_SLOTS = 4
_EDGES = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, A-Z in lower case."""
    return line.strip(_EDGES).lower()


class CuckooFilter:
    """A set of 128-bit keys that may take an absent key for present (about 1 in 10,000), never the reverse."""

    def __init__(self, table: np.ndarray):
        self.table = table  # buckets x slots of 16-bit fingerprints, 0 where free; the number of buckets is a power of two

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys."""
        return cls(np.zeros((1 << max(4, int(np.ceil(np.log2(max(1, keys) * 2 / _SLOTS / 0.9)))), _SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key (n x 2)."""
        print_ = (keys[:, 1].view(np.uint64) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys[:, 0].view(np.uint64) >> np.uint64(20)).astype(np.int64) & (len(self.table) - 1)
        return print_, first, self._other(first, print_)

    def _other(self, bucket, print_):
        return (bucket ^ (np.asarray(print_, np.int64) * 0x5BD1E995)) & (len(self.table) - 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        print_, first, second = self._places(keys)
        return ((self.table[first] == print_[:, None]) | (self.table[second] == print_[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if there is no room, and then the filter must be built anew."""
        for print_, first, second in zip(*self._places(keys), strict=True):
            bucket = first if (self.table[first] == 0).any() else second
            for turn in range(500):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = print_
                    break
                slot = turn % _SLOTS
                print_, self.table[bucket, slot] = self.table[bucket, slot], print_
                bucket = self._other(bucket, print_)
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for print_, first, second in zip(*self._places(keys), strict=True):
            for bucket in (first, second):
                at = np.flatnonzero(self.table[bucket] == print_)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break


class LineIndex:
    """How many documents hold each line, and which lines at least ``min_docs`` of them hold.

    ``insert`` and ``delete`` return a new index and leave the old one as it
    is.  A document's repeated lines count once; a row counts for each time
    that it occurs.  ``shards`` splits the filters' upkeep among tasks.
    """

    def __init__(self, counts: DataFrame | None = None, filters: DataFrame | None = None, min_docs: int = 10, shards: int = 64):
        self.counts, self.filters, self.min_docs, self.shards = counts, filters, min_docs, shards

    def insert(self, docs: DataFrame) -> LineIndex:
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Take out documents that were inserted before."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        delta = lines_of(docs, line_key, once=True).groupBy("hi", "lo").agg((F.count("line") * sign).alias("change"))
        before = F.lit(0).cast("long")
        if self.counts is not None:
            old = self.counts.select("hi", "lo", F.lit(0).cast("long").alias("change"), F.col("docs").alias("before"))
            delta = delta.withColumn("before", before).unionByName(old).groupBy("hi", "lo").agg(F.sum("change").alias("change"), F.sum("before").alias("before"))
        else:
            delta = delta.withColumn("before", before)
        now = stored(delta.select("hi", "lo", (F.col("before") + F.col("change")).alias("docs"), "before"), "line-counts")
        counts = now.where("docs > 0").select("hi", "lo", "docs")
        limit = F.lit(self.min_docs)
        turned = now.where((F.col("docs") >= limit) != (F.col("before") >= limit)).select("hi", "lo", (F.col("docs") >= limit).alias("enters"))
        filters = None if self.filters is None else self._filters(turned, self.filters)
        if filters is None or filters.where("table is null").count():
            filters = self._filters(counts.where(F.col("docs") >= limit).select("hi", "lo", F.lit(True).alias("enters")), None)
        return LineIndex(counts, filters, self.min_docs, self.shards)

    def _filters(self, turned: DataFrame, old: DataFrame | None) -> DataFrame:
        """Enter keys into the shards' filters or take them out; a null table stands for a filter that is too full."""
        rows = turned.select(F.pmod("hi", F.lit(self.shards)).cast("int").alias("shard"), "hi", "lo", "enters", F.lit(None).cast("binary").alias("table"))
        if old is not None:
            rows = rows.unionByName(old.select("shard", *(F.lit(None).cast(t).alias(c) for c, t in (("hi", "long"), ("lo", "long"), ("enters", "boolean"))), "table"))

        def keep(group: pa.Table) -> pa.Table:
            tables = [x for x in group.column("table").to_pylist() if x is not None]
            rows = group.filter(group.column("hi").is_valid())
            keys = np.stack([rows.column(c).to_numpy() for c in ("hi", "lo")], axis=1).astype(np.int64)
            enters = np.asarray(rows.column("enters").to_pylist(), bool)
            own = CuckooFilter(np.frombuffer(tables[0], np.uint16).reshape(-1, _SLOTS).copy()) if tables else CuckooFilter.sized(len(keys))
            own.remove(keys[~enters])
            done = own.add(keys[enters])
            return pa.table({"shard": group.column("shard")[:1], "table": pa.array([own.table.tobytes() if done else None], pa.binary())})

        return stored(rows.groupBy("shard").applyInArrow(keep, "shard int, table binary"), "line-filters")

    def frequent_lines(self, docs: DataFrame, most_mb: int = 64) -> DataFrame:
        """The lines of ``docs`` that at least ``min_docs`` documents of the index hold.

        Filters of up to ``most_mb`` in all are sent to every task; without
        them every line is looked up in the table, with the same result.
        """
        size = self.filters.agg(F.sum(F.length("table"))).first()[0] or 0
        wanted = None
        if size <= most_mb << 20:
            shared = docs.sparkSession.sparkContext.broadcast({r.shard: r.table for r in self.filters.collect()})
            shards = self.shards

            def wanted(keys: np.ndarray) -> np.ndarray:
                found, shard = np.zeros(len(keys), bool), keys[:, 0] % shards
                for i in np.unique(shard).tolist():
                    if i in shared.value:
                        at = np.flatnonzero(shard == i)
                        found[at] = CuckooFilter(np.frombuffer(shared.value[i], np.uint16).reshape(-1, _SLOTS)).holds(keys[at])
                return found

        return lines_of(docs, line_key, wanted=wanted).join(self.counts.where(F.col("docs") >= self.min_docs), ["hi", "lo"])


def drop_frequent_lines(docs: DataFrame, index: LineIndex | None = None, min_docs: int = 10, whole: bool = False) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents hold, compared by ``line_key``.

    ``index`` may hold more documents than ``docs``; without one, those of
    ``docs`` are counted.  Blank lines stay.  Columns: ``doc_id``, ``text``
    (what is left, joined by line breaks; null counts as one empty line),
    ``n_lines``, ``n_dropped``; ``whole`` adds the input row as ``row``.  Rows that share a ``doc_id`` lose the same
    line numbers; a row without one loses nothing.
    """
    index = index or LineIndex(min_docs=min_docs).insert(docs)
    dropped = index.frequent_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return without_lines(docs, dropped, whole)

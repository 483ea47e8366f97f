"""The table of current postings, kept from the stream of fetched pages.

One row per posting link, from the page fetched last.  Every micro-batch is
merged into the written table.  The table lies in buckets of links, and a merge
writes only the buckets that its batch touches, as new folders::

    <path>/batch=<number>/try=<number>/bucket=<number>

A try counts once its write job has committed (``_SUCCESS``).  A batch that
has a committed try is never merged again, so replaying one changes nothing;
what a stopped try left behind is never read.  A bucket's rows are those of its
latest batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.operators.crawl import extract_pages
from jobscope.session import forget, stored
from jobscope.streaming.ingest import PAGES_SCHEMA

FIELDS = ("page_id", "job_query", "fetched_at", "title", "company", "location", "description")
CURRENT_SCHEMA = (
    "url string, page_id bigint, job_query string, fetched_at timestamp, title string, company string, "
    "location string, description string, fetches bigint"
)


def newest(rows: DataFrame) -> DataFrame:
    """One row per url: the fields of its latest fetch (then largest page_id), and all its fetches."""
    latest = F.max_by(F.struct(*FIELDS), F.struct("fetched_at", "page_id")).alias("latest")
    return rows.groupBy("bucket", "url").agg(latest, F.sum("fetches").alias("fetches")).select("bucket", "url", "latest.*", "fetches")


class CurrentPostings:
    """The table under ``path``.

    ``buckets`` is fixed once the table has rows.  Choose it so that a bucket,
    which one task merges, stays within a few hundred MB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _found(self, pattern: str) -> list[str]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        statuses = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(str(s.getPath()) for s in statuses or [])

    def _folders(self) -> dict[int, str]:
        """The folder that holds each bucket's rows."""
        done = {p.rpartition("/")[0] for p in self._found("batch=*/try=*/_SUCCESS")}
        all_ = [p for p in self._found("batch=*/try=*/bucket=*") if p.rpartition("/")[0] in done]
        return {int(p.rpartition("=")[2]): p for p in all_}  # sorted by batch: the last one stays

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as the last merged batch left it."""
        return self._read(list(self._folders().values()))

    def merge(self, pages: DataFrame, number: int) -> None:
        """Merge the pages of batch ``number`` into the table, all of them or none."""
        batch = f"batch={number:012d}"
        if self._found(f"{batch}/try=*/_SUCCESS"):
            return
        bucket = F.pmod(F.xxhash64("url"), F.lit(self.buckets)).cast("int")
        parsed = extract_pages(pages).withColumns({"bucket": bucket, "fetches": F.lit(1).cast("long")})
        # Parsed once; at most one row per link goes on.
        new = stored(newest(parsed), "newest-pages")
        touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        old = {b: folder for b, folder in self._folders().items() if b in touched}
        both = self._read(list(old.values())).withColumn("bucket", bucket).unionByName(new)
        tries = [int(re.search(r"try=(\d+)$", p)[1]) for p in self._found(f"{batch}/try=*")]
        target = f"{self.path}/{batch}/try={max(tries, default=0) + 1:06d}"
        newest(both.repartition("bucket")).write.partitionBy("bucket").parquet(target)
        forget(new)
        self._drop_replaced(list(old.values()))
        self._made |= {p for p in self._found(f"{batch}/try=*/bucket=*") if target in p}

    def _drop_replaced(self, replaced: list[str]) -> None:
        """Delete folders that this object wrote and the batch before the last replaced.

        Who reads the table has the time of one batch to finish.
        """
        for folder in self._replaced:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
        self._replaced = [p for p in replaced if p in self._made]
        self._made -= set(self._replaced)


def keep_current(
    table: CurrentPostings, pages_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that merges the page files landing in ``pages_dir`` into ``table``.

    ``checkpoint`` keeps the stream's progress and belongs to this table
    alone.  With ``available_now`` the query merges every file present at
    start and stops; otherwise it looks for new ones every 30 seconds.
    """
    reader = table.spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(pages_dir).writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

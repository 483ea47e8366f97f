"""Postings table maintenance and the clean matching corpus.

The postings table holds one row per crawled posting:
``id, job_query, title, company, location, description, inserted_at``.
The crawler inserts the same posting again under a new id, so the matching
corpus is built from the de-duplicated table, cleaned and filtered.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import clean_text

# Columns that make up a posting's content: rows equal in all of them are
# the same posting inserted again.
CONTENT_COLUMNS = ("job_query", "title", "company", "location", "description")

# Columns that must be present (neither NULL nor '') for a usable posting.
REQUIRED_COLUMNS = ("job_query", "title", "company", "location")

CORPUS_COLUMNS = ("id", "job", "title", "company", "location", "desc_clean")


def dedup_postings(
    postings: DataFrame, keys: Sequence[str] = CONTENT_COLUMNS, order_col: str = "id"
) -> DataFrame:
    """One row per distinct content: the row with the smallest ``order_col``.

    Text compares exactly and NULL equals NULL (grouping semantics).  The
    aggregation is partial on the map side, so repeats collapse before the
    shuffle and a hot content never travels more than once per task.
    """
    others = [c for c in postings.columns if c not in keys]
    kept = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_kept")
    return postings.groupBy(*keys).agg(kept).select(
        *[(F.col(f"_kept.{c}") if c in others else F.col(c)).alias(c) for c in postings.columns]
    )


def is_present(c: Column | str) -> Column:
    """True when a text value is neither NULL nor the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col != F.lit(""), F.lit(False))


def drop_incomplete(df: DataFrame, cols: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows in which any of ``cols`` is NULL or ''."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return df.where(cond)


def drop_short_text(df: DataFrame, min_chars: int = 100, col: str = "desc_clean") -> DataFrame:
    """Keep rows whose cleaned text has at least ``min_chars`` characters."""
    return df.where(F.coalesce(F.length(col) >= F.lit(min_chars), F.lit(False)))


def prepare_corpus(
    postings: DataFrame,
    stopwords: Iterable[str] | None = None,
    min_chars: int = 100,
) -> DataFrame:
    """Build the clean corpus: de-duplicate, clean, drop incomplete and short rows.

    Output columns: ``id, job, title, company, location, desc_clean``.

    Completeness and length depend only on the content columns, so all
    copies of one posting are kept or dropped together, before or after the
    de-duplication.  Cleaning is the dearest step, so it comes after it and
    sees every posting once.  The shuffle groups on the four short columns
    plus a SHA-256 digest of the description.
    """
    complete = drop_incomplete(postings).select(
        "id", "job_query", "title", "company", "location", "description",
        F.unhex(F.sha2(F.col("description"), 256)).alias("_digest"),
    )
    kept = F.min_by(F.struct("id", "description"), F.col("id")).alias("_kept")
    # Exploding a list of one keeps Spark from cleaning again for the filter on the length.
    distinct = complete.groupBy("job_query", "title", "company", "location", "_digest").agg(kept).select(
        F.col("_kept.id").alias("id"),
        F.col("job_query").alias("job"),
        "title", "company", "location",
        F.explode(F.array(clean_text("_kept.description", stopwords))).alias("desc_clean"),
    )
    return drop_short_text(distinct, min_chars)


def with_resume(corpus: DataFrame, resumes: DataFrame, stopwords: Iterable[str] | None = None) -> DataFrame:
    """Append cleaned resumes to the corpus so they share its vocabulary.

    ``resumes`` has ``resume_id, text``.  Corpus rows get ``resume_id`` NULL
    and ``is_resume`` false; each resume row has NULL posting columns.
    """
    docs = corpus.select(*CORPUS_COLUMNS).withColumns(
        {"resume_id": F.lit(None).cast("string"), "is_resume": F.lit(False)}
    )
    res = resumes.select(
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("job"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("location"),
        clean_text("text", stopwords).alias("desc_clean"),
        F.col("resume_id").cast("string").alias("resume_id"),
        F.lit(True).alias("is_resume"),
    )
    return docs.unionByName(res)


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 1,
    name: str = "seq",
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the given order.

    ``order_by`` must give a total order (end it with a unique column).  The
    rows are range-partitioned and sorted on the order key, each row gets its
    index within its partition, and a prefix sum over the per-partition counts
    (one row per partition) turns that into a global number.  No step puts
    all rows into one task.
    """
    from jobscope.session import cut_lineage

    ordered = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Materialise once: the numbering and the counts must see the same rows.
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = ordered.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.lit(start).cast("bigint") + F.col("_off") + local).alias(name),
    )


def _same_content(left: DataFrame, right: DataFrame, keys: Sequence[str] = CONTENT_COLUMNS) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def merge_postings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` that a de-duplicated table ``current`` must gain.

    A content not yet present is new; a content present only under a larger
    id is improved.  Contents present with an equal or smaller id add
    nothing, so merging a batch twice changes nothing.  The table itself is
    append-only; readers apply :func:`dedup_postings`, which keeps the
    smallest id of a content.
    """
    candidates = dedup_postings(batch)
    return candidates if current is None else unknown_postings(current, candidates)


def unknown_postings(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose content ``current`` lacks or holds only under larger ids."""
    existing = current.select(*CONTENT_COLUMNS, F.col("id").alias("_existing_id"))
    cond = _same_content(candidates, existing) & (existing["_existing_id"] <= candidates["id"])
    return candidates.join(existing, cond, "left_anti")


def replay_daily_merges(postings: DataFrame, day: Column) -> DataFrame:
    """All rows that merging ``postings`` day by day (in date order) would append.

    Equal to calling :func:`merge_postings` once per day in date order, but
    computed in one job: per content, a day's smallest id is appended when
    it is smaller than every id the content had on earlier days.  Each day is
    first reduced to one row per content, so a window holds at most one row
    per content and day.  Output: the posting columns plus ``_day``.
    """
    daily = dedup_postings(postings.withColumn("_day", day), keys=(*CONTENT_COLUMNS, "_day"))
    w = Window.partitionBy(*CONTENT_COLUMNS).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marked = daily.withColumn("_earlier", F.min("id").over(w))
    keep = F.col("_earlier").isNull() | (F.col("id") < F.col("_earlier"))
    return marked.where(keep).drop("_earlier")

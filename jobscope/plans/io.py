"""Jobs that store and hand over data: CSV exports, the stored corpus and the
incrementally maintained de-duplicated postings table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import corpus as C
from jobscope.plans.matching import MANY_COLUMNS, _attach, load_corpus, run_one_resume
from jobscope.operators.matching import read_posting_index, save_posting_index, top_k
from jobscope.session import cut_lineage, read_table, scratch_path
from jobscope.sources import files
from jobscope.sources.tables import append_run, read_runs


def export_postings_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the de-duplicated postings as header CSV; return the files read back."""
    target = path or scratch_path(spark, "postings-csv")
    files.write_postings_csv(C.dedup_postings(read_table(spark, tables_dir, "job_postings")), target, with_id=True)
    return files.read_postings_csv(spark, target, line_sep=files.LF)


def write_postings_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all postings in the five-column layout without id; return the read-back."""
    target = path or scratch_path(spark, "postings-csv5")
    files.write_postings_csv(read_table(spark, tables_dir, "job_postings"), target, with_id=False)
    return files.read_postings_csv(spark, target, with_id=False, line_sep=files.LF)


def save_corpus(spark: SparkSession, tables_dir: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store the clean corpus at ``path`` (replacing any copy); return what is stored."""
    target = path or scratch_path(spark, "corpus")
    files.save_corpus(load_corpus(spark, tables_dir), target, fmt)
    return files.read_corpus(spark, target, fmt)


def match_saved_corpus(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    resume_id: str | None = None,
    k: int = 20,
) -> DataFrame:
    """Match one resume against a stored corpus without cleaning postings or counting terms again.

    When ``path`` is not given, the corpus is first prepared and stored in
    the session's scratch folder (the first half of the two-stage run).  The
    first match against a corpus stores its posting index in the folder
    ``<path>-index``; later ones read it.  A corpus that was saved again has
    other files, so it gets a new index.
    """
    if path is None:
        path = scratch_path(spark, "corpus")
        files.save_corpus(load_corpus(spark, tables_dir), path)
    stored = files.read_corpus(spark, path)
    version = sha256("\n".join(sorted(stored.inputFiles())).encode()).hexdigest()[:16]
    beside = f"{path.rstrip('/')}-index/corpus={version}"
    index = read_posting_index(spark, beside) or save_posting_index(stored, beside)
    run = run_one_resume(spark, tables_dir, resume_id, corpus=stored, index=index)
    best = top_k(run.scores, k).withColumn("rank", F.col("rank").cast("int"))
    return _attach(best, run.corpus, MANY_COLUMNS)


def merge_new_postings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the days that are new or have changed into the de-duplicated postings table at ``path``; return the table.

    Each UTC day of insertions is one batch.  The outstanding days are merged
    in one job that appends exactly what merging them one by one in date order
    would.  The table is append-only, and as read it is the smallest id per
    content.  A second table beside it records each merged day with the number
    of its postings and a sum over their ids.  A day for which these differ,
    because postings came later or its record was lost in a stop, is merged
    again, which adds only what the table lacks.
    """
    target = path or scratch_path(spark, "postings-dedup")
    postings = read_table(spark, tables_dir, "job_postings")
    rows, days = read_runs(spark, f"{target}/rows"), read_runs(spark, f"{target}/day-states")
    day = F.to_date("inserted_at")
    ids = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("ids")
    fresh = postings.groupBy(day.alias("merged_day")).agg(F.count("*").alias("n"), ids)
    if days is not None:
        fresh = fresh.join(F.broadcast(days), [fresh[c].eqNullSafe(days[c]) for c in fresh.columns], "left_anti")
    fresh = cut_lineage(fresh)
    new = postings.join(F.broadcast(fresh), day.eqNullSafe(fresh["merged_day"]), "left_semi")
    if rows is None or fresh.take(1):
        found = C.replay_daily_merges(new, day).drop("_day")
        append_run(found if rows is None else C.unknown_postings(rows, found), f"{target}/rows")
        append_run(fresh, f"{target}/day-states")
    return C.dedup_postings(read_runs(spark, f"{target}/rows")).select(*postings.columns)

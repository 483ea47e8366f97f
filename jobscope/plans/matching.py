"""Matching jobs over the postings and resume tables.

Every job reads ``job_postings`` and ``resume_texts`` from a folder of
Parquet tables, builds the clean corpus, and scores resumes against it.
The single-resume jobs default to the resume with the smallest id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.text import clean_text
from jobscope.operators.corpus import prepare_corpus
from jobscope.operators.matching import (
    PostingIndex,
    best_scores,
    explain_scores,
    rank_all,
    save_posting_index,
    score_one,
    top_k,
    top_matches_from_scores,
)
from jobscope.session import read_table, scratch_path, stored

MATCH_VIEW = "match"


@dataclass
class MatchRun:
    """One resume scored against the corpus: ``scores`` has every posting."""

    corpus: DataFrame
    index: PostingIndex
    resume_id: str | None
    scores: DataFrame


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean corpus of the postings table."""
    return prepare_corpus(read_table(spark, tables_dir, "job_postings"))


def clean_resumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``resume_id, desc_clean`` for every resume; never length-filtered."""
    return read_table(spark, tables_dir, "resume_texts").select(
        F.col("resume_id").cast("string").alias("resume_id"), clean_text("text").alias("desc_clean")
    )


def default_resume_id(spark: SparkSession, tables_dir: str) -> str | None:
    """The smallest resume id (one aggregate value)."""
    row = read_table(spark, tables_dir, "resume_texts").agg(F.min("resume_id").alias("r")).first()
    return None if row is None else row["r"]


def run_one_resume(
    spark: SparkSession,
    tables_dir: str,
    resume_id: str | None = None,
    num_features: int | None = None,
    corpus: DataFrame | None = None,
    index: PostingIndex | None = None,
) -> MatchRun:
    """Score one resume; a stored ``corpus`` and its ``index`` save preparing them again."""
    rid = resume_id if resume_id is not None else default_resume_id(spark, tables_dir)
    if index is None:
        clean = load_corpus(spark, tables_dir) if corpus is None else corpus
        index = save_posting_index(clean, scratch_path(spark, "posting-index"), num_features, norms=False)
    if corpus is None:
        # The index keeps the postings' attributes, so their texts are cleaned and counted in one go and never stored.
        corpus = index.postings
    resume = clean_resumes(spark, tables_dir).where(F.col("resume_id") == F.lit(rid))
    scores = score_one(index, resume).select(F.lit(rid).cast("string").alias("resume_id"), "id", "similarity")
    return MatchRun(corpus, index, rid, scores)


def _attach(ranked: DataFrame, corpus: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    attrs = corpus.select("id", "job", "title", "company", "location")
    return ranked.join(attrs, "id").select(*cols)


TOP_COLUMNS = ("resume_id", "rank", "id", "job", "title", "company", "location", "similarity")
MANY_COLUMNS = ("resume_id", "rank", "id", "job", "company", "location", "similarity")


def top_matches(
    spark: SparkSession,
    tables_dir: str,
    resume_id: str | None = None,
    k: int = 20,
    num_features: int | None = None,
) -> DataFrame:
    """The k postings that best fit one resume, best first.

    Late materialisation: only the k winners are joined back to the posting
    attributes.
    """
    run = run_one_resume(spark, tables_dir, resume_id, num_features)
    best = top_k(run.scores, k).withColumn("rank", F.col("rank").cast("int"))
    cols = TOP_COLUMNS if num_features is None else MANY_COLUMNS
    return _attach(best, run.corpus, cols)


def top_matches_hashed(
    spark: SparkSession, tables_dir: str, resume_id: str | None = None, k: int = 20, num_features: int = 1 << 18
) -> DataFrame:
    """Top k for one resume with terms hashed into ``num_features`` buckets."""
    return top_matches(spark, tables_dir, resume_id, k, num_features)


def match_resumes(
    spark: SparkSession, tables_dir: str, k: int = 20, num_features: int | None = None
) -> DataFrame:
    """Top k postings for every resume in one run, each scored as if alone."""
    index, _, best = _best_of_all(spark, tables_dir, k, num_features)
    return _attach(best, index.postings, MANY_COLUMNS)


def _best_of_all(
    spark: SparkSession, tables_dir: str, k: int, num_features: int | None = None
) -> tuple[PostingIndex, DataFrame, DataFrame]:
    """The index of the corpus, the clean resumes, and ``resume_id, rank, id, similarity`` of their best postings."""
    resumes = clean_resumes(spark, tables_dir)
    index = save_posting_index(load_corpus(spark, tables_dir), scratch_path(spark, "posting-index"), num_features, norms=False)
    best = top_matches_from_scores(index.postings, best_scores(index, resumes, k), resumes.select("resume_id"), k)
    return index, resumes, best


def explain_matches(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Which shared words made the similarity of every resume's best matches, and how much each added.

    The contributions of a match sum to its similarity.
    """
    index, resumes, best = _best_of_all(spark, tables_dir, k)
    # Stored, the few matches have a known size: Spark then sends them to the postings, not the postings to them.
    return explain_scores(index, stored(best.select("resume_id", "rank", "id"), "matches"), resumes)


def match_resumes_hashed(spark: SparkSession, tables_dir: str, k: int = 20, num_features: int = 1 << 18) -> DataFrame:
    """Top k for every resume with hashed term buckets."""
    return match_resumes(spark, tables_dir, k, num_features)


def score_one_resume(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``resume_id, id, similarity`` for every corpus posting, zeros included."""
    return run_one_resume(spark, tables_dir, resume_id).scores


def attach_postings(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """Scores of one resume with the posting attributes attached."""
    run = run_one_resume(spark, tables_dir, resume_id)
    return _attach(run.scores, run.corpus, ("resume_id", "id", "job", "title", "company", "location", "similarity"))


def rank_matches(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """The full ranking of every corpus posting for one resume."""
    run = run_one_resume(spark, tables_dir, resume_id)
    return _attach(rank_all(run.scores), run.corpus, TOP_COLUMNS)


def matches_in_location(
    spark: SparkSession, tables_dir: str, prefix: str = "New Aldermoor", resume_id: str | None = None
) -> DataFrame:
    """The full ranking restricted to locations starting with ``prefix``.

    The filter runs after scoring and ranking, so it never changes the
    corpus, the scores or the ranks.
    """
    ranked = rank_matches(spark, tables_dir, resume_id)
    return ranked.where(F.col("location").startswith(prefix)).select(*MANY_COLUMNS)


def matches_for_job(
    spark: SparkSession, tables_dir: str, job: str = "firmware engineer", resume_id: str | None = None
) -> DataFrame:
    """The full ranking restricted to postings found by one search query."""
    ranked = rank_matches(spark, tables_dir, resume_id)
    return ranked.where(F.col("job") == F.lit(job)).select(*MANY_COLUMNS)


def query_matches(
    spark: SparkSession,
    tables_dir: str,
    sql: str = "SELECT * FROM match WHERE similarity > 0 ORDER BY rank",
    args: dict | None = None,
    resume_id: str | None = None,
) -> DataFrame:
    """Publish the full ranking as the temporary view ``match`` and run ``sql``."""
    rank_matches(spark, tables_dir, resume_id).createOrReplaceTempView(MATCH_VIEW)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def resume_match_report(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "New Aldermoor",
    job: str = "firmware engineer",
    k: int = 20,
    resume_id: str | None = None,
) -> DataFrame:
    """One resume's whole run: top k, and the ranking within a location prefix and a job.

    The ranking is published as the view ``match`` and each section is a
    query over it, so the three sections share one scoring.
    """
    ranked = rank_matches(spark, tables_dir, resume_id)
    ranked.createOrReplaceTempView(MATCH_VIEW)
    cols = "rank, id, job, company, location, similarity"
    return spark.sql(
        f"SELECT 'top' AS section, {cols} FROM {MATCH_VIEW} WHERE rank <= :k "
        f"UNION ALL SELECT 'location' AS section, {cols} FROM {MATCH_VIEW} WHERE startswith(location, :prefix) "
        f"UNION ALL SELECT 'job' AS section, {cols} FROM {MATCH_VIEW} WHERE job = :job",
        args={"k": k, "prefix": prefix, "job": job},
    )

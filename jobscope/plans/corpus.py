"""Jobs over the postings table and the clean corpus: de-duplication,
numbering, corpus statistics and the TF-IDF stages for one resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.text import tokens
from jobscope.operators import corpus as C
from jobscope.operators import features as FT
from jobscope.operators.crossposts import cross_posted
from jobscope.plans.matching import default_resume_id, load_corpus
from jobscope.session import cut_lineage, read_table, scratch_path, stored
from jobscope.sources.files import read_corpus, save_corpus


def prepare_corpus(spark: SparkSession, tables_dir: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the clean corpus, store it at ``path`` and return the stored copy.

    Later matching runs read the stored corpus instead of cleaning again.
    """
    target = path or scratch_path(spark, "corpus")
    save_corpus(load_corpus(spark, tables_dir), target, fmt)
    return read_corpus(spark, target, fmt)


def dedup_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct posting content, the one with the smallest id."""
    return C.dedup_postings(read_table(spark, tables_dir, "job_postings"))


def postings_for_job(spark: SparkSession, tables_dir: str, job: str = "data engineer") -> DataFrame:
    """Postings found by one search query, compared exactly."""
    return read_table(spark, tables_dir, "job_postings").where(F.col("job_query") == F.lit(job))


def assign_ids(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """``id, seq``: gap-free numbers in order of insertion time, then id."""
    postings = read_table(spark, tables_dir, "job_postings").select("id", "inserted_at")
    numbered = C.assign_ids(postings, [F.col("inserted_at"), F.col("id")], start=start, name="seq")
    return numbered.select("id", "seq")


def count_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of usable postings in the clean corpus."""
    return load_corpus(spark, tables_dir).agg(F.count(F.lit(1)).alias("postings"))


def distinct_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search queries present in the clean corpus."""
    return load_corpus(spark, tables_dir).select("job").distinct()


def count_job_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the exact number of distinct queries in the clean corpus."""
    return load_corpus(spark, tables_dir).agg(F.count_distinct("job").alias("kinds"))


def job_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per query in the clean corpus, most frequent first."""
    counts = load_corpus(spark, tables_dir).groupBy("job").agg(F.count(F.lit(1)).alias("postings"))
    return counts.orderBy(F.col("postings").desc(), F.col("job").asc())


def job_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per (query, location) and each pair's share of its query.

    Query totals come from a second, map-side combined aggregation joined
    back (one row per query) instead of a window over a hot query.
    """
    postings = C.dedup_postings(read_table(spark, tables_dir, "job_postings")).where(F.col("job_query").isNotNull())
    pairs = postings.groupBy(F.col("job_query").alias("job"), "location").agg(F.count(F.lit(1)).alias("postings"))
    totals = pairs.groupBy("job").agg(F.sum("postings").alias("_total"))
    return pairs.join(totals, "job").select(
        "job", "location", "postings", (F.col("postings") / F.col("_total")).alias("share")
    )


def cross_posted_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job advertised by several companies on other boards: nearly equal descriptions, in groups."""
    return cross_posted(cut_lineage(C.prepare_corpus(read_table(spark, tables_dir, "board_postings"))))


def _docs_with_resume(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    rid = resume_id if resume_id is not None else default_resume_id(spark, tables_dir)
    resumes = read_table(spark, tables_dir, "resume_texts").where(F.col("resume_id") == F.lit(rid))
    return C.with_resume(load_corpus(spark, tables_dir), resumes)


def with_resume(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """The corpus plus one cleaned resume row (N + 1 rows)."""
    return _docs_with_resume(spark, tables_dir, resume_id)


def tokenize(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``id, is_resume, words``: each document's clean text as a word array."""
    docs = _docs_with_resume(spark, tables_dir, resume_id)
    return docs.select("id", "is_resume", tokens("desc_clean").alias("words"))


def _tf(spark: SparkSession, tables_dir: str, resume_id: str | None) -> tuple[DataFrame, int]:
    # Counted and then read again: materialised once.
    corpus = stored(load_corpus(spark, tables_dir), "corpus")
    n = corpus.count()
    rid = resume_id if resume_id is not None else default_resume_id(spark, tables_dir)
    resumes = read_table(spark, tables_dir, "resume_texts").where(F.col("resume_id") == F.lit(rid))
    docs = C.with_resume(corpus, resumes)
    return FT.term_frequencies(docs, "desc_clean", ("id", "is_resume")), n


def term_frequencies(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``id, is_resume, term, tf``: raw counts per document and distinct term."""
    return _tf(spark, tables_dir, resume_id)[0]


def fit_idf(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``term, df, idf`` over the corpus and one resume; idf = ln((N+2)/(df+1))."""
    tf, n = _tf(spark, tables_dir, resume_id)
    return FT.fit_idf(tf, n + 1)


def _weights(spark: SparkSession, tables_dir: str, resume_id: str | None) -> DataFrame:
    tf, n = _tf(spark, tables_dir, resume_id)
    # Read for the document frequencies and again for the weights: counted once.
    tf = stored(tf, "term-counts")
    return FT.tfidf(tf, FT.fit_idf(tf, n + 1), ("id", "is_resume"))


def tfidf(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``id, is_resume, term, weight``: raw count times IDF."""
    return _weights(spark, tables_dir, resume_id)


def l2_normalize(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``id, is_resume, term, weight``: TF-IDF weights scaled to unit length."""
    return FT.l2_normalize(_weights(spark, tables_dir, resume_id), ("id", "is_resume"))


def cosine_similarity(spark: SparkSession, tables_dir: str, resume_id: str | None = None) -> DataFrame:
    """``id, similarity`` for postings sharing a term with the resume, unrounded."""
    unit = FT.l2_normalize(_weights(spark, tables_dir, resume_id), ("id", "is_resume"))
    resume = unit.where(F.col("is_resume")).select("term", "weight")
    postings = unit.where(~F.col("is_resume")).select("id", "term", "weight")
    return FT.cosine_similarity(resume, postings)




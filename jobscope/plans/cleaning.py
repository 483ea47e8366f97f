"""Cleaning jobs over the postings table: each step of the text cleaning,
and the completeness and length filters, applied to every posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from jobscope.functions import text as T
from jobscope.operators.corpus import drop_incomplete as _drop_incomplete
from jobscope.operators.corpus import drop_short_text as _drop_short_text
from jobscope.session import read_table


def _descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_postings").select("id", "description")


def fold_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, text``: each description lower-cased."""
    return _descriptions(spark, tables_dir).select("id", T.fold_case("description").alias("text"))


def space_separators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, text``: each description with the 21 separators turned into spaces."""
    return _descriptions(spark, tables_dir).select("id", T.space_separators("description").alias("text"))


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, text``: each raw description keeping only a-z, 0-9, space, #, + and _."""
    return _descriptions(spark, tables_dir).select("id", T.strip_symbols("description").alias("text"))


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, text``: each description without decimal digits."""
    return _descriptions(spark, tables_dir).select("id", T.strip_digits("description").alias("text"))


def remove_stopwords(spark: SparkSession, tables_dir: str, stopwords: list[str] | None = None) -> DataFrame:
    """``id, text``: each description without stop words, single-spaced."""
    return _descriptions(spark, tables_dir).select(
        "id", T.remove_stopwords("description", stopwords).alias("text")
    )


def clean_text(spark: SparkSession, tables_dir: str, stopwords: list[str] | None = None) -> DataFrame:
    """``id, desc_clean``: each description fully cleaned for matching."""
    return _descriptions(spark, tables_dir).select("id", T.clean_text("description", stopwords).alias("desc_clean"))


def drop_short_text(spark: SparkSession, tables_dir: str, min_chars: int = 100) -> DataFrame:
    """``id, desc_clean`` of postings whose clean description has ``min_chars`` or more."""
    cleaned = _descriptions(spark, tables_dir).select("id", T.clean_text("description").alias("desc_clean"))
    return _drop_short_text(cleaned, min_chars)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with query, title, company and location all present."""
    postings = read_table(spark, tables_dir, "job_postings").select(
        "id", "job_query", "title", "company", "location"
    )
    return _drop_incomplete(postings)




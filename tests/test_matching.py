"""TF-IDF scoring: the hand-derived example, hashing, and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jobscope.operators import features as FT

POSTINGS = [(1, "spark sql spark"), (2, "sql database"), (3, "circuit design"), (4, "spark python")]
EXPECTED = {1: 0.169843, 2: 0.0, 3: 0.0, 4: 0.772207}


def _corpus(spark, rows=POSTINGS):
    return spark.createDataFrame(rows, "id bigint, desc_clean string")


def test_hashed_terms_are_the_buckets_of_words(spark):
    from pyspark.ml.feature import HashingTF

    docs = _corpus(spark, [(1, "spark sql spark"), (2, ""), (3, None)])
    got = {r.id: {t.term: t.tf for t in r.terms} for r in FT.document_terms(docs, num_features=1 << 18).collect()}
    bucket = HashingTF(numFeatures=1 << 18).indexOf
    assert got == {1: {bucket("spark"): 2, bucket("sql"): 1}, 2: {}, 3: {}}


def test_term_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "a", "b"],), ([],), (["x"],)], "w array<string>")
    got = [[(e.term, e.tf) for e in r[0]] for r in df.select(FT.term_counts(F.col("w"))).collect()]
    assert got == [[("a", 2), ("b", 3), ("c", 1)], [], [("x", 1)]]

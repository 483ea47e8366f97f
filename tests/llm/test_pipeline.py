"""The stages one after another, on made-up documents and on an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("table", ["docs", "no_docs"])
def test_stages(spark, request, tokenizers, tmp_path, table):
    request.getfixturevalue(table).select(*COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = rows.count()
        stage(spark, rows, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        rows = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert rows.columns == COLUMNS and rows.count() <= before
    assert (rows.count() > 0) == (table == "docs")


def test_documents_without_a_language_stay(spark, docs, texts):
    unlabelled = docs.select(*COLUMNS).withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.identified(spark, unlabelled, "").collect()}
    assert kept == {i for i, text in texts if any(c.isalpha() for c in text or "")}


def test_cuts_fall_between_characters(spark):
    """Made-up texts with replacement characters of their own; the copy's first and last common bytes lie inside characters."""
    shared = "".join(chr(0x4E00 + 7 * i) for i in range(30))
    found = ["a\ufffdb", f"\u00e9{shared}\u00e9", f"\ufffd\u00e8\u00a9{shared}\u00e8\ufffd"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(found)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert kept == {0: found[0], 1: found[1], 2: "\ufffd\u00e8\ufffd"}

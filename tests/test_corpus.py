"""Postings de-duplication, numbering and incremental merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobscope.operators import corpus as C

SCHEMA = "id long, job_query string, title string, company string, location string, description string, inserted_at timestamp"


def _postings(spark):
    d = dt.datetime(2026, 3, 1)
    rows = [
        (1, "q", "t", "c", "l", "desc", d),
        (2, "q", "t", "c", "l", "desc", d + dt.timedelta(days=1)),
        (3, "q", "t", "c", "l", "Desc", d + dt.timedelta(days=1)),
        (4, None, "t", "c", "l", None, d + dt.timedelta(days=2)),
        (5, None, "t", "c", "l", None, d + dt.timedelta(days=3)),
        (6, "q", "", "c", "l", "x", d + dt.timedelta(days=3)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_dedup_keeps_smallest_id_and_null_equals_null(spark):
    got = sorted(r.id for r in C.dedup_postings(_postings(spark)).collect())
    assert got == [1, 3, 4, 6]


def test_assign_ids_is_gap_free(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("id"), (F.col("id") % 5).alias("k"))
    numbered = C.assign_ids(df.repartition(7), [F.col("k"), F.col("id")], start=1, name="seq").collect()
    pairs = sorted((r.k, r.id, r.seq) for r in numbered)
    assert [p[2] for p in pairs] == list(range(1, 998))


def test_daily_merges(spark):
    postings = _postings(spark)
    days = [r[0] for r in postings.select(F.to_date("inserted_at")).distinct().orderBy(1).collect()]
    table = None
    for day in days:
        batch = postings.where(F.to_date("inserted_at") == F.lit(day))
        added = C.merge_postings(table, batch)
        table = added if table is None else table.unionByName(added)
        again = C.merge_postings(table, batch)
        assert again.count() == 0
    final = sorted(r.id for r in C.dedup_postings(table).collect())
    assert final == sorted(r.id for r in C.dedup_postings(postings).collect())
    replayed = C.replay_daily_merges(postings, F.to_date("inserted_at")).drop("_day")
    assert sorted(tuple(r) for r in replayed.collect()) == sorted(tuple(r) for r in table.collect())


def test_prepare_corpus_filters(spark):
    long_text = "word " * 30
    rows = [
        (1, "q", "t", "c", "l", long_text, None),
        (2, "q", "t", "c", "l", long_text, None),
        (3, "q", "t", "", "l", long_text, None),
        (4, "q", "t", "c", "l", "short", None),
    ]
    corpus = C.prepare_corpus(spark.createDataFrame(rows, SCHEMA))
    assert [r.id for r in corpus.collect()] == [1]


def test_texts_are_cleaned_once(spark):
    postings = spark.range(1).selectExpr("id", "'q' job_query", "'t' title", "'c' company", "'l' location", "string(id) description")
    plan = C.prepare_corpus(postings)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "regexp_replace" in line for line in plan.splitlines())


def test_only_distinct_postings_are_cleaned_and_once(spark):
    plan = C.prepare_corpus(_postings(spark))._jdf.queryExecution().optimizedPlan().toString()
    before, _, after = plan.partition("Aggregate [")
    # A plan is printed from its last step to its first.
    assert (before.count("lower("), after.count("lower(")) == (1, 0)

"""Scans read only what a job needs: pushed filters and pruned columns."""

from __future__ import annotations

from jobscope.functions.text import SEPARATORS, space_separators
from jobscope.plans import cleaning, corpus, salary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_filter_reaches_the_scan(spark, small):
    plan = _plan(corpus.postings_for_job(spark, small, "data engineer"))
    assert "PushedFilters: [IsNotNull(job_query), EqualTo(job_query,data engineer)]" in plan


def test_city_filter_reaches_the_scan(spark, small):
    plan = _plan(salary.salary_by_location(spark, small, "Port Calloway, CA"))
    assert "EqualTo(loc,Port Calloway, CA)" in plan


def test_cleaning_reads_two_columns(spark, small):
    plan = _plan(cleaning.clean_text(spark, small))
    assert "ReadSchema: struct<id:bigint,description:string>" in plan


def test_weights_count_terms_once(spark, small):
    plan = _plan(corpus.l2_normalize(spark, small))
    assert "term-counts" in plan and "desc_clean" not in plan


def test_separators_become_spaces_without_a_lookup_per_character(spark):
    row = spark.createDataFrame([(f"a{SEPARATORS}b-c\\d",)], "t string").select(space_separators("t").alias("t"))
    assert "translate" not in _plan(row) and row.first().t == f"a{' ' * 21}b-c\\d"

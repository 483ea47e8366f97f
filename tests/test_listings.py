"""Which stored listing bodies are read, and why others are set aside.  All bodies are made up."""

from __future__ import annotations

import pytest

SCHEMA = "listing_id long, job_query string, page int, fetched_at timestamp, status int, body string"


def _listings(spark, bodies):
    return spark.createDataFrame([(i, "q", 1, None, 200, b) for i, b in enumerate(bodies)], SCHEMA)


@pytest.mark.parametrize("count", [True, False])
def test_strict_demand_fails_on_unknown_labels(spark, count):
    from jobscope.operators.salary import encode_salaries

    facts = spark.createDataFrame([("J", "C, ST", 1, "High"), ("J", "C, ST", 1, "N/A")], "job string, loc string, salary_med int, demand string")
    coded = encode_salaries(facts, strict=True)
    with pytest.raises(Exception, match="unknown demand label"):
        coded.count() if count else coded.collect()


def test_salary_stats_and_cities(spark):
    from jobscope.operators.salary import postings_by_city, salary_stats

    facts = [("J", "A, ST", 10, "Low"), ("J", "A, ST", 10, "Low"), ("J", "B, ST", 20, None), ("J", "A, ST", 5000, "Low"), (None, "A, ST", 1, "Low"), ("J", "A, ST", None, "Low")]
    stats = salary_stats(spark.createDataFrame(facts, "job string, loc string, salary_med int, demand string")).collect()
    assert sorted(tuple(r) for r in stats) == [("J", False, 1, 5000, 5000, 5000.0), ("J", True, 2, 10, 20, 15.0)]
    places = ["Corrigan, TX 78701", "  Corrigan, TX ", "Corrigan, TX (+2 others)", "Remote", "Corrigan, TXX"]
    corpus = spark.createDataFrame([(p,) for p in places], "location string")
    cities = postings_by_city(corpus, spark.createDataFrame([("Corrigan, TX", 1.0, 2.0)], "location string, lon double, lat double"))
    assert sorted(tuple(r) for r in cities.collect()) == [("Corrigan, TX", 3, 1.0, 2.0), ("Corrigan, TXX", 1, None, None), ("Remote", 1, None, None)]


def test_salary_demand_relation(spark):
    from jobscope.operators.salary import salary_demand_relation

    facts = [("up", "A", 10, "Low"), ("up", "A", 10, "Low"), ("up", "B", 20, "Medium"), ("up", "C", 40, "Very High")]
    facts += [("down", "A", 10, "High"), ("down", None, 20, "Low"), ("flat", "A", 10, "Low"), ("flat", "B", 10, "High"), ("one", "A", 1, "Low")]
    facts += [("none", "A", 1, "low"), (None, "A", 1, "Low"), ("none", "A", None, "Low")]
    found = salary_demand_relation(spark.createDataFrame(facts, "job string, loc string, salary_med int, demand string"))
    assert sorted(tuple(r) for r in found.collect()) == [("down", 2, -1.0), ("flat", 2, None), ("one", 1, None), ("up", 3, 1.0)]


def test_merging_again_adds_nothing(spark, small, tmp_path):
    from jobscope.plans import io

    first = io.merge_new_postings(spark, small, str(tmp_path)).count()
    rows = spark.read.parquet(str(tmp_path / "rows")).count()
    assert io.merge_new_postings(spark, small, str(tmp_path)).count() == first
    assert spark.read.parquet(str(tmp_path / "rows")).count() == rows


def test_merging_a_day_that_has_grown(spark, tmp_path):
    """Made-up postings, of which some come after their day was merged."""
    from datetime import datetime

    from jobscope.plans import io

    schema = "id long, job_query string, title string, company string, location string, description string, inserted_at timestamp"
    row = lambda i, text, day: (i, "q", "t", "c", "l", text, datetime(2026, 3, day, 12))
    runs = [[row(2, "a", 1), row(3, "b", 2)], [row(4, "c", 2), row(5, "a", 2)], [row(1, "d", 1)], []]
    found = []
    for i in range(len(runs)):
        tables = str(tmp_path / str(i))
        spark.createDataFrame(sum(runs[: i + 1], []), schema).write.parquet(f"{tables}/job_postings.parquet")
        found.append(sorted(r.id for r in io.merge_new_postings(spark, tables, str(tmp_path / "merged")).collect()))
    assert found == [[2, 3], [2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4]]
    assert spark.read.parquet(str(tmp_path / "merged" / "rows")).count() == 4

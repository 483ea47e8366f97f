"""Sources and sinks: CSV round trips, stored corpus, resume folders."""

from __future__ import annotations
from jobscope.sources.extracts import read_extract, write_empty_extracts, write_extracts

# Postings made up for the test, with quotes, commas, CR, LF, tabs, padding.
ROWS = [
    (1, "data engineer", 'Say "hi", then', "Acme", "  Austin, TX ", "line1\r\nline2\nline3\ttab"),
    (2, "x", None, "", "Remote", "plain"),
]


def test_extracts_and_layout_check(spark, tmp_path):
    rows = spark.createDataFrame(
        [("Salt_Lake_City", "Salt Lake City, UT", "J", 10, 3)], "city_slug string, location string, job string, salary_med int, demand int"
    )
    target = str(tmp_path / "ex")
    write_extracts(rows, target, "city_slug", ["location", "job", "salary_med", "demand"])
    write_empty_extracts(spark, target, "city_slug", ["Richmond"], ["location", "job", "salary_med", "demand"])
    assert [tuple(r) for r in read_extract(spark, target, "city_slug", "Salt_Lake_City").collect()] == [
        ("Salt Lake City, UT", "J", 10, 3)
    ]
    assert read_extract(spark, target, "city_slug", "Richmond").collect() == []


def test_extracts_have_few_files(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('City_', id % 40) AS city_slug", "'J' AS job", "int(id) AS salary_med").repartition(10)
    write_extracts(rows, str(tmp_path / "ex"), "city_slug", ["job", "salary_med"])
    files_written = list((tmp_path / "ex").glob("city_slug=*/*.csv"))
    assert len(files_written) <= 40 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.option("header", True).csv(str(tmp_path / "ex")).count() == 400

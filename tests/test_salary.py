"""Salary keys, encodings, gazetteer parsing and chart data."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobscope.functions.keys import city_slug, encode_demand, job_slug
from jobscope.operators import salary as S


def test_slugs(spark):
    df = spark.createDataFrame(
        [("Network Engineer / Architect", "Salt Lake City, UT"),
         ("Integrated Circuit (IC) Design Engineer", "Corrigan,TX")],
        "job string, loc string",
    )
    rows = df.select(job_slug("job"), city_slug("loc")).collect()
    assert [tuple(r) for r in rows] == [
        ("NetworkEngineerArchitect", "Salt_Lake_City"),
        ("IntegratedCircuit(IC)DesignEngineer", "Corrigan"),
    ]


def test_encode_demand(spark):
    df = spark.createDataFrame([("Very Low",), ("Medium",), ("Very High",), ("high",), (None,)], "d string")
    assert [r[0] for r in df.select(encode_demand("d")).collect()] == [1, 3, 5, None, None]
    with pytest.raises(PySparkException):
        df.select(encode_demand("d", strict=True)).collect()


# Gazetteer text made up for the test: CRLF, uneven blank lines, a repeated
# city, an 'unknown' coordinate and a document missing a latitude line.
DOCS = [
    (1, "Name: A\r\nCapital Name: Alpha, AA \r\n\r\nCapital Latitude: 10.5\r\nCapital Longitude: -20\r\n"
        "Capital Name: Beta, BB\nCapital Latitude: unknown\nCapital Longitude: 3.25\n"),
    (2, "Capital Name: Alpha, AA\nCapital Latitude: 11\nCapital Longitude: -21\n"),
    (3, "Capital Name: Gamma, GG\nCapital Longitude: 5\n"),
]


def test_parse_gazetteer(spark):
    texts = spark.createDataFrame(DOCS, "doc_id long, text string")
    parsed, quarantined = S.parse_gazetteer(texts)
    got = {r.location: (r.lon, r.lat) for r in parsed.collect()}
    assert got == {"Alpha, AA": (-21.0, 11.0), "Beta, BB": (3.25, None)}
    assert [r.doc_id for r in quarantined.collect()] == [3]


def test_merge_primary_wins(spark):
    primary = spark.createDataFrame([("Alpha, AA", 1.0, 2.0)], "location string, lon double, lat double")
    secondary = spark.createDataFrame([("Alpha, AA", 9.0, 9.0), ("Beta, BB", 3.0, 4.0)], "location string, lon double, lat double")
    got = sorted(tuple(r) for r in S.merge_gazetteers(primary, secondary, with_source=True).collect())
    assert got == [("Alpha, AA", 1.0, 2.0, "primary"), ("Beta, BB", 3.0, 4.0, "parsed")]


def test_geocode_strict_and_density(spark):
    gaz = spark.createDataFrame([("A, AA", 15.0, 25.0), ("B, BB", 18.0, 29.0)], "location string, lon double, lat double")
    facts = spark.createDataFrame(
        [("J", "A, AA", 100, "High"), ("J", "A, AA", 100, "High"), ("J", "B, BB", 50, "Low"), ("J", "C, CC", 7, "Low")],
        "job string, loc string, salary_med int, demand string",
    )
    with pytest.raises(PySparkException):
        S.geocode(facts, gaz, strict=True).collect()
    cells = S.salary_density(facts, gaz, cell_deg=10.0).collect()
    assert [(r.cell_x, r.cell_y, r.points, r.salary_sum, r.salary_mean) for r in cells] == [(1, 2, 2, 150, 75.0)]
    prof = {(r.location, r.job): (r.salary, r.demand_level) for r in S.city_job_profile(facts).collect()}
    assert prof[("A, AA", "J")] == (100, 4)
    assert S.city_job_profile(facts, dedup=False).where(F.col("location") == "A, AA").first().salary == 200

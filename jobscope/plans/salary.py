"""Salary and gazetteer jobs: slices, encodings, geocoding, chart data and
the per-job and per-city extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.keys import city_slug as _city_slug
from jobscope.functions.keys import job_slug as _job_slug
from jobscope.operators import salary as S
from jobscope.operators.corpus import prepare_corpus
from jobscope.session import read_table, scratch_path
from jobscope.sources.extracts import write_empty_extracts, write_extracts


def _salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "salary_info")


def parse_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``location, lon, lat`` parsed from the gazetteer text."""
    return S.parse_gazetteer(read_table(spark, tables_dir, "gazetteer_texts"))[0]


def merge_gazetteers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The primary city list plus parsed cities it does not have."""
    return S.merge_gazetteers(read_table(spark, tables_dir, "city_coords"), parse_gazetteer(spark, tables_dir))


def build_gazetteer(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build, store and return the gazetteer (``location, lon, lat, source``).

    Documents whose name and coordinate counts differ are stored next to it
    in ``<path>/quarantine``.
    """
    target = path or scratch_path(spark, "gazetteer")
    parsed, quarantined = S.parse_gazetteer(read_table(spark, tables_dir, "gazetteer_texts"))
    merged = S.merge_gazetteers(read_table(spark, tables_dir, "city_coords"), parsed, with_source=True)
    # A gazetteer is built once per path; an existing one is never replaced.
    merged.write.mode("errorifexists").parquet(f"{target}/table")
    quarantined.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/table")


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer (``location, lon, lat``) as every salary job uses it."""
    return merge_gazetteers(spark, tables_dir)


def encode_demand(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every salary fact with its demand level."""
    return S.encode_salaries(_salaries(spark, tables_dir), strict)


def salary_stats_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each job pays, hourly pay kept apart from yearly pay."""
    return S.salary_stats(_salaries(spark, tables_dir))


def postings_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the jobs are: usable postings per city, with its coordinates."""
    return S.postings_by_city(prepare_corpus(read_table(spark, tables_dir, "job_postings")), gazetteer(spark, tables_dir))


def job_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``job, job_slug`` for every distinct job title."""
    jobs = _salaries(spark, tables_dir).select("job").where(F.col("job").isNotNull()).distinct()
    return jobs.select("job", _job_slug("job").alias("job_slug"))


def city_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``loc, city_slug`` for every distinct location."""
    locs = _salaries(spark, tables_dir).select("loc").where(F.col("loc").isNotNull()).distinct()
    return locs.select("loc", _city_slug("loc").alias("city_slug"))


def salary_by_job(spark: SparkSession, tables_dir: str, job: str = "Data Engineer") -> DataFrame:
    """One job's facts across cities."""
    return S.salary_by_job(_salaries(spark, tables_dir), job)


def salary_by_location(spark: SparkSession, tables_dir: str, location: str = "Port Calloway, CA") -> DataFrame:
    """One city's facts across jobs."""
    return S.salary_by_location(_salaries(spark, tables_dir), location)


def geocode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every salary fact with its city's coordinates."""
    return S.geocode(S.salary_facts(_salaries(spark, tables_dir)), gazetteer(spark, tables_dir), strict)


def salary_density(spark: SparkSession, tables_dir: str, cell_deg: float = 1.0, dedup: bool = True) -> DataFrame:
    """Salary density map data per job and grid cell."""
    return S.salary_density(_salaries(spark, tables_dir), gazetteer(spark, tables_dir), cell_deg, dedup)


def city_job_profile(
    spark: SparkSession, tables_dir: str, location: str | None = None, dedup: bool = True
) -> DataFrame:
    """City bar chart data per city and job."""
    return S.city_job_profile(_salaries(spark, tables_dir), location, dedup)


def demand_by_location(spark: SparkSession, tables_dir: str, job: str | None = None) -> DataFrame:
    """Demand level per job and city, with coordinates."""
    return S.demand_by_location(_salaries(spark, tables_dir), gazetteer(spark, tables_dir), job)


LOCATION_HEADER = ["location", "job", "salary_med", "demand"]
JOB_HEADER = ["job", "location", "salary_med", "demand", "lon", "lat"]


def export_by_location(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write one extract per gazetteer city; return each city's row count.

    Cities without facts get a header-only extract and a count of 0.
    """
    target = path or scratch_path(spark, "by-location")
    gaz = gazetteer(spark, tables_dir)
    rows = S.location_extracts(_salaries(spark, tables_dir), gaz)
    write_extracts(rows, target, "city_slug", LOCATION_HEADER)
    # Counted from the rows, not from the files: there are as many files as cities.
    counts = rows.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    cities = gaz.select("location", _city_slug("location").alias("city_slug"))
    result = cities.join(counts, "location", "left").select(
        "location", "city_slug", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    # Header-only extracts for slugs without rows.
    missing = cities.select("city_slug").distinct().join(rows.select("city_slug").distinct(), "city_slug", "left_anti")
    write_empty_extracts(spark, target, "city_slug", missing, LOCATION_HEADER)
    return result


def export_by_job(spark: SparkSession, tables_dir: str, path: str | None = None, strict: bool = False) -> DataFrame:
    """Write one geocoded, demand-encoded extract per job; return the rows."""
    target = path or scratch_path(spark, "by-job")
    rows = S.job_extracts(_salaries(spark, tables_dir), gazetteer(spark, tables_dir), strict)
    write_extracts(rows, target, "job_slug", JOB_HEADER)
    return rows


def salary_demand_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does demand go with pay?  Per job, the correlation between demand level and median salary."""
    return S.salary_demand_relation(_salaries(spark, tables_dir))

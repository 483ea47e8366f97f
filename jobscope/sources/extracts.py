"""Salary extracts: one CSV folder per key, written in one partitioned job.

A folder per job (``job_slug=...``) or per city (``city_slug=...``) replaces
one query and one file per key.  Readers pick a folder by its key, so they
only list and read that folder (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOCATION_LAYOUT = "location string, job string, salary_med int, demand int"
JOB_LAYOUT = "job string, location string, salary_med int, demand int, lon double, lat double"


def _tasks(spark: SparkSession) -> int:
    """How many tasks create files: set, as Spark would leave many small files to one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_extracts(rows: DataFrame, path: str, key: str, columns: list[str]) -> None:
    """Write ``columns`` as header CSV files under ``path/<key>=<value>/``.

    Each task gets a range of rows in the order of ``key`` and then all other
    columns, and writes one file per key it holds.  So most keys have one file
    however many tasks there are, and a hot key (a big city) is still shared
    between tasks.
    """
    (
        rows.select(key, *columns)
        .repartitionByRange(_tasks(rows.sparkSession), key, *columns)
        .sortWithinPartitions(key)
        .write.mode("errorifexists")
        .partitionBy(key)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def partition_dir(spark: SparkSession, path: str, key: str, value: str) -> str:
    """Folder of one partition value, escaped the way Spark names it."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path.rstrip('/')}/{key}={utils.escapePathName(value)}"


def write_empty_extracts(spark: SparkSession, path: str, key: str, values: DataFrame | list[str], header: list[str]) -> None:
    """Create a header-only CSV file in the folder of each key without rows.

    ``values``: the keys, as a list or as a table with the column ``key``.
    """
    keys = spark.createDataFrame([(v,) for v in values], f"{key} string") if isinstance(values, list) else values
    lines = keys.select(key, F.lit(",".join(header)).alias("value"))
    lines.repartition(_tasks(spark), key).write.mode("append").partitionBy(key).text(path)


def read_extract(spark: SparkSession, path: str, key: str, value: str, layout: str = LOCATION_LAYOUT) -> DataFrame:
    """Read one key's extract; a file whose header differs from ``layout`` fails.

    ``enforceSchema`` is off, so each file's header is checked against the
    expected column names instead of being silently reinterpreted.
    """
    return (
        spark.read.schema(layout)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(partition_dir(spark, path, key, value))
    )

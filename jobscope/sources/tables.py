"""Parquet tables that grow run by run.

Each run writes a folder of its own, ``run=<number>``.  A folder counts once
its write job has committed (``_SUCCESS``); what a stopped run left behind is
never read, and the next run takes a new number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _runs(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*{inside}"))
    return sorted(str(s.getPath().getParent() if inside else s.getPath()) for s in found or [])


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all committed runs under ``path``; None before the first."""
    done = _runs(spark, path, "/_SUCCESS")
    return spark.read.parquet(*done) if done else None


def append_run(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` under ``path`` as one run, all of them or none."""
    taken = _runs(df.sparkSession, path)
    number = 1 + max((int(x.rpartition("=")[2]) for x in taken), default=0)
    df.write.mode("errorifexists").parquet(f"{path}/run={number:06d}")

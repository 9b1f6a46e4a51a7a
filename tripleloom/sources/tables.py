"""Named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.session import JOB_CONF


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).reports`` reads ``reports.parquet``.

    It also gives the session the settings that the jobs assume.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        for key, value in JOB_CONF.items():
            spark.conf.set(key, value)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

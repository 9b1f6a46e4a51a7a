"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripleloom.session import fresh_path, remove_path

_written: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder, and read back.

    What follows reads the files: nothing is computed twice, and a lost executor costs no work.
    """
    path = fresh_path(df.sparkSession, name)
    for paths in _written[-1:]:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate(spark: SparkSession) -> Iterator[None]:
    """What ``stored`` writes inside is deleted at the end."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            remove_path(spark, path)

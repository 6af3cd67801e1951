"""Intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result as Parquet below `spark.checkpoint.dir` and read it back.

    Later steps then start from files that every executor can reach, whatever
    happens to the executors that wrote them.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

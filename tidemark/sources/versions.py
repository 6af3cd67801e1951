"""Versions of a stored table: small JSON records, each written once and last.

What a version consists of is complete before its record appears, so readers
see the old version or the new one, whenever a writer stops.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _records(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        found = spark.read.json(f"{path}/manifests")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found if "manifest" in found.columns else None


def latest_version(spark: SparkSession, path: str) -> dict | None:
    """The record of the highest version below ``path``, None without any."""
    found = _records(spark, path)
    row = found.orderBy(F.col("version").desc()).first() if found else None
    return json.loads(row["manifest"]) if row else None


def publish_version(spark: SparkSession, path: str, record: dict) -> None:
    """Make ``record`` the current version; ``record["version"]`` is its number."""
    (spark.createDataFrame([{"manifest": json.dumps(record)}]).coalesce(1).write.mode("overwrite")
          .json(f"{path}/manifests/version={record['version']}"))

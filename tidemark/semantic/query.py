"""Metric requests over any model: all that a request can name, and how it is
computed, comes from the model's text."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")
AGGREGATES = ("min", "max", "avg", "sum", "count")


def _rounded(view: DataFrame, value: Column, places: int | None) -> Column:
    """Fractions are rounded and become doubles; whole numbers and dates stay."""
    kind = view.agg(value.alias("v")).schema["v"].dataType.typeName()
    return F.round(value, places).cast("double") if places is not None and kind in ("double", "float", "decimal") else value

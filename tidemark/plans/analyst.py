"""Analyst jobs: the semantic view, structured and English metric requests,
verified queries, and the price-model questions in the agent log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..semantic import engine as E
from ..semantic.model import load_model, semantic_view as register_view
from ..semantic.query import query_model
from ..sources.tables import read_table
from .prices import load_clean_prices


def semantic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean price table as the model's typed columns, registered as a
    view under the model's table name."""
    return register_view(spark, load_model(), load_clean_prices(spark, tables_dir))


def semantic_query(spark: SparkSession, tables_dir: str,
                   metrics: tuple[str, ...] = ("avg_close_price", "max_close_price",
                                               "min_close_price", "total_volume"),
                   dimensions: tuple[str, ...] = ("ticker", "month"),
                   filters: tuple[str, ...] = ("last_year",),
                   tickers: list[str] | None = None,
                   as_of: str | dt.date | None = None) -> DataFrame:
    """A structured metric request in model terms; by default the four
    metrics per ticker and month over the last year."""
    return E.semantic_query(spark, load_model(), load_clean_prices(spark, tables_dir),
                            list(metrics), list(dimensions), list(filters), tickers, as_of)


def answer_structured_analyst_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured metric requests of the agent log, answered in one job."""
    requests = E.structured_requests(read_table(spark, tables_dir, "tool_requests"))
    return E.answer_metric_requests(requests, load_clean_prices(spark, tables_dir))


def analyst_question_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = E.analyst_questions(read_table(spark, tables_dir, "tool_requests"))
    return E.question_terms(load_model(), questions)


def match_verified_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = E.analyst_questions(read_table(spark, tables_dir, "tool_requests"))
    return E.match_verified(questions, read_table(spark, tables_dir, "verified_queries"))


def query_by_synonym(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English analyst questions answered through the model's synonyms:
    e.g. "record close by symbol for the past year"."""
    model = load_model()
    clean = load_clean_prices(spark, tables_dir)
    questions = E.analyst_questions(read_table(spark, tables_dir, "tool_requests"))
    requests = E.questions_as_requests(model, questions, clean.select("ticker"))
    return E.answer_metric_requests(requests, clean)


def run_verified_queries(spark: SparkSession, tables_dir: str,
                         as_of: str | dt.date | None = None) -> DataFrame:
    """Run each stored verified query over the semantic view at a pinned
    as-of date; one row per result row: name, row number, row as JSON.

    The stored queries are a small fixed set that is part of the model, so
    they are read to the driver and each is planned once by Spark SQL.
    """
    view = semantic_view(spark, tables_dir)
    anchor = as_of or view.agg(F.max("date")).first()[0]
    if isinstance(anchor, str):
        anchor = dt.date.fromisoformat(anchor)
    stored = read_table(spark, tables_dir, "verified_queries").select("name", "sql_text").collect()
    results = []
    for row in sorted(stored, key=lambda r: r["name"]):
        df = spark.sql(row["sql_text"], args={"as_of": anchor})
        results.append(df.select(F.lit(row["name"]).alias("name"),
                                 F.to_json(F.struct(*df.columns)).alias("result")))
    if not results:
        return spark.createDataFrame([], "name string, result string")
    return reduce(DataFrame.unionByName, results)


def query_orders_by_model(spark: SparkSession, tables_dir: str, as_of: str = "2001-08-01") -> DataFrame:
    """Orders, their average and highest total price by priority and month over
    the last year, through a model that exists as text only."""
    return query_model(spark, load_model("orders.yaml"), read_table(spark, tables_dir, "orders"), as_of,
                       metrics=("order_count", "avg_total_price"), facts=(("max", "total_price"),),
                       dimensions=("priority",), grain="month")


ORDERS_BY_MODEL_SQL = """
SELECT o_orderpriority AS priority, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, count(*) AS order_count,
       round(avg(o_totalprice), 2) AS avg_total_price, round(max(o_totalprice), 2) AS max_total_price
FROM orders WHERE CAST(o_orderdate AS DATE) >= DATE '2001-08-01' - 365 GROUP BY 1, 2
"""

"""Agent tool calls: validation, activity reports and the price tools.

Requests carry a tool name and JSON arguments. Arguments are parsed once
into a VARIANT and read with typed accessors, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.dates import month_start, utc_date
from ..functions.text import normalize_query, strip_ws
from .common import top_k_per_group
from .prices import latest_close_on_or_before, normalize_ticker

TOOLS = ("search", "analyst", "price")
SEARCH_SERVICES = ("FILINGS_SEARCH", "HELP_SEARCH")
METRIC_NAMES = ("avg_close_price", "max_close_price", "min_close_price", "total_volume")


def raw_tool(tool: Column) -> Column:
    """Tool name trimmed and lower-cased, as the caller wrote it."""
    return F.lower(strip_ws(tool))


def known_tool(tool: Column) -> Column:
    """The tool when it is search, analyst or price, else NULL."""
    t = raw_tool(tool)
    return F.when(t.isin(*TOOLS), t)


def with_args(requests: DataFrame) -> DataFrame:
    """Add ``v``, the parsed arguments (NULL when not valid JSON)."""
    return requests.withColumn("v", J.parse(F.col("args")))


def _search_ok(v: Column) -> Column:
    limit_ok = ~J.has(v, "$.limit") | J.is_integer(v, "$.limit")
    service = J.get_string(v, "$.service")
    return J.is_string(v, "$.query") & F.coalesce(service.isin(*SEARCH_SERVICES), F.lit(False)) & limit_ok


def _analyst_ok(v: Column) -> Column:
    metrics = J.get_string_array(v, "$.metrics")
    all_known = F.forall(metrics, lambda m: F.coalesce(m.isin(*METRIC_NAMES), F.lit(False)))
    has_metrics = F.coalesce((F.size(metrics) > 0) & all_known, F.lit(False))
    return J.is_string(v, "$.question") | has_metrics


def _price_ok(v: Column) -> Column:
    return J.is_string(v, "$.ticker")


def validate(requests: DataFrame) -> DataFrame:
    """Add ``tool`` (normalized or NULL), ``problem`` (first that applies)
    and ``valid`` to requests with parsed arguments ``v``."""
    v = F.col("v")
    tool = known_tool(F.col("tool"))
    rule_ok = (F.when(tool == "search", _search_ok(v))
                .when(tool == "analyst", _analyst_ok(v))
                .when(tool == "price", _price_ok(v)))
    problem = (F.when(tool.isNull(), F.lit("unknown_tool"))
                .when(F.col("args").isNull(), F.lit("missing_args"))
                .when(~J.is_object(v), F.lit("bad_json"))
                .when(~rule_ok, F.lit("bad_args")))
    return (requests.withColumn("raw_tool", F.col("tool"))
                    .withColumn("tool", tool)
                    .withColumn("problem", problem)
                    .withColumn("valid", F.col("problem").isNull()))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed arguments and their validation columns."""
    return validate(with_args(requests))


def tool_calls_by_day(requests: DataFrame) -> DataFrame:
    """Calls, distinct users, anonymous and invalid calls per UTC day and tool."""
    checked = parsed_requests(requests)
    t = raw_tool(F.col("raw_tool"))
    tool = F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)
    return (checked.groupBy(utc_date("requested_at").alias("day"), tool.alias("tool"))
                   .agg(F.count(F.lit(1)).alias("calls"),
                        F.countDistinct("user_name").alias("users"),
                        F.count(F.when(F.col("user_name").isNull(), 1)).alias("anonymous"),
                        F.count(F.when(~F.col("valid"), 1)).alias("invalid")))


def search_queries(requests: DataFrame) -> DataFrame:
    """Search requests with a string query, normalized; empty ones dropped."""
    parsed = with_args(requests.where(raw_tool(F.col("tool")) == "search"))
    q = normalize_query(J.get_string(F.col("v"), "$.query"))
    return (parsed.where(J.is_object(F.col("v")))
                  .select("request_id", "requested_at", "user_name", q.alias("query"))
                  .where(F.col("query").isNotNull() & (F.col("query") != "")))


def top_search_queries(requests: DataFrame, n: int = 10) -> DataFrame:
    """Each month's ``n`` most frequent normalized queries."""
    counts = (search_queries(requests)
              .groupBy(month_start(utc_date("requested_at")).alias("month"), "query")
              .agg(F.count(F.lit(1)).alias("requests")))
    top = top_k_per_group(counts, ["month"], [F.col("requests").desc(), F.col("query")], n)
    return top.select("month", "rank", "query", "requests")


def approx_distinct_queries_per_day(requests: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact requests and approximate distinct queries and users per day.

    Theta sketches merge map-side, so a busy day never gathers its raw queries
    in one task. A sketch counts exactly up to ``2 ** log_size`` values; beyond
    that its standard error is ``2 ** (-log_size / 2)``, 0.8% by default.
    """
    def distinct(name: str) -> Column:
        sketch = F.theta_sketch_agg(name, F.lit(log_size))
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return (search_queries(requests).groupBy(utc_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), distinct("query").alias("distinct_queries"),
                 distinct("user_name").alias("distinct_users")))


def price_requests(requests: DataFrame) -> DataFrame:
    """Price calls with a string ticker: ticker, exchange and as-of date."""
    parsed = with_args(requests.where(raw_tool(F.col("tool")) == "price"))
    v = F.col("v")
    return (parsed.where(J.is_object(v) & J.is_string(v, "$.ticker"))
                  .select("request_id",
                          normalize_ticker(J.get_string(v, "$.ticker")).alias("ticker"),
                          F.try_variant_get(v, "$.exchange", "string").alias("exchange"),
                          utc_date("requested_at").alias("as_of")))


def price_lookup(requests: DataFrame, clean_prices: DataFrame) -> DataFrame:
    """The table-backed price tool: latest close on or before the call's day."""
    found = latest_close_on_or_before(price_requests(requests), clean_prices)
    return found.select("request_id", "ticker", "exchange", "as_of", "price_date", "close_price")


STOCK_PRICE_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION get_stock_price(ticker STRING, exchange STRING) "
    "RETURNS DOUBLE RETURN 185.88")


def register_stock_price_tool(spark: SparkSession) -> None:
    """Define the stock price tool as a SQL function: it always returns 185.88."""
    spark.sql(STOCK_PRICE_FUNCTION)


def scalar_tool(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Apply the stock price SQL function to every price request."""
    register_stock_price_tool(spark)
    return price_requests(requests).select(
        "request_id", "ticker", "exchange",
        F.expr("get_stock_price(ticker, exchange)").alias("price"))

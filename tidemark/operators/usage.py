"""Metered credit usage: de-duplication and usage reports.

Every report reads the clean log, where an event delivered twice counts
once. Sums of credits are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, utc_date
from ..functions.text import strip_ws
from .common import global_rank, top_k_per_group

CREDITS = "decimal(18,9)"
USAGE_COLUMNS = ["usage_id", "user_name", "service_name", "warehouse", "request_id",
                 "used_at", "credits"]


def clean_usage(raw: DataFrame) -> DataFrame:
    """One row per usage_id; rows sharing an id are copies of one event."""
    return raw.dropDuplicates(["usage_id"]).select(*USAGE_COLUMNS)


def usage_by_user(clean: DataFrame) -> DataFrame:
    """Total credits per named user, ranked highest first (ties by name)."""
    totals = (clean.where(F.col("user_name").isNotNull())
                   .groupBy(F.col("user_name").alias("USER_NAME"))
                   .agg(F.sum("credits").cast(CREDITS).alias("CREDITS")))
    ranked = global_rank(totals, [F.col("CREDITS").desc(), F.col("USER_NAME").asc()])
    return ranked.select("rank", "USER_NAME", "CREDITS")


def usage_by_user_day(clean: DataFrame) -> DataFrame:
    """Credits, distinct billed requests and meter events per user per UTC day."""
    return (clean.where(F.col("user_name").isNotNull())
                 .groupBy("user_name", utc_date("used_at").alias("day"))
                 .agg(F.sum("credits").cast(CREDITS).alias("credits"),
                      F.countDistinct("request_id").alias("requests"),
                      F.count(F.lit(1)).alias("events")))


def usage_by_service_month(clean: DataFrame) -> DataFrame:
    """Monthly credits per service, split into user-driven and maintenance."""
    maint = F.when(F.col("user_name").isNull(), F.col("credits"))
    out = (clean.groupBy("service_name", month_start(utc_date("used_at")).alias("month"))
                .agg(F.sum("credits").cast(CREDITS).alias("credits"),
                     F.coalesce(F.sum(maint), F.lit(0)).cast(CREDITS).alias("maintenance_credits"),
                     F.count(F.lit(1)).alias("events"),
                     F.countDistinct("user_name").alias("users")))
    return out.select("service_name", "month", "credits", "maintenance_credits",
                      (F.col("credits") - F.col("maintenance_credits")).cast(CREDITS).alias("user_credits"),
                      "events", "users")


def request_costs(clean: DataFrame) -> DataFrame:
    """Exact credits per (service, billed request)."""
    return (clean.where(F.col("request_id").isNotNull())
                 .groupBy("service_name", "request_id")
                 .agg(F.sum("credits").alias("cost")))


def request_cost_percentiles(clean: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of request cost per service.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a
    service with most of the requests never lands in one task whole. The
    rank error is at most n / accuracy; each answer is an observed cost.
    """
    costs = request_costs(clean)
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (costs.groupBy("service_name")
                 .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
                 .select("service_name", "requests", F.col("q")[0].alias("p50"),
                         F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def normalized_tool(tool) -> F.Column:
    """Tool name trimmed and lower-cased; 'unknown' when NULL or empty."""
    t = F.lower(strip_ws(tool))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def billing_reconciliation(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Billable calls never charged, charges with no call, and charges for
    free calls. Usage is summed per request before the join."""
    billed = (clean.where(F.col("request_id").isNotNull())
                   .groupBy("request_id").agg(F.sum("credits").alias("charged")))
    calls = requests.select(
        "request_id", F.lit(True).alias("known"),
        F.coalesce(F.lower(strip_ws(F.col("tool"))).isin("search", "analyst"),
                   F.lit(False)).alias("billable"))
    j = calls.join(billed, "request_id", "full_outer")
    issue = (F.when(F.col("known").isNull(), F.lit("orphan_charge"))
              .when(F.col("charged").isNull() & F.col("billable"), F.lit("unbilled"))
              .when(F.col("charged").isNotNull() & ~F.col("billable"), F.lit("free_call_charged")))
    credits = F.coalesce(F.col("charged"), F.lit(0)).cast(CREDITS)
    return (j.select("request_id", issue.alias("issue"), credits.alias("credits"))
             .where(F.col("issue").isNotNull()))


def top_users_by_month(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` heaviest named users per month with their share of the
    month's named-user credits."""
    named = clean.where(F.col("user_name").isNotNull()).withColumn(
        "month", month_start(utc_date("used_at")))
    per_user = named.groupBy("month", "user_name").agg(F.sum("credits").alias("credits"))
    month_total = (
        named.groupBy("month").agg(F.sum("credits").alias("total")))
    top = top_k_per_group(per_user, ["month"], [F.col("credits").desc(), F.col("user_name")], n)
    return (top.join(month_total, "month")
               .select("month", "rank", "user_name", F.col("credits").cast(CREDITS).alias("credits"),
                       (F.col("credits").cast("double") / F.col("total").cast("double")).alias("share")))


def credits_by_tool(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Billed requests, total and average credits per (tool, service)."""
    per_request = (clean.where(F.col("request_id").isNotNull())
                        .groupBy("request_id", "service_name")
                        .agg(F.sum("credits").alias("credits")))
    tools = requests.select("request_id", normalized_tool(F.col("tool")).alias("tool"))
    return (per_request.join(tools, "request_id")
                       .groupBy("tool", "service_name")
                       .agg(F.count(F.lit(1)).alias("requests"),
                            F.sum("credits").cast(CREDITS).alias("credits"))
                       .withColumn("avg_credits",
                                   (F.col("credits") / F.col("requests")).cast("double")))


def agent_sessions(requests: DataFrame, clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each named user's calls grouped into sessions, with their cost.

    ``requests`` needs request_id, requested_at, user_name and valid. A call
    more than ``gap_minutes`` after the user's previous one starts a session.
    """
    in_order = Window.partitionBy("user_name").orderBy("requested_at", "request_id")
    micros = F.unix_micros("requested_at")
    pause = micros - F.lag(micros).over(in_order)
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    spent = clean.groupBy("request_id").agg(F.sum("credits").alias("credits"))
    named = requests.where(F.col("user_name").isNotNull()).withColumn("starts", starts)
    return (named.withColumn("session", F.sum("starts").over(in_order))
                 .join(spent, "request_id", "left")
                 .groupBy("user_name", "session")
                 .agg(F.min("requested_at").alias("session_start"), F.max("requested_at").alias("session_end"),
                      F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("valid")).alias("invalid"),
                      F.coalesce(F.sum("credits"), F.lit(0)).cast(CREDITS).alias("credits"))
                 .drop("session"))

"""Usage jobs over the metered credit log, with SQL statements of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import usage as U
from ..operators.tools import parsed_requests
from ..session import fresh_dir
from ..sources.tables import read_table
from .tools import PARSE_TOOL_REQUESTS_SQL


def load_clean_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.clean_usage(read_table(spark, tables_dir, "credit_usage"))


def write_clean_usage(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    load_clean_usage(spark, tables_dir).write.mode("overwrite").parquet(out_path)
    return out_path


def clean_credit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit log without twice-delivered events; written as a table."""
    path = write_clean_usage(spark, tables_dir, f"{fresh_dir(spark, 'usage')}/usage")
    return spark.read.parquet(path)


def usage_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.usage_by_user(load_clean_usage(spark, tables_dir))


def usage_by_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.usage_by_user_day(load_clean_usage(spark, tables_dir))


def usage_by_service_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.usage_by_service_month(load_clean_usage(spark, tables_dir))


def request_cost_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.request_cost_percentiles(load_clean_usage(spark, tables_dir))


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.billing_reconciliation(load_clean_usage(spark, tables_dir),
                                    read_table(spark, tables_dir, "tool_requests"))


def top_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.top_users_by_month(load_clean_usage(spark, tables_dir))


def agent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's agent calls in sessions parted by pauses of over half an hour."""
    requests = parsed_requests(read_table(spark, tables_dir, "tool_requests"))
    return U.agent_sessions(requests, load_clean_usage(spark, tables_dir))


def credits_by_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.credits_by_tool(load_clean_usage(spark, tables_dir),
                             read_table(spark, tables_dir, "tool_requests"))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

CLEAN_USAGE_SQL = """
SELECT usage_id, user_name, service_name, warehouse, request_id, used_at, credits
FROM (SELECT *, row_number() OVER (PARTITION BY usage_id) AS rn FROM credit_usage)
WHERE rn = 1
"""

USAGE_BY_USER_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL}),
t AS (SELECT user_name AS USER_NAME, CAST(sum(credits) AS DECIMAL(18,9)) AS CREDITS
      FROM u WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY CREDITS DESC, USER_NAME) AS INTEGER) AS rank,
       USER_NAME, CREDITS FROM t
"""

USAGE_BY_USER_DAY_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL})
SELECT user_name, CAST(used_at AS DATE) AS day, CAST(sum(credits) AS DECIMAL(18,9)) AS credits,
       count(DISTINCT request_id) AS requests, count(*) AS events
FROM u WHERE user_name IS NOT NULL GROUP BY 1, 2
"""

USAGE_BY_SERVICE_MONTH_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL})
SELECT service_name, CAST(date_trunc('month', CAST(used_at AS DATE)) AS DATE) AS month,
       CAST(sum(credits) AS DECIMAL(18,9)) AS credits,
       CAST(coalesce(sum(credits) FILTER (WHERE user_name IS NULL), 0) AS DECIMAL(18,9)) AS maintenance_credits,
       CAST(coalesce(sum(credits) FILTER (WHERE user_name IS NOT NULL), 0) AS DECIMAL(18,9)) AS user_credits,
       count(*) AS events, count(DISTINCT user_name) AS users
FROM u GROUP BY 1, 2
"""

BILLING_RECONCILIATION_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL}),
b AS (SELECT request_id, sum(credits) AS charged FROM u WHERE request_id IS NOT NULL GROUP BY 1),
r AS (SELECT request_id, coalesce(lower(trim(tool)) IN ('search', 'analyst'), false) AS billable
      FROM tool_requests)
SELECT r.request_id, 'unbilled' AS issue, CAST(0 AS DECIMAL(18,9)) AS credits
FROM r LEFT JOIN b USING (request_id) WHERE r.billable AND b.request_id IS NULL
UNION ALL
SELECT b.request_id, 'orphan_charge', CAST(b.charged AS DECIMAL(18,9))
FROM b LEFT JOIN r USING (request_id) WHERE r.request_id IS NULL
UNION ALL
SELECT b.request_id, 'free_call_charged', CAST(b.charged AS DECIMAL(18,9))
FROM b JOIN r USING (request_id) WHERE NOT r.billable
"""

TOP_USERS_BY_MONTH_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL}),
m AS (SELECT CAST(date_trunc('month', CAST(used_at AS DATE)) AS DATE) AS month, user_name,
             sum(credits) AS credits
      FROM u WHERE user_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY credits DESC, user_name) AS rank,
             sum(credits) OVER (PARTITION BY month) AS total FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, user_name, CAST(credits AS DECIMAL(18,9)) AS credits,
       CAST(credits AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 5
"""

CREDITS_BY_TOOL_SQL = f"""
WITH u AS ({CLEAN_USAGE_SQL})
SELECT CASE WHEN t.tool IS NULL OR trim(t.tool) = '' THEN 'unknown' ELSE lower(trim(t.tool)) END AS tool,
       u.service_name, count(DISTINCT u.request_id) AS requests,
       CAST(sum(u.credits) AS DECIMAL(18,9)) AS credits,
       CAST(sum(u.credits) AS DOUBLE) / count(DISTINCT u.request_id) AS avg_credits
FROM u JOIN tool_requests t ON t.request_id = u.request_id
GROUP BY 1, 2
"""

AGENT_SESSIONS_SQL = f"""
WITH clean AS ({CLEAN_USAGE_SQL}), checked AS ({PARSE_TOOL_REQUESTS_SQL}),
calls AS (
  SELECT request_id, user_name, requested_at, valid,
         coalesce(requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
  FROM tool_requests JOIN checked USING (request_id) WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY requested_at, request_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY requested_at, request_id) AS session FROM calls),
spent AS (SELECT request_id, sum(credits) AS credits FROM clean GROUP BY request_id)
SELECT user_name, min(requested_at), max(requested_at), count(*), count(*) FILTER (NOT valid),
       coalesce(sum(credits), 0)::DECIMAL(18,9)
FROM numbered LEFT JOIN spent USING (request_id) GROUP BY user_name, session
"""

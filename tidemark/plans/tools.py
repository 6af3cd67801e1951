"""Tool-call jobs: validation with quarantine, activity reports and the two
price tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tools as TL
from ..session import fresh_dir
from ..sources.tables import read_table
from .prices import CLEAN_PRICES_SQL, load_clean_prices


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tool_requests")


def write_request_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the invalid requests with their problem to a quarantine table."""
    checked = TL.parsed_requests(_requests(spark, tables_dir))
    (checked.where(~F.col("valid"))
            .select("request_id", "requested_at", "user_name", F.col("raw_tool").alias("tool"),
                    "args", "problem")
            .write.mode("overwrite").parquet(out_path))
    return out_path


def parse_tool_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its normalized tool, validity and first problem;
    invalid ones are also written to a quarantine table."""
    write_request_quarantine(spark, tables_dir, f"{fresh_dir(spark, 'requests')}/quarantine")
    return (TL.parsed_requests(_requests(spark, tables_dir))
              .select("request_id", "tool", "valid", "problem"))


def tool_calls_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.tool_calls_by_day(_requests(spark, tables_dir))


def top_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.top_search_queries(_requests(spark, tables_dir))


def approx_distinct_queries_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.approx_distinct_queries_per_day(_requests(spark, tables_dir))


def price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.price_lookup(_requests(spark, tables_dir), load_clean_prices(spark, tables_dir))


def scalar_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.scalar_tool(spark, _requests(spark, tables_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

_PARSED_SQL = """
SELECT request_id, requested_at, user_name, tool AS raw_tool, args,
       CASE WHEN lower(trim(tool)) IN ('search', 'analyst', 'price') THEN lower(trim(tool)) END AS t,
       CASE WHEN json_valid(args) THEN CAST(args AS JSON) END AS j
FROM tool_requests
"""

PARSE_TOOL_REQUESTS_SQL = f"""
WITH p AS ({_PARSED_SQL}),
c AS (SELECT *,
  CASE WHEN t IS NULL THEN 'unknown_tool'
       WHEN args IS NULL THEN 'missing_args'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
       WHEN t = 'search' AND NOT (
              coalesce(json_type(j, '$.query') = 'VARCHAR', false)
          AND coalesce(json_type(j, '$.service') = 'VARCHAR'
                       AND json_extract_string(j, '$.service') IN ('FILINGS_SEARCH', 'HELP_SEARCH'), false)
          AND (json_type(j, '$.limit') IS NULL OR json_type(j, '$.limit') IN ('BIGINT', 'UBIGINT')))
         THEN 'bad_args'
       WHEN t = 'analyst' AND NOT (
              coalesce(json_type(j, '$.question') = 'VARCHAR', false)
          OR coalesce(json_type(j, '$.metrics') = 'ARRAY' AND json_array_length(j, '$.metrics') > 0
               AND list_bool_and(list_transform(CAST(json_extract(j, '$.metrics[*]') AS VARCHAR[]),
                     lambda x: coalesce(x IN ('"avg_close_price"', '"max_close_price"',
                                         '"min_close_price"', '"total_volume"'), false))), false))
         THEN 'bad_args'
       WHEN t = 'price' AND NOT coalesce(json_type(j, '$.ticker') = 'VARCHAR', false) THEN 'bad_args'
  END AS problem
  FROM p)
SELECT request_id, t AS tool, problem IS NULL AS valid, problem FROM c
"""

TOOL_CALLS_BY_DAY_SQL = f"""
WITH v AS ({PARSE_TOOL_REQUESTS_SQL})
SELECT CAST(r.requested_at AS DATE) AS day,
       CASE WHEN r.tool IS NULL OR trim(r.tool) = '' THEN 'unknown' ELSE lower(trim(r.tool)) END AS tool,
       count(*) AS calls, count(DISTINCT r.user_name) AS users,
       count(*) FILTER (WHERE r.user_name IS NULL) AS anonymous,
       count(*) FILTER (WHERE NOT v.valid) AS invalid
FROM tool_requests r JOIN v USING (request_id)
GROUP BY 1, 2
"""

_SEARCH_QUERIES_SQL = """
SELECT request_id, requested_at, user_name,
       lower(regexp_replace(trim(json_extract_string(j, '$.query'), E' \\t\\n\\r\\x0B\\x0C'), '\\s+', ' ', 'g')) AS query
FROM (SELECT *, CASE WHEN json_valid(args) THEN CAST(args AS JSON) END AS j FROM tool_requests
      WHERE lower(trim(tool)) = 'search')
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.query') = 'VARCHAR'
"""

TOP_SEARCH_QUERIES_SQL = f"""
WITH q AS ({_SEARCH_QUERIES_SQL}),
c AS (SELECT CAST(date_trunc('month', CAST(requested_at AS DATE)) AS DATE) AS month, query, count(*) AS requests
      FROM q WHERE query <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY requests DESC, query) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, query, requests FROM r WHERE rank <= 10
"""

PRICE_LOOKUP_SQL = """
WITH clean AS ({clean}),
p AS (SELECT request_id, upper(trim(json_extract_string(j, '$.ticker'))) AS ticker,
             json_extract_string(j, '$.exchange') AS exchange, CAST(requested_at AS DATE) AS as_of
      FROM (SELECT *, CASE WHEN json_valid(args) THEN CAST(args AS JSON) END AS j FROM tool_requests
            WHERE lower(trim(tool)) = 'price')
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ticker') = 'VARCHAR'),
m AS (SELECT p.request_id, max(c.date) AS price_date FROM p JOIN clean c
        ON c.ticker = p.ticker AND c.date <= p.as_of AND c.close_price IS NOT NULL GROUP BY 1)
SELECT p.request_id, p.ticker, p.exchange, p.as_of, m.price_date, c.close_price
FROM p LEFT JOIN m USING (request_id)
LEFT JOIN clean c ON c.ticker = p.ticker AND c.date = m.price_date
""".format(clean=CLEAN_PRICES_SQL)

SCALAR_TOOL_SQL = """
SELECT request_id, upper(trim(json_extract_string(j, '$.ticker'))) AS ticker,
       json_extract_string(j, '$.exchange') AS exchange, 185.88::DOUBLE AS price
FROM (SELECT *, CASE WHEN json_valid(args) THEN CAST(args AS JSON) END AS j FROM tool_requests
      WHERE lower(trim(tool)) = 'price')
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ticker') = 'VARCHAR'
"""

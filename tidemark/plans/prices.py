"""Price jobs: the cleaned feed, its quality report and the price metrics.

The SQL constants state the same results in plain SQL over the raw tables
(registered as views under their table names); tests run them on DuckDB
and compare. ``as_of`` defaults to the latest trading day in the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import strip_ws
from ..operators import prices as P
from ..session import fresh_dir
from ..sources.tables import read_table, snapshot_table


def load_clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.clean_prices(read_table(spark, tables_dir, "price_history"))


def write_clean_prices(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the clean price table and its quality report; return both paths."""
    raw = read_table(spark, tables_dir, "price_history")
    clean_path, report_path = f"{out_dir}/prices", f"{out_dir}/price_problems"
    P.clean_prices(raw).write.mode("overwrite").parquet(clean_path)
    P.price_quality(raw).write.mode("overwrite").parquet(report_path)
    return clean_path, report_path


def clean_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker and trading day; writes it with its problem report."""
    clean_path, _ = write_clean_prices(spark, tables_dir, fresh_dir(spark, "prices"))
    return spark.read.parquet(clean_path)


def price_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with problems: repeats, corrections, missing prices,
    high below low and unclean tickers."""
    return P.price_quality(read_table(spark, tables_dir, "price_history"))


def clone_price_history(spark: SparkSession, tables_dir: str,
                        namespace: str = "analyst_workspace",
                        name: str = "stock_price_history") -> DataFrame:
    """Independent full copy of the shared price table in a namespace,
    replacing any earlier copy of the same name."""
    source = read_table(spark, tables_dir, "price_history")
    table = snapshot_table(spark, source, namespace, name)
    return spark.table(table)


def prices_in_period(spark: SparkSession, tables_dir: str, period: str = "last_year",
                     as_of: str | dt.date | None = None) -> DataFrame:
    clean = load_clean_prices(spark, tables_dir)
    return P.in_period(clean, period, P.resolve_as_of(clean, as_of))


def ticker_metrics(spark: SparkSession, tables_dir: str, period: str = "last_year",
                   as_of: str | dt.date | None = None) -> DataFrame:
    clean = load_clean_prices(spark, tables_dir)
    rows = P.in_period(clean, period, P.resolve_as_of(clean, as_of))
    return P.ticker_metrics(rows, ["ticker"])


def average_close_by_month(spark: SparkSession, tables_dir: str, ticker: str = "QXRA",
                           as_of: str | dt.date | None = None) -> DataFrame:
    """Verified query: a ticker's average close per month, year to date."""
    clean = load_clean_prices(spark, tables_dir)
    as_of_col = P.resolve_as_of(clean, as_of)
    rows = P.in_period(clean, "year_to_date", as_of_col).where(
        F.col("ticker") == P.normalize_ticker(F.lit(ticker)))
    close = F.col("close_price")
    return (rows.groupBy(month_start("date").alias("month"))
                .agg((F.sum(close).cast("double") / F.count(close)).alias("avg_close"))
                .orderBy("month"))


def total_volume_last_30_days(spark: SparkSession, tables_dir: str, ticker: str = "ZVEK",
                              as_of: str | dt.date | None = None) -> DataFrame:
    """Verified query: one row with a ticker's volume over the last 30 days."""
    clean = load_clean_prices(spark, tables_dir)
    rows = P.in_period(clean, "last_30_days", P.resolve_as_of(clean, as_of)).where(
        F.col("ticker") == P.normalize_ticker(F.lit(ticker)))
    return rows.agg(F.sum("volume").cast("bigint").alias("total_volume"))


def period_return(spark: SparkSession, tables_dir: str, period: str = "last_year",
                  as_of: str | dt.date | None = None) -> DataFrame:
    clean = load_clean_prices(spark, tables_dir)
    rows = P.in_period(clean, period, P.resolve_as_of(clean, as_of))
    return P.period_returns(rows).select("ticker", "first_date", "first_close",
                                         "last_date", "last_close", "return_pct")


def top_movers_last_30_days(spark: SparkSession, tables_dir: str,
                            as_of: str | dt.date | None = None) -> DataFrame:
    clean = load_clean_prices(spark, tables_dir)
    return P.top_movers(P.in_period(clean, "last_30_days", P.resolve_as_of(clean, as_of)))


def highest_price_year_to_date(spark: SparkSession, tables_dir: str,
                               as_of: str | dt.date | None = None) -> DataFrame:
    clean = load_clean_prices(spark, tables_dir)
    return P.highest_price(P.in_period(clean, "year_to_date", P.resolve_as_of(clean, as_of)))


def monthly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.monthly_ohlcv(load_clean_prices(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the enum ticker dimension with their date span."""
    return P.ticker_days(load_clean_prices(spark, tables_dir))


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history restated in today's shares."""
    return P.split_adjusted(load_clean_prices(spark, tables_dir))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_gaps(load_clean_prices(spark, tables_dir))


def filing_price_reaction(spark: SparkSession, tables_dir: str, days_after: int = 5) -> DataFrame:
    """Price move from each dated filing to ``days_after`` trading days later."""
    chunks = read_table(spark, tables_dir, "filing_chunks")
    filings = (chunks.where(F.col("document_date").isNotNull())
                     .select("document_name", "document_date").distinct()
                     .withColumn("ticker", F.upper(strip_ws(
                         F.split_part(F.col("document_name"), F.lit("_"), F.lit(1))))))
    return P.filing_reaction(filings, load_clean_prices(spark, tables_dir), days_after)


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).

CLEAN_PRICES_SQL = """
SELECT date, ticker, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, loaded_at
FROM (
  SELECT * REPLACE (upper(trim(ticker)) AS ticker),
         row_number() OVER (
           PARTITION BY upper(trim(ticker)), date
           ORDER BY loaded_at DESC, close_price DESC NULLS LAST,
                    open_price DESC NULLS LAST, high_price DESC NULLS LAST,
                    low_price DESC NULLS LAST, volume DESC NULLS LAST,
                    dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM price_history)
WHERE rn = 1
"""

AS_OF_SQL = "(SELECT max(date) FROM price_history)"

PRICE_QUALITY_SQL = """
WITH d AS (
  SELECT *, upper(trim(ticker)) AS norm, count(*) AS c
  FROM price_history GROUP BY ALL),
k AS (
  SELECT norm AS ticker, date,
         sum(c - 1) AS repeated_row,
         CASE WHEN count(*) >= 2 THEN count(*) ELSE 0 END AS correction,
         sum(CASE WHEN close_price IS NULL THEN c ELSE 0 END) AS null_close,
         sum(CASE WHEN open_price IS NULL THEN c ELSE 0 END) AS null_open,
         sum(CASE WHEN high_price < low_price THEN c ELSE 0 END) AS high_below_low,
         sum(CASE WHEN ticker <> norm THEN c ELSE 0 END) AS ticker_not_clean
  FROM d GROUP BY norm, date)
SELECT ticker, date, problem, CAST(row_count AS BIGINT) AS row_count FROM (
  UNPIVOT k ON repeated_row, correction, null_close, null_open, high_below_low, ticker_not_clean
  INTO NAME problem VALUE row_count)
WHERE row_count > 0
"""

TICKER_METRICS_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT ticker,
       CAST(sum(close_price) AS DOUBLE) / count(close_price) AS avg_close_price,
       max(close_price) AS max_close_price, min(close_price) AS min_close_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean WHERE date >= {AS_OF_SQL} - INTERVAL 365 DAY
GROUP BY ticker
"""

AVERAGE_CLOSE_BY_MONTH_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(close_price) AS DOUBLE) / count(close_price) AS avg_close
FROM clean
WHERE ticker = 'QXRA' AND date >= date_trunc('year', {AS_OF_SQL})
GROUP BY 1 ORDER BY 1
"""

TOTAL_VOLUME_LAST_30_DAYS_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean WHERE ticker = 'ZVEK' AND date >= {AS_OF_SQL} - INTERVAL 30 DAY
"""

# Returns in exact integer arithmetic: prices scaled by 10^4, the percentage
# by 10^2, rounded half away from zero.
_RETURN_SQL = """
CASE WHEN first_close = 0 THEN NULL ELSE
  sign((last_close - first_close) * first_close) *
  ((2 * abs(CAST((last_close - first_close) * 10000 AS HUGEINT) * 10000)
    + abs(CAST(first_close * 10000 AS HUGEINT)))
   // (2 * abs(CAST(first_close * 10000 AS HUGEINT)))) / 100.0 END
"""

PERIOD_RETURN_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
r AS (SELECT ticker, arg_min(close_price, date) AS first_close, min(date) AS first_date,
             arg_max(close_price, date) AS last_close, max(date) AS last_date
      FROM clean WHERE close_price IS NOT NULL AND date >= {AS_OF_SQL} - INTERVAL 365 DAY
      GROUP BY ticker)
SELECT ticker, first_date, first_close, last_date, last_close,
       CAST({_RETURN_SQL} AS DOUBLE) AS return_pct
FROM r
"""

TOP_MOVERS_LAST_30_DAYS_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
r AS (SELECT ticker, arg_min(close_price, date) AS first_close, min(date) AS first_date,
             arg_max(close_price, date) AS last_close, max(date) AS last_date
      FROM clean WHERE close_price IS NOT NULL AND date >= {AS_OF_SQL} - INTERVAL 30 DAY
      GROUP BY ticker),
q AS (SELECT ticker, CAST({_RETURN_SQL} AS DOUBLE) AS return_pct,
             (last_close - first_close) / first_close AS ex
      FROM r WHERE first_close <> 0 AND first_date <> last_date)
SELECT * FROM (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY ex DESC, ticker) AS INTEGER) AS rank,
         ticker, return_pct FROM q)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'down' AS direction, CAST(row_number() OVER (ORDER BY ex ASC, ticker) AS INTEGER) AS rank,
         ticker, return_pct FROM q)
WHERE rank <= 10
"""

HIGHEST_PRICE_YEAR_TO_DATE_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
y AS (SELECT * FROM clean WHERE date >= date_trunc('year', {AS_OF_SQL}))
SELECT ticker, max(high_price) AS max_high_price,
       min(date) FILTER (WHERE high_price = (SELECT max(high_price) FROM y y2 WHERE y2.ticker = y.ticker)) AS high_date
FROM y GROUP BY ticker
"""

MONTHLY_OHLCV_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(open_price, date) FILTER (WHERE open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, date) FILTER (WHERE close_price IS NOT NULL) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(dividends) AS DECIMAL(18,4)) AS dividends,
       count(*) AS trading_days
FROM clean GROUP BY ALL
"""

DIMENSION_VALUES_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days
FROM clean GROUP BY ticker
"""

PRICE_GAPS_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
cal AS (SELECT DISTINCT date FROM clean),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM clean GROUP BY ticker)
SELECT s.ticker, c.date FROM span s JOIN cal c ON c.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM clean p WHERE p.ticker = s.ticker AND p.date = c.date)
"""

PRICES_IN_PERIOD_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT * FROM clean WHERE date >= {AS_OF_SQL} - INTERVAL 365 DAY
"""

CLONE_PRICE_HISTORY_SQL = "SELECT * FROM price_history"

FILING_PRICE_REACTION_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
s AS (SELECT ticker, date, close_price,
             row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
      FROM clean WHERE close_price IS NOT NULL),
f AS (SELECT DISTINCT document_name, document_date,
             upper(trim(split_part(document_name, '_', 1))) AS ticker
      FROM filing_chunks WHERE document_date IS NOT NULL),
b AS (SELECT f.*, (SELECT min(n) FROM s WHERE s.ticker = f.ticker AND s.date >= f.document_date) AS n
      FROM f)
SELECT b.document_name, b.document_date, b.ticker, s0.date AS base_date, s0.close_price AS base_close,
       s5.date AS after_date, s5.close_price AS after_close,
       CAST(CASE WHEN s0.close_price = 0 OR s5.close_price IS NULL THEN NULL ELSE
         sign((s5.close_price - s0.close_price) * s0.close_price) *
         ((2 * abs(CAST((s5.close_price - s0.close_price) * 10000 AS HUGEINT) * 10000)
           + abs(CAST(s0.close_price * 10000 AS HUGEINT)))
          // (2 * abs(CAST(s0.close_price * 10000 AS HUGEINT)))) / 100.0 END AS DOUBLE) AS return_pct
FROM b JOIN s s0 ON s0.ticker = b.ticker AND s0.n = b.n
LEFT JOIN s s5 ON s5.ticker = b.ticker AND s5.n = b.n + 5
"""

SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
factors AS (
  SELECT *, coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits::DOUBLE ELSE 1 END) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS f FROM clean)
SELECT ticker, date, f, open_price::DOUBLE / f, high_price::DOUBLE / f, low_price::DOUBLE / f,
       close_price::DOUBLE / f, volume * f, dividends::DOUBLE / f FROM factors
"""

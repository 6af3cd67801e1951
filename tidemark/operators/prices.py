"""Daily price history: cleaning, quality checks, rollups and returns.

Every metric reads the cleaned feed: one row per (ticker, trading day), the
latest delivery winning. Tickers are trimmed and upper-cased.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_start, period_predicate
from ..functions.text import strip_ws
from .common import round_half_away

PRICE_COLUMNS = ["date", "ticker", "open_price", "high_price", "low_price",
                 "close_price", "volume", "dividends", "stock_splits", "loaded_at"]
# Tie-break order when two deliveries of a day share loaded_at.
_TIE_ORDER = ["close_price", "open_price", "high_price", "low_price", "volume",
              "dividends", "stock_splits"]


def normalize_ticker(ticker: Column) -> Column:
    """Ticker with surrounding whitespace removed, upper-cased."""
    return F.upper(strip_ws(ticker))


def clean_prices(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date): the delivery with the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the largest close, then open, high, low,
    volume, dividends and split ratio, NULL counting lowest. Implemented as
    a ``max`` over a struct whose field order is that preference, so the
    aggregate combines map-side and exact repeats cost nothing.
    """
    ranked = F.struct(*[F.col(c) for c in ["loaded_at", *_TIE_ORDER]])
    best = (raw.withColumn("ticker", normalize_ticker(F.col("ticker")))
               .groupBy("ticker", "date")
               .agg(F.max(ranked).alias("best")))
    return best.select("date", "ticker",
                       *[F.col(f"best.{c}").alias(c) for c in PRICE_COLUMNS
                         if c not in ("date", "ticker")])


def price_quality(raw: DataFrame) -> DataFrame:
    """Problems of raw price rows, one row per (ticker, date, problem).

    ``row_count`` counts the raw rows concerned: extra copies for
    ``repeated_row``, distinct rows for ``correction``, and affected rows
    for ``null_close``, ``null_open``, ``high_below_low`` and
    ``ticker_not_clean``.
    """
    distinct_rows = (raw.groupBy(*PRICE_COLUMNS).count()
                        .withColumn("norm", normalize_ticker(F.col("ticker"))))
    c = F.col("count")
    per_key = distinct_rows.groupBy(F.col("norm").alias("ticker"), "date").agg(
        F.sum(c - 1).alias("repeated_row"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("close_price").isNull(), c).otherwise(0)).alias("null_close"),
        F.sum(F.when(F.col("open_price").isNull(), c).otherwise(0)).alias("null_open"),
        F.sum(F.when(F.col("high_price") < F.col("low_price"), c).otherwise(0)).alias("high_below_low"),
        F.sum(F.when(F.col("ticker") != F.col("norm"), c).otherwise(0)).alias("ticker_not_clean"),
    ).withColumn("correction",
                 F.when(F.col("distinct_rows") >= 2, F.col("distinct_rows")).otherwise(0))
    problems = ["repeated_row", "correction", "null_close", "null_open",
                "high_below_low", "ticker_not_clean"]
    stacked = per_key.select(
        "ticker", "date",
        F.explode(F.array(*[F.struct(F.lit(p).alias("problem"),
                                     F.col(p).cast("bigint").alias("row_count"))
                            for p in problems])).alias("p"))
    return (stacked.select("ticker", "date", "p.problem", "p.row_count")
                   .where(F.col("row_count") > 0))


def latest_date(clean: DataFrame) -> dt.date:
    """Latest trading day in the feed, the default as-of date of reports."""
    return clean.agg(F.max("date")).first()[0]


def resolve_as_of(clean: DataFrame, as_of: str | dt.date | None) -> Column:
    return as_date(as_of if as_of is not None else latest_date(clean))


def in_period(clean: DataFrame, period: str, as_of: Column) -> DataFrame:
    """Rows of the cleaned feed inside a named period."""
    return clean.where(period_predicate("date", period, as_of))


def ticker_metrics(rows: DataFrame, group_cols: list[str | Column]) -> DataFrame:
    """The model's four metrics per group: average, highest and lowest close,
    total volume. The average is exact: a decimal sum over a count."""
    close = F.col("close_price")
    return rows.groupBy(*group_cols).agg(
        (F.sum(close).cast("double") / F.count(close)).alias("avg_close_price"),
        F.max(close).alias("max_close_price"),
        F.min(close).alias("min_close_price"),
        F.sum("volume").alias("total_volume"))


def monthly_ohlcv(clean: DataFrame) -> DataFrame:
    """Calendar-month bars per ticker: first open, high, low, last close,
    summed volume and dividends, and the number of trading days."""
    open_pick = F.when(F.col("open_price").isNotNull(),
                       F.struct("date", "open_price"))
    close_pick = F.when(F.col("close_price").isNotNull(),
                        F.struct("date", "close_price"))
    return (clean.groupBy("ticker", month_start("date").alias("month"))
                 .agg(F.min(open_pick).alias("o"),
                      F.max("high_price").alias("high_price"),
                      F.min("low_price").alias("low_price"),
                      F.max(close_pick).alias("c"),
                      F.sum("volume").alias("volume"),
                      F.sum("dividends").cast("decimal(18,4)").alias("dividends"),
                      F.count(F.lit(1)).alias("trading_days"))
                 .select("ticker", "month", F.col("o.open_price").alias("open_price"),
                         "high_price", "low_price",
                         F.col("c.close_price").alias("close_price"),
                         "volume", "dividends", "trading_days"))


def first_last_close(rows: DataFrame) -> DataFrame:
    """Per ticker, the earliest and latest non-NULL close with their dates."""
    pick = F.when(F.col("close_price").isNotNull(), F.struct("date", "close_price"))
    return (rows.groupBy("ticker")
                .agg(F.min(pick).alias("f"), F.max(pick).alias("l"))
                .where(F.col("f").isNotNull())
                .select("ticker",
                        F.col("f.date").alias("first_date"),
                        F.col("f.close_price").alias("first_close"),
                        F.col("l.date").alias("last_date"),
                        F.col("l.close_price").alias("last_close")))


def exact_return(first: Column, last: Column) -> Column:
    """(last - first) / first * 100 in decimal arithmetic; NULL when first is 0."""
    return F.when(first != 0, (last - first) * F.lit(100) / first)


def period_returns(rows: DataFrame) -> DataFrame:
    """Percentage change from the first to the last close per ticker,
    unadjusted for splits and dividends, rounded to two places."""
    fl = first_last_close(rows)
    return (fl.withColumn("exact", exact_return(F.col("first_close"), F.col("last_close")))
              .withColumn("return_pct", round_half_away(F.col("exact"))))


def top_movers(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest gains ('up') and losses ('down') over the rows given.

    Only tickers whose return comes from two different dates take part.
    Each side is a top-n without a full sort.
    """
    returns = (period_returns(rows)
               .where(F.col("exact").isNotNull()
                      & (F.col("first_date") != F.col("last_date"))))
    up = returns.orderBy(F.col("exact").desc(), F.col("ticker")).limit(n)
    down = returns.orderBy(F.col("exact").asc(), F.col("ticker")).limit(n)
    w_up = Window.orderBy(F.col("exact").desc(), F.col("ticker"))
    w_down = Window.orderBy(F.col("exact").asc(), F.col("ticker"))
    return (up.select(F.lit("up").alias("direction"),
                      F.row_number().over(w_up).alias("rank"), "ticker", "return_pct")
              .unionByName(
                down.select(F.lit("down").alias("direction"),
                            F.row_number().over(w_down).alias("rank"), "ticker", "return_pct")))


def highest_price(rows: DataFrame) -> DataFrame:
    """Per ticker, the largest high and the earliest date it occurs on."""
    pick = F.struct((-F.col("high_price")).alias("neg_high"), F.col("date"))
    return (rows.groupBy("ticker").agg(F.min(pick).alias("m"))
                .select("ticker", (-F.col("m.neg_high")).cast("decimal(18,4)").alias("max_high_price"),
                        F.col("m.date").alias("high_date")))


def ticker_days(clean: DataFrame) -> DataFrame:
    """The ticker dimension's values with first and last date and day count."""
    return clean.groupBy("ticker").agg(F.min("date").alias("first_date"),
                                       F.max("date").alias("last_date"),
                                       F.count(F.lit(1)).alias("trading_days"))


def _indexed_calendar(clean: DataFrame) -> DataFrame:
    """Every date on which any ticker trades, numbered in order.

    The calendar has at most one row per day of the feed's span, so the
    single-partition numbering and its broadcast stay small at any scale.
    """
    cal = clean.select("date").distinct()
    return cal.withColumn("day_index", F.row_number().over(Window.orderBy("date")))


def price_gaps(clean: DataFrame) -> DataFrame:
    """Calendar dates between a ticker's first and last day with no row.

    Consecutive rows of a ticker more than one calendar position apart
    enclose a gap; the missing positions are generated and mapped back to
    dates by an equi-join, so no ticker-by-calendar product is built.
    """
    cal = (_indexed_calendar(clean))
    days = clean.select("ticker", "date").join(cal, "date")
    w = Window.partitionBy("ticker").orderBy("day_index")
    gaps = (days.withColumn("next_index", F.lead("day_index").over(w))
                .where(F.col("next_index") > F.col("day_index") + 1)
                .select("ticker", F.explode(F.sequence(F.col("day_index") + 1,
                                                       F.col("next_index") - 1)).alias("day_index")))
    return gaps.join(cal, "day_index").select("ticker", "date")


def close_series(clean: DataFrame) -> DataFrame:
    """Rows with a non-NULL close, numbered per ticker in date order (``n``)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (clean.where(F.col("close_price").isNotNull())
                 .select("ticker", "date", "close_price", "loaded_at")
                 .withColumn("n", F.row_number().over(w)))


def next_close_by_day(series: DataFrame) -> DataFrame:
    """Map each calendar day up to a ticker's last close to the first close
    row on or after it: (ticker, day, n). Days before the first close map to
    row 1 through clamping by the caller."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = series.withColumn("prev_date", F.lag("date").over(w))
    start = F.coalesce(F.date_add(F.col("prev_date"), 1), F.col("date"))
    return prev.select("ticker", "n",
                       F.explode(F.sequence(start, F.col("date"))).alias("day"))


def last_close_by_day(series: DataFrame) -> DataFrame:
    """Map each calendar day from a ticker's first close to its last to the
    latest close row on or before it: (ticker, day, n)."""
    w = Window.partitionBy("ticker").orderBy("date")
    nxt = series.withColumn("next_date", F.lead("date").over(w))
    end = F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("date"))
    return nxt.select("ticker", "n",
                      F.explode(F.sequence(F.col("date"), end)).alias("day"))


def filing_reaction(filings: DataFrame, clean: DataFrame, days_after: int = 5) -> DataFrame:
    """Close on the first trading day on or after each filing date and
    ``days_after`` trading days later, with the percentage move.

    ``filings`` holds (document_name, document_date, ticker). The as-of step
    is an equi-join on (ticker, day) against a per-day map of the price
    series, so a hot ticker's many filings spread over many join keys.
    """
    series = close_series(clean)
    bounds = series.groupBy("ticker").agg(F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    lookup_day = F.greatest(F.col("document_date"), F.col("first_date"))
    f = (filings.join(bounds, "ticker")
                .where(F.col("document_date") <= F.col("last_date"))
                .withColumn("day", lookup_day))
    base = f.join(next_close_by_day(series), ["ticker", "day"])
    base_rows = series.select("ticker", "n", F.col("date").alias("base_date"),
                              F.col("close_price").alias("base_close"))
    after_rows = series.select("ticker", (F.col("n") - days_after).alias("n"),
                               F.col("date").alias("after_date"),
                               F.col("close_price").alias("after_close"))
    out = (base.join(base_rows, ["ticker", "n"])
               .join(after_rows, ["ticker", "n"], "left"))
    move = F.when(F.col("base_close") != 0,
                  (F.col("after_close") - F.col("base_close")) * F.lit(100) / F.col("base_close"))
    return out.select("document_name", "document_date", "ticker", "base_date", "base_close",
                      "after_date", "after_close", round_half_away(move).alias("return_pct"))


def latest_close_on_or_before(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """For (ticker, as_of) rows, the latest close on or before as_of.

    Adds ``price_date`` and ``close_price``; unknown tickers and dates before
    the first close keep their row with NULLs.
    """
    series = close_series(clean)
    bounds = series.groupBy("ticker").agg(F.max("date").alias("last_date"))
    day_map = last_close_by_day(series).join(
        series.select("ticker", "n", F.col("date").alias("price_date"), "close_price"),
        ["ticker", "n"]).drop("n")
    keyed = (requests.join(bounds, "ticker", "left")
                     .withColumn("day", F.least(F.col("as_of"), F.col("last_date"))))
    return keyed.join(day_map, ["ticker", "day"], "left").drop("day", "last_date")


def split_adjusted(clean: DataFrame) -> DataFrame:
    """Prices, volumes and dividends restated in today's shares: divided (and
    volumes multiplied) by the product of all later split ratios."""
    later = Window.partitionBy("ticker").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    ratio = F.when(F.col("stock_splits") > 0, F.col("stock_splits").cast("double")).otherwise(1.0)
    factor = F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    rows = clean.withColumn("ratio", ratio).withColumn("split_factor", factor)

    def per_share(name: str) -> Column:
        return (F.col(name).cast("double") / F.col("split_factor")).alias(name)
    return rows.select("ticker", "date", "split_factor", *map(per_share, ("open_price", "high_price", "low_price", "close_price")),
                       (F.col("volume") * F.col("split_factor")).alias("volume"), per_share("dividends"))

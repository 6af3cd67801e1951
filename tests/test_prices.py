import pytest

from tidemark.plans import prices as jobs
from tests.oracle import assert_same

CASES = [
    ("clean_price_history", jobs.clean_price_history, jobs.CLEAN_PRICES_SQL),
    ("price_quality_report", jobs.price_quality_report, jobs.PRICE_QUALITY_SQL),
    ("ticker_metrics", jobs.ticker_metrics, jobs.TICKER_METRICS_SQL),
    ("average_close_by_month", jobs.average_close_by_month, jobs.AVERAGE_CLOSE_BY_MONTH_SQL),
    ("total_volume_last_30_days", jobs.total_volume_last_30_days, jobs.TOTAL_VOLUME_LAST_30_DAYS_SQL),
    ("period_return", jobs.period_return, jobs.PERIOD_RETURN_SQL),
    ("top_movers_last_30_days", jobs.top_movers_last_30_days, jobs.TOP_MOVERS_LAST_30_DAYS_SQL),
    ("highest_price_year_to_date", jobs.highest_price_year_to_date, jobs.HIGHEST_PRICE_YEAR_TO_DATE_SQL),
    ("monthly_ohlcv", jobs.monthly_ohlcv, jobs.MONTHLY_OHLCV_SQL),
    ("dimension_values", jobs.dimension_values, jobs.DIMENSION_VALUES_SQL),
    ("price_gaps", jobs.price_gaps, jobs.PRICE_GAPS_SQL),
    ("prices_in_period", jobs.prices_in_period, jobs.PRICES_IN_PERIOD_SQL),
    ("filing_price_reaction", jobs.filing_price_reaction, jobs.FILING_PRICE_REACTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_price_jobs_match_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_clone_is_independent(spark, tables_dir):
    copy = jobs.clone_price_history(spark, tables_dir, namespace="clone_test", name="prices")
    n = assert_same(copy, jobs.CLONE_PRICE_HISTORY_SQL, tables_dir)
    # a second clone replaces the first completely instead of appending
    again = jobs.clone_price_history(spark, tables_dir, namespace="clone_test", name="prices")
    assert again.count() == n

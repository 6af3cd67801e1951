from tests.oracle import assert_same
from tidemark.plans import prices, usage


def test_agent_sessions(spark, tables_dir):
    columns = ["user_name", "session_start", "session_end", "calls", "invalid", "credits"]
    assert assert_same(usage.agent_sessions(spark, tables_dir), usage.AGENT_SESSIONS_SQL, tables_dir, columns)


def test_split_adjusted_prices(spark, tables_dir):
    assert assert_same(prices.split_adjusted_prices(spark, tables_dir), prices.SPLIT_ADJUSTED_PRICES_SQL, tables_dir)

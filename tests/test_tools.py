import pytest

from tidemark.plans import tools as jobs
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("parse_tool_requests", jobs.parse_tool_requests, jobs.PARSE_TOOL_REQUESTS_SQL),
    ("tool_calls_by_day", jobs.tool_calls_by_day, jobs.TOOL_CALLS_BY_DAY_SQL),
    ("top_search_queries", jobs.top_search_queries, jobs.TOP_SEARCH_QUERIES_SQL),
    ("price_lookup", jobs.price_lookup, jobs.PRICE_LOOKUP_SQL),
    ("scalar_tool", jobs.scalar_tool, jobs.SCALAR_TOOL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_tool_jobs_match_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_approx_distinct_within_five_percent(spark, tables_dir):
    got = {r["day"]: r for r in jobs.approx_distinct_queries_per_day(spark, tables_dir).collect()}
    want = duckdb_result(f"""
        WITH q AS ({jobs._SEARCH_QUERIES_SQL})
        SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
               count(DISTINCT query) AS dq, count(DISTINCT user_name) AS du
        FROM q WHERE query <> '' GROUP BY 1""", tables_dir)
    assert len(got) == len(want)
    for rec in want.itertuples():
        row = got[rec.day.date() if hasattr(rec.day, "date") else rec.day]
        assert row["requests"] == rec.requests
        assert abs(row["distinct_queries"] - rec.dq) <= 0.05 * rec.dq
        assert abs(row["distinct_users"] - rec.du) <= 0.05 * rec.du

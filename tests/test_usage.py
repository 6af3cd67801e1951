import duckdb
import pytest

from tidemark.plans import usage as jobs
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("clean_credit_usage", jobs.clean_credit_usage, jobs.CLEAN_USAGE_SQL),
    ("usage_by_user", jobs.usage_by_user, jobs.USAGE_BY_USER_SQL),
    ("usage_by_user_day", jobs.usage_by_user_day, jobs.USAGE_BY_USER_DAY_SQL),
    ("usage_by_service_month", jobs.usage_by_service_month, jobs.USAGE_BY_SERVICE_MONTH_SQL),
    ("billing_reconciliation", jobs.billing_reconciliation, jobs.BILLING_RECONCILIATION_SQL),
    ("top_users_by_month", jobs.top_users_by_month, jobs.TOP_USERS_BY_MONTH_SQL),
    ("credits_by_tool", jobs.credits_by_tool, jobs.CREDITS_BY_TOOL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_usage_jobs_match_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_request_cost_percentiles_within_rank_error(spark, tables_dir):
    got = {r["service_name"]: r for r in jobs.request_cost_percentiles(spark, tables_dir).collect()}
    costs = duckdb_result(f"""
        WITH u AS ({jobs.CLEAN_USAGE_SQL})
        SELECT service_name, request_id, CAST(sum(credits) AS DOUBLE) AS cost
        FROM u WHERE request_id IS NOT NULL GROUP BY 1, 2""", tables_dir)
    assert set(got) == set(costs["service_name"])
    for service, grp in costs.groupby("service_name"):
        values = sorted(grp["cost"])
        n = len(values)
        row = got[service]
        assert row["requests"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-15]
            assert ranks, (service, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9

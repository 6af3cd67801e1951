import datetime as dt
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tidemark.functions.dates import as_date, period_predicate
from tidemark.plans import analyst as jobs
from tests.oracle import duckdb_result
from tidemark.plans.prices import CLEAN_PRICES_SQL


def test_semantic_view_registers(spark, tables_dir):
    v = jobs.semantic_view(spark, tables_dir)
    assert v.columns == ["date", "ticker", "open_price", "high_price", "low_price", "close_price",
                         "volume", "dividends", "stock_splits"]
    assert spark.table("stock_prices").count() == v.count()


def _r2(x):
    return None if x is None else float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_structured_requests_match_brute_force(spark, tables_dir):
    got = {(r["request_id"], r["ticker"], r["month"], r["metric"]): r["value"]
           for r in jobs.answer_structured_analyst_requests(spark, tables_dir).collect()}
    clean = duckdb_result(CLEAN_PRICES_SQL, tables_dir)
    clean["date"] = clean["date"].dt.date if hasattr(clean["date"], "dt") else clean["date"]
    import json
    reqs = duckdb_result("SELECT request_id, requested_at, tool, args FROM tool_requests", tables_dir)
    valid = {r["request_id"] for r in jobs.E.parsed_requests(
        spark.read.parquet(f"{tables_dir}/tool_requests.parquet")).where("valid").collect()}
    expect = {}
    for r in reqs.itertuples():
        if r.request_id not in valid or (r.tool or "").strip().lower() != "analyst":
            continue
        a = json.loads(r.args)
        if not isinstance(a.get("metrics"), list):
            continue
        as_of = r.requested_at.date()
        los = {"last_30_days": as_of - dt.timedelta(30), "last_year": as_of - dt.timedelta(365),
               "year_to_date": dt.date(as_of.year, 1, 1)}
        named = [los[f] for f in (a.get("filters") or []) if f in los]
        lo = max(named) if named else los["last_year"]
        rows = clean[clean["date"] >= lo]
        if a.get("tickers") is not None:
            rows = rows[rows["ticker"].isin([t.strip().upper() for t in a["tickers"]])]
        dims = a.get("dimensions") or []
        keys = []
        for rec in rows.itertuples():
            keys.append((rec.ticker if "ticker" in dims else None,
                         dt.date(rec.date.year, rec.date.month, 1) if "month" in dims else None))
        rows = rows.assign(k=keys)
        groups = {k: g for k, g in rows.groupby("k")} if len(rows) else {}
        if not groups and "ticker" not in dims and "month" not in dims:
            groups = {(None, None): rows}
        for (t, mth), g in groups.items():
            closes = [Decimal(str(x)) for x in g["close_price"] if x is not None and x == x]
            for m in set(a["metrics"]):
                if m == "avg_close_price":
                    v = _r2(sum(closes) / len(closes)) if closes else None
                elif m == "max_close_price":
                    v = _r2(max(closes)) if closes else None
                elif m == "min_close_price":
                    v = _r2(min(closes)) if closes else None
                else:
                    v = float(g["volume"].sum()) if len(g) else None
                expect[(r.request_id, t, mth, m)] = v
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9, k


def test_question_terms_and_matching(spark, tables_dir):
    terms = jobs.analyst_question_terms(spark, tables_dir)
    assert set(r["kind"] for r in terms.collect()) <= {"time_dimension", "dimension", "fact", "metric", "filter"}
    matched = jobs.match_verified_query(spark, tables_dir).collect()
    qs = jobs.E.analyst_questions(spark.read.parquet(f"{tables_dir}/tool_requests.parquet")).count()
    assert len(matched) == qs
    assert all((r["name"] is None) == (r["score"] == 0) for r in matched)


def test_verified_queries_run(spark, tables_dir):
    out = jobs.run_verified_queries(spark, tables_dir).collect()
    assert {r["name"] for r in out} >= {"monthly_average_close", "shares_traded_past_month"}


def test_requests_by_ticker_share_their_values(spark, monkeypatch):
    """Many made-up requests about one period are looked up, not aggregated one by one."""
    days = [(f"T{i}", dt.date(2026, month, 3), Decimal(i + month), 10 * i) for i in range(4) for month in (1, 2, 3)]
    clean = spark.createDataFrame(days, "ticker string, date date, close_price decimal(18,4), volume long")
    requests = spark.range(50).selectExpr("id request_id", "date'2026-03-31' as_of", "cast(null as array<string>) tickers", "array('max_close_price') metrics",
                                          "array('year_to_date') periods", "id < 40 by_ticker", "id % 2 = 0 by_month")
    aggregated, combine = [], jobs.E._combine

    def counted(rows, keys):
        aggregated.append(rows.count() if "request_id" in keys else 0)
        return combine(rows, keys)
    monkeypatch.setattr(jobs.E, "_combine", counted)
    found = {(r["request_id"], r["ticker"], r["month"] and r["month"].month): r["value"] for r in jobs.E.answer_metric_requests(requests, clean).collect()}
    assert sum(aggregated) == 0
    tickers, months = lambda i: range(4) if i < 40 else [None], lambda i: (1, 2, 3) if i % 2 == 0 else [None]
    assert found == {(i, None if t is None else f"T{t}", m): (3 if t is None else t) + (m or 3) for i in range(50) for t in tickers(i) for m in months(i)}


def test_nearest_verified_question(spark):
    """Made-up questions against every stored one, by cosine."""
    stored = [("a", "average close by month"), ("b", "total volume last month"), ("c", "average close by month"), ("d", None)]
    asked = [(1, "Average CLOSE?"), (2, "volume, volume by month"), (3, "weather"), (4, "")]

    def cosine(x, y):
        x, y = (Counter("".join(c if c.isalnum() else " " for c in (t or "").lower()).split()) for t in (x, y))
        size = math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
        return sum(n * y[t] for t, n in x.items()) / size if size else 0

    expected = {}
    for request_id, question in asked:
        score, name = min((-cosine(question, text), name) for name, text in stored)
        expected[request_id] = (name if score else None, pytest.approx(-score))
    found = jobs.E.match_verified(spark.createDataFrame(asked, "request_id long, question string"), spark.createDataFrame(stored, "name string, question string"))
    assert {r["request_id"]: (r["name"], r["score"]) for r in found.collect()} == expected


def test_last_month_is_a_calendar_month(spark):
    days = [(dt.date(2025, 11, 30),), (dt.date(2025, 12, 1),), (dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),), (None,)]
    kept = spark.createDataFrame(days, "day date").where(period_predicate("day", "last_month", as_date("2026-01-31")))
    assert [r["day"] for r in kept.orderBy("day").collect()] == [dt.date(2025, 12, 1), dt.date(2025, 12, 31)]

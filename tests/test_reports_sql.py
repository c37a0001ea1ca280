"""Each report, session, filter and check query against its SQL statement."""

import pytest

from gatewaylens import jobs

from .compare import assert_rows_equal, duck, spark_rows

OPERATOR_QUERIES = [
    "total_requests", "unique_sessions", "total_cost", "total_tokens", "avg_turns",
    "cache_hit_rate", "avg_session_cost", "kpi_summary", "model_usage", "daily_cost",
    "token_split", "requests_by_source", "user_spend", "top_users_by_spend",
    "top_users_by_calls", "latency_histogram", "record_listing", "session_requests",
    "turns_per_session", "turns_histogram", "avg_session_requests",
    "session_requests_histogram", "session_cost", "session_token_split", "session_rollup",
    "filter_date_range", "filter_sources", "empty_range", "filter_model_turns",
    "stray_records", "duplicate_requests", "validate_clean_table", "ingest_gaps",
    "hourly_usage", "cost_by_user_model", "cache_savings", "session_duration", "late_arrivals", "session_gaps",
    "active_users_daily", "cost_per_thousand_tokens", "source_share_daily", "model_switches",
    "model_latency", "user_spend_jumps", "user_retention",
]
SOURCE_QUERIES = ["partition_by_day", "sink_clean", "scan_clean_range"]
ORDERED = {"record_listing", "model_usage", "daily_cost", "requests_by_source", "top_users_by_spend",
           "top_users_by_calls", "token_split", "hourly_usage", "cost_by_user_model", "cache_savings", "late_arrivals", "session_gaps",
           "active_users_daily", "cost_per_thousand_tokens"}


def test_record_listing_order(spark, tables_dir):
    rows = jobs.record_listing(spark, tables_dir).collect()
    dates = [r["date"] for r in rows]
    non_null = [d for d in dates if d is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(d is None for d in dates[len(non_null):])


def test_approx_sessions_within_five_percent(spark, tables_dir):
    exact = jobs.unique_sessions(spark, tables_dir).first()[0]
    estimate = jobs.approx_unique_sessions(spark, tables_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_dashboard_summary_matches_reports(spark, tables_dir):
    rows = jobs.dashboard_reports(spark, tables_dir).collect()
    kpi = {r.metric: r.value for r in rows if r.report == "kpi_summary"}
    expected = jobs.kpi_summary(spark, tables_dir).first().asDict()
    for name, value in expected.items():
        assert (kpi[name] is None) == (value is None)
        if value is not None:
            assert kpi[name] == float(value) or abs(kpi[name] - value) <= 1e-9 * abs(value)
    models = {r.item: r.value for r in rows if r.report == "model_usage" and r.metric == "requests"}
    assert models == {r.model: float(r.requests) for r in jobs.model_usage(spark, tables_dir).collect()}


def test_report_pass_equals_single_reports(spark, tables_dir):
    from gatewaylens.plans.dashboard import dashboard_reports
    from gatewaylens.sources.tables import read_table

    rows = jobs.dashboard_reports(spark, tables_dir).collect()
    for name, df in dashboard_reports(read_table(spark, tables_dir, "usage_requests")).items():
        single = getattr(jobs, name)(spark, tables_dir)
        assert df.columns == single.columns
        assert_rows_equal(spark_rows(df), spark_rows(single), ordered=name in ORDERED)
        if name == "record_listing":
            assert_rows_equal([tuple(r.record) for r in rows if r.report == name], spark_rows(single))
    costs = {r.item: r.value for r in rows if r.report == "session_cost" and r.metric == "total_cost"}
    assert costs == {r.session_id: r.total_cost for r in jobs.session_cost(spark, tables_dir).collect()}


def test_report_pass_reads_the_range_once(spark, tables_dir):
    from gatewaylens.plans.dashboard import report_totals
    from gatewaylens.sources.tables import read_table

    plan = report_totals(read_table(spark, tables_dir, "usage_requests"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange") == 1


def test_sql_over_clean_matches_duckdb(spark, tables_dir):
    from gatewaylens.plans.adhoc_sql import EXAMPLE_QUERY
    df = jobs.sql_over_clean(spark, tables_dir)
    cols, expected = duck(tables_dir, EXAMPLE_QUERY)
    assert df.columns == cols
    assert_rows_equal(spark_rows(df), expected)


def test_union_days_keeps_both_inputs(spark, tables_dir):
    from gatewaylens.operators.clean import clean_requests
    from gatewaylens.sources.tables import read_table
    union = jobs.union_days(spark, tables_dir)
    stored = read_table(spark, tables_dir, "usage_requests")
    fresh = clean_requests(read_table(spark, tables_dir, "gateway_log_lines"))
    assert union.count() == stored.count() + fresh.count()
    both = stored.unionAll(fresh.select(*stored.columns))
    assert union.exceptAll(both).count() == 0 and both.exceptAll(union).count() == 0

"""Plan properties the jobs rely on for scale."""

import os

import pytest

from gatewaylens import jobs
from gatewaylens.operators import clean as cl
from gatewaylens.operators import filters as fl
from gatewaylens.operators import reports as rp
from gatewaylens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_line_is_parsed_once_even_under_report_filters(spark, sf):
    lines = read_table(spark, sf, "gateway_log_lines")
    for df in [cl.clean_requests(lines), jobs.daily_cost_from_logs(spark, sf),
               rp.daily_cost(fl.report_input(cl.clean_requests(lines), "2026-04-01", "2026-04-30"))]:
        assert _plan(df).count("parseJson") == 1


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf):
    plan = _plan(jobs.daily_cost(spark, sf))
    assert "ReadSchema: struct<date:date,cost_usd:double,source:string>" in plan
    assert "PushedFilters: [In(source" in plan or "PushedFilters: [IsNotNull(date), In(source" in plan
    lines = read_table(spark, sf, "gateway_log_lines")
    assert "ReadSchema: struct<line_id:bigint,value:string>" in _plan(cl.count_user_messages(lines))


def test_reports_aggregate_partially_before_the_shuffle(spark, sf):
    plan = _plan(jobs.session_rollup(spark, sf))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(session_id")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    latest = _plan(jobs.filter_date_range(spark, sf))
    assert "Subquery" in latest and "collect" not in latest.lower()

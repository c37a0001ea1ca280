"""Hand-worked values on two small demo sets, and plan and skew checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatewaylens.operators import clean as cl
from gatewaylens.operators import filters as fl
from gatewaylens.operators import reports as rp
from gatewaylens.operators import sessions as ss
from gatewaylens.operators.skew import attach_key_counts
from gatewaylens.plans.dashboard import dashboard_summary
from gatewaylens.schemas import CLEAN_SCHEMA, LINE_SCHEMA

D = dt.date
# Clean rows made up for these tests: date, session, request, user, cost,
# prompt, completion, total, turns, source, cache_hit, duration.
DEMO = [
    (D(2026, 5, 4), "alpha", "a1", "kim", 0.5, 10, 20, 30, 3, "curl", False, 8.0),
    (D(2026, 5, 4), "alpha", "a2", "kim", 0.25, 11, 21, 32, 4, "curl", True, 0.5),
    (D(2026, 5, 5), "beta", "b1", "bot", 4.0, 1, 1, 2, 9, "SafeMind", False, 6.0),
    (D(2026, 5, 6), "gamma", "c1", "lee", 2.0, 40, 60, 100, 1, "python-script", False, 7.5),
    (D(2026, 5, 6), "delta", "d1", "kim", 1.0, 5, 5, 10, 1, "curl", False, 2.5),
]


@pytest.fixture(scope="module")
def demo(spark):
    rows = [(d, s, r, u, "model-x", None, c, p, o, t, tu, src, ch, None, None, dur, d)
            for d, s, r, u, c, p, o, t, tu, src, ch, dur in DEMO]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


@pytest.mark.parametrize("sources,expected", [
    (fl.DEFAULT_SOURCES, (4, 3, 3.75, 172, 5 / 3, 25.0, 1.25)),
    ([], (5, 4, 7.75, 174, 3.5, 20.0, 1.9375)),
])
def test_demo_kpis(demo, sources, expected):
    row = ss.kpi_summary(ss.session_rollup(demo, sources=sources)).first()
    got = (row.requests, row.sessions, row.cost_usd, row.total_tokens, row.avg_turns,
           row.cache_hit_pct, row.avg_session_cost)
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, rel=1e-9)


def test_demo_reports(demo):
    r = fl.report_input(demo)
    assert [(x.date, x.cost_usd) for x in rp.daily_cost(r).collect()] == [(D(2026, 5, 4), 0.75), (D(2026, 5, 6), 3.0)]
    assert [tuple(x) for x in rp.token_split(r).collect()] == [("Input (prompt)", 66), ("Output (completion)", 106)]
    assert [tuple(x) for x in rp.requests_by_source(demo).collect()] == [("curl", 3), ("SafeMind", 1), ("python-script", 1)]
    assert [(x.user, x.total_cost) for x in rp.top_users_by_spend(r).collect()] == [("kim", 1.75), ("lee", 2.0)]
    assert [(x.model, x.requests, x.pct) for x in rp.model_usage(r).collect()] == [("model-x", 4, 100.0)]
    hist = {x.bin_lo: x.sessions for x in ss.turns_histogram(ss.session_rollup(demo)).collect()}
    assert (hist[1], sum(hist.values())) == (2, 3)
    cost = {x.session_id: (x.total_cost, x.turns) for x in ss.session_cost(ss.session_rollup(demo)).collect()}
    assert cost["alpha"] == (0.75, 3)


def test_empty_selection_gives_zero_sums_and_null_means(demo):
    row = ss.kpi_summary(ss.session_rollup(demo, sources=["nobody"])).first()
    assert (row.requests, row.sessions, row.cost_usd, row.total_tokens) == (0, 0, 0.0, 0)
    assert row.avg_turns is None and row.cache_hit_pct is None and row.avg_session_cost == 0.0
    r = fl.report_input(demo, sources=["nobody"])
    assert [tuple(x) for x in rp.token_split(r).collect()] == [("Input (prompt)", 0), ("Output (completion)", 0)]
    assert rp.model_usage(r).count() == 0
    assert rp.cache_hit_rate(r).first()[0] is None


def test_filters(demo):
    assert fl.filter_date_range(demo, "2026-05-04").count() == 2
    assert fl.filter_date_range(demo, "2026-05-05", "2026-05-06").count() == 3
    assert fl.filter_date_range(demo).count() == 5
    assert fl.filter_sources(demo, []).count() == 5
    assert fl.filter_sources(demo, ["safemind"]).count() == 0
    assert fl.empty_range(demo, "2026-05-07", "2026-05-30").first()[0] is True
    assert fl.empty_range(demo, "2026-05-04", "2026-05-04").first()[0] is False
    assert fl.filter_model_turns(demo, ["other"], None, None).count() == 0


def _lines(spark, records):
    return spark.createDataFrame([(i, "raw/2026/05/06/day.jsonl", 1, json.dumps(r)) for i, r in enumerate(records)], LINE_SCHEMA)


def test_records_are_cleaned(spark):
    # Log records made up for this test.
    records = [
        {"request_id": "p", "session_id": "s", "model": "lab/tiny", "spend": "0.5", "startTime": "2026-05-06T08:00:00Z",
         "endTime": "2026-05-06T08:00:09Z", "request_tags": ["x", "CURL/8"],
         "proxy_server_request": {"messages": [{"role": "user"}, None, {"role": "tool"}, {"role": "user"}]}},
        {"request_id": "q", "session_id": "s", "total_tokens": 12.9},
    ]
    p, q = cl.clean_requests(_lines(spark, records)).orderBy("request_id").collect()
    assert (p.turns, p.cost_usd, p.duration_s, p.model, p.model_full) == (2, 0.5, 9.0, "tiny", "lab/tiny")
    assert (q.turns, q.total_tokens, q.user, q.source) == (0, 12, "unknown", "unknown")
    assert {r.turns for r in cl.clean_requests_minimal(_lines(spark, records)).collect()} == {2}


def test_a_very_long_message_loses_no_field(spark):
    # A record made up for this test, longer than one variant can be.
    lines = spark.createDataFrame([(1, "raw/2026/05/06/day.jsonl", 1, "")], LINE_SCHEMA).withColumn("value", F.concat(
        F.lit('{"user": "kim", "spend": 1.5, "cache_hit": true, "proxy_server_request": {"messages": [{"role": "user", "content": "'),
        F.repeat(F.lit("long "), 5_000_000), F.lit('"}]}}')))
    row = cl.clean_requests(lines).first()
    assert (row.user, row.cost_usd, row.turns, row.cache_hit, row.request_id) == ("kim", 1.5, 1, True, "")


def test_hot_key_counts_are_exact_and_spread(spark):
    # A skewed made-up key column: half the rows share the empty key.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id"))
    out = attach_key_counts(df, "k", "n", salt_buckets=16)
    got = {r.k: r.n for r in out.select("k", "n").distinct().collect()}
    expected = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert got == expected
    assert out.count() == 20000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    # A made-up null key is kept and counted like any other key.
    with_null = df.select(F.when(F.col("id") < 5, F.lit(None)).otherwise(F.col("k")).alias("k"), "id")
    counted = attach_key_counts(with_null, "k", "n", salt_buckets=16)
    assert counted.count() == 20000
    assert {r.n for r in counted.where(F.col("k").isNull()).collect()} == {5}


def test_reports_stay_in_the_jvm(demo):
    for df in [dashboard_summary(demo), rp.record_listing(fl.report_input(demo)),
               ss.session_requests(demo)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_previous_in_group_spreads_a_hot_group(spark):
    from gatewaylens.operators.skew import previous_in_group
    # Made-up rows: one key holds half of them, the rest are small groups.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id").alias("t"), (F.col("id") * 10).alias("v"))
    out = previous_in_group(df, "k", ["t"], "v", "prev", partitions=8)
    got = {(r.k, r.t): r.prev for r in out.collect()}
    rows = sorted(df.collect(), key=lambda r: (r.k, r.t))
    expected, last = {}, {}
    for r in rows:
        expected[(r.k, r.t)] = last.get(r.k)
        last[r.k] = r.v
    assert got == expected


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_previous_in_group_does_not_depend_on_shuffle_reuse(spark, reuse):
    from gatewaylens.operators.skew import previous_in_group
    # Made-up rows: one group of 300,000, with a column that only the output needs.
    df = spark.range(300_000).select(F.lit("one").alias("k"), F.xxhash64("id").alias("t"), "id", F.hash("id").alias("extra"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        out = previous_in_group(df, "k", ["t"], "t", "prev", partitions=8)
        plain = df.withColumn("prev", F.lag("t").over(Window.partitionBy("k").orderBy("t")))
        assert out.select(*plain.columns).exceptAll(plain).count() == 0
        assert out.count() == 300_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)

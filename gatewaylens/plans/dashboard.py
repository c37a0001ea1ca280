"""The whole report pass over a date range and source selection.

Two small tables feed almost all reports.  :func:`report_totals` reads the range
once and adds it up by model, record date, source, user and in all (grouping
sets); :func:`gatewaylens.operators.sessions.session_rollup` shuffles it once by
session.  Both are stored before the reports are taken from them.  Only latencies
(whose bins depend on the extremes) and the record listing read the range again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewaylens.operators import reports as rp
from gatewaylens.operators import sessions as ss
from gatewaylens.operators.filters import DateLike, day_range, report_input
from gatewaylens.operators.measures import as_double, exact_cost
from gatewaylens.schemas import DEFAULT_SOURCES
from gatewaylens.session import run_dir

GROUPINGS = ["model", "date", "source", "user"]


def report_totals(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                  sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """Requests, cost and tokens by each of ``GROUPINGS`` alone, and in all.

    ``by`` names the grouping of a row (``all`` for the one total).  ``in_range``
    counts requests before the source selection; the rest is after it.
    """
    keep = ss.selected(sources)
    sets = [[F.col(c)] for c in GROUPINGS] + [[]]
    by = F.concat(*(F.when(F.grouping(c) == 0, F.lit(c)).otherwise(F.lit("")) for c in GROUPINGS))
    return (clean.where(day_range(start, end)).groupingSets(sets, *GROUPINGS)
            .agg(F.coalesce(F.nullif(by, F.lit("")), F.lit("all")).alias("by"), F.count(F.lit(1)).alias("in_range"),
                 F.count_if(keep).alias("requests"), exact_cost(F.when(keep, F.col("cost_usd"))).alias("cost"),
                 *(F.sum(F.when(keep, F.col(c))).alias(c) for c in ("prompt_tokens", "completion_tokens"))))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dashboard_reports(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                      sources: Sequence[str] | None = DEFAULT_SOURCES) -> dict[str, DataFrame]:
    """Every report of the usage overview by name, each as its own function gives it."""
    r = report_input(clean, start, end, sources)
    totals = _stored(report_totals(clean, start, end, sources), "totals")
    rollup = _stored(ss.session_rollup(clean, start, end, sources), "sessions")

    def by(grouping: str) -> DataFrame:
        return totals.where((F.col("by") == grouping) & (F.col("requests") > 0))

    every = by("all").select("requests").scalar()
    users = by("user").select("user", as_double(F.col("cost")).alias("total_cost"), "requests")
    return {
        "kpi_summary": ss.kpi_summary(rollup),
        "model_usage": by("model").select("model", "requests", (F.col("requests") * F.lit(100.0) / every).alias("pct"))
        .orderBy(F.desc("requests"), "model"),
        "daily_cost": by("date").where("date is not null").select("date", as_double(F.col("cost")).alias("cost_usd")).orderBy("date"),
        "token_split": rp.token_split(by("all")),
        "requests_by_source": totals.where(F.col("by") == "source").select("source", F.col("in_range").alias("count"))
        .orderBy(F.desc("count"), "source"),
        "top_users_by_spend": rp.top_spenders(users),
        "turns_histogram": ss.turns_histogram(rollup),
        "session_cost": ss.session_cost(rollup),
        "latency_histogram": rp.latency_histogram(r),
        "record_listing": rp.record_listing(r),
    }


_RECORD = "struct<date:date,user:string,model:string,cost_usd:double,prompt_tokens:bigint,completion_tokens:bigint,turns:bigint,source:string,cache_hit:boolean,duration_s:double,session_id:string>"


def _long(df: DataFrame, report: str, item: Column | None, metrics: Sequence[str]) -> DataFrame:
    item = F.lit(None) if item is None else item
    return df.select(F.inline(F.array(*(
        F.struct(F.lit(report).alias("report"), item.cast("string").alias("item"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value"), F.lit(None).cast(_RECORD).alias("record"))
        for m in metrics))))


def dashboard_summary(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                      sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """All reports of one pass as rows of (report, item, metric, value, record).

    Figures have a metric and a value.  Each request of the record listing is one
    row whose ``record`` holds the display columns.
    """
    rep = dashboard_reports(clean, start, end, sources)
    parts = [
        _long(rep["kpi_summary"], "kpi_summary", None,
              ["requests", "sessions", "cost_usd", "total_tokens", "avg_turns", "cache_hit_pct", "avg_session_cost"]),
        _long(rep["model_usage"], "model_usage", F.col("model"), ["requests", "pct"]),
        _long(rep["daily_cost"], "daily_cost", F.col("date"), ["cost_usd"]),
        _long(rep["token_split"], "token_split", F.col("Type"), ["Tokens"]),
        _long(rep["requests_by_source"], "requests_by_source", F.col("source"), ["count"]),
        _long(rep["top_users_by_spend"], "top_users_by_spend", F.col("user"), ["total_cost", "requests"]),
        _long(rep["turns_histogram"], "turns_histogram", F.col("bin"), ["bin_lo", "bin_hi", "sessions"]),
        _long(rep["session_cost"], "session_cost", F.col("session_id"), ["total_cost", "turns"]),
        _long(rep["latency_histogram"], "latency_histogram",
              F.concat_ws(":", F.col("cache_hit").cast("string"), F.col("bin").cast("string")),
              ["bin_lo", "bin_hi", "requests"]),
        report_input(clean, start, end, sources).select(
            F.lit("record_listing").alias("report"), F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("metric"),
            F.lit(None).cast("double").alias("value"), F.struct(*rp.LISTING_COLUMNS).cast(_RECORD).alias("record")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

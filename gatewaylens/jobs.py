"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the tables
(``gateway_log_lines``, ``usage_requests``, ``extract_runs``,
``source_rules`` as ``<name>.parquet``) and returns the job's result as a
DataFrame, with the operator's default parameters.  Jobs that write (ingest,
sinks) write into a fresh folder under the cluster's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewaylens import session as sn
from gatewaylens.operators import clean as cl
from gatewaylens.operators import conversations as cv
from gatewaylens.operators import filters as fl
from gatewaylens.operators import pseudonyms as ps
from gatewaylens.operators import quality as qa
from gatewaylens.operators import reports as rp
from gatewaylens.operators import sessions as ss
from gatewaylens.plans import adhoc_sql, dashboard
from gatewaylens.plans import ingest as ig
from gatewaylens.plans import usage_summary as us
from gatewaylens.sources import archive as ar
from gatewaylens.sources import lake as lk
from gatewaylens.sources.tables import read_table

# Example ranges for the two range jobs.
EMPTY_RANGE_DAYS = (dt.date(2026, 4, 5), dt.date(2026, 4, 30))
SCAN_RANGE_DAYS = (dt.date(2026, 3, 30), dt.date(2026, 4, 10))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    sn.apply_settings(spark)
    return read_table(spark, tables_dir, "gateway_log_lines")


def _rules(spark: SparkSession, tables_dir: str) -> list[cl.Rule]:
    return cl.load_source_rules(read_table(spark, tables_dir, "source_rules"))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    sn.apply_settings(spark)
    return read_table(spark, tables_dir, "usage_requests")


def _report_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.report_input(_clean(spark, tables_dir))


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.session_rollup(_clean(spark, tables_dir))


def _lake(spark: SparkSession, label: str) -> lk.Lake:
    return lk.Lake(sn.run_dir(spark, label))


# Archive lines and cleaning.

def partition_by_day(spark, tables_dir):
    return ar.partition_by_day(_lines(spark, tables_dir))


def scan_jsonl(spark, tables_dir):
    return ar.scan_jsonl(_lines(spark, tables_dir))


def ingest_day_summary(spark, tables_dir):
    return ar.ingest_day_summary(_lines(spark, tables_dir))


def count_user_messages(spark, tables_dir):
    return cl.count_user_messages(_lines(spark, tables_dir))


def classify_source(spark, tables_dir):
    return cl.classify_source(_lines(spark, tables_dir), _rules(spark, tables_dir))


def normalize_model(spark, tables_dir):
    return cl.normalize_model(_lines(spark, tables_dir))


def default_identifiers(spark, tables_dir):
    return cl.default_identifiers(_lines(spark, tables_dir))


def coerce_measures(spark, tables_dir):
    return cl.coerce_measures(_lines(spark, tables_dir))


def coerce_cache_hit(spark, tables_dir):
    return cl.coerce_cache_hit(_lines(spark, tables_dir))


def derive_date(spark, tables_dir):
    return cl.derive_date(_lines(spark, tables_dir))


def parse_timestamps(spark, tables_dir):
    return cl.parse_timestamps(_lines(spark, tables_dir))


def request_duration(spark, tables_dir):
    return cl.request_duration(_lines(spark, tables_dir))


def clean_requests(spark, tables_dir):
    return cl.clean_requests(_lines(spark, tables_dir), _rules(spark, tables_dir))


def clean_requests_minimal(spark, tables_dir):
    return cl.clean_requests_minimal(_lines(spark, tables_dir))


def daily_cost_from_logs(spark, tables_dir):
    """Cost per record date from the raw archive, without SafeMind requests."""
    rows = cl.clean_requests(_lines(spark, tables_dir), _rules(spark, tables_dir))
    return rp.daily_cost(rows.where(F.col("source") != "SafeMind"))


# Writing jobs.

def reject_lines(spark, tables_dir):
    lake = _lake(spark, "reject-lines")
    lines = _lines(spark, tables_dir)
    lk.write_rejects(ar.rejected_lines(lines), lake.rejects, ar.with_ingest_date(lines).select("ingest_date").distinct())
    return lk.read_rejects(spark, lake.rejects)


def sink_raw(spark, tables_dir):
    lines = ar.with_ingest_date(_lines(spark, tables_dir))
    lake = _lake(spark, "sink-raw")
    lk.write_raw_archive(lines, lake.raw)
    return lk.raw_archive_stats(spark, lake.raw, lines)


def sink_clean(spark, tables_dir):
    lake = _lake(spark, "sink-clean")
    lk.write_clean(_clean(spark, tables_dir), lake.clean)
    return lk.read_clean(spark, lake.clean)


def daily_ingest(spark, tables_dir):
    return ig.daily_ingest(_lines(spark, tables_dir), _lake(spark, "daily-ingest"),
                           rules=_rules(spark, tables_dir))


def strict_daily_ingest(spark, tables_dir):
    """The strict load of the latest day; a day with rejected lines fails."""
    return ig.daily_ingest(_lines(spark, tables_dir), _lake(spark, "strict-ingest"),
                           rules=_rules(spark, tables_dir), strict=True)


def backfill_ingest(spark, tables_dir):
    return ig.backfill_ingest(_lines(spark, tables_dir), _lake(spark, "backfill"),
                              rules=_rules(spark, tables_dir))


def refetch_missing_days(spark, tables_dir):
    """Load the days without a successful extract from what the service holds now."""
    sn.apply_settings(spark)
    runs, stored = (read_table(spark, tables_dir, name) for name in ("extract_runs", "service_log_lines"))
    return ig.refetch_missing_days(runs, lambda days: ar.service_lines(stored, days), _lake(spark, "refetch"), _rules(spark, tables_dir))


def refresh_usage_summary(spark, tables_dir):
    """Summarize the stored clean table, then load the archive into it and let the summary follow."""
    lake = _lake(spark, "summary")
    lk.write_clean(_clean(spark, tables_dir), lake.clean)
    us.refresh_summary(spark, lake)
    return us.load_and_summarize(_lines(spark, tables_dir), lake, _rules(spark, tables_dir))


def merge_into_clean_table(spark, tables_dir):
    """Copy the stored clean table into a fresh lake, then load the archive
    into it."""
    lake = _lake(spark, "merge")
    lk.write_clean(_clean(spark, tables_dir), lake.clean)
    return ig.merge_into_clean_table(spark, _lines(spark, tables_dir), lake, _rules(spark, tables_dir))


def union_days(spark, tables_dir):
    fresh = cl.clean_requests(_lines(spark, tables_dir), _rules(spark, tables_dir))
    return _clean(spark, tables_dir).unionByName(fresh, allowMissingColumns=True)


def scan_clean_range(spark, tables_dir):
    start, end = SCAN_RANGE_DAYS
    return lk.read_clean(spark, f"{tables_dir.rstrip('/')}/usage_requests.parquet", start, end)


# Filters.

def filter_date_range(spark, tables_dir):
    return fl.filter_date_range(_clean(spark, tables_dir))


def filter_sources(spark, tables_dir):
    return fl.filter_sources(_clean(spark, tables_dir))


def empty_range(spark, tables_dir):
    start, end = EMPTY_RANGE_DAYS
    return fl.empty_range(_clean(spark, tables_dir), start, end)


def filter_model_turns(spark, tables_dir):
    return fl.filter_model_turns(_report_input(spark, tables_dir))


def sql_over_clean(spark, tables_dir):
    return adhoc_sql.sql_over_clean(_clean(spark, tables_dir))


# Reports.

def total_requests(spark, tables_dir):
    return rp.total_requests(_report_input(spark, tables_dir))


def unique_sessions(spark, tables_dir):
    return rp.unique_sessions(_report_input(spark, tables_dir))


def approx_unique_sessions(spark, tables_dir):
    return rp.approx_unique_sessions(_report_input(spark, tables_dir))


def total_cost(spark, tables_dir):
    return rp.total_cost(_report_input(spark, tables_dir))


def total_tokens(spark, tables_dir):
    return rp.total_tokens(_report_input(spark, tables_dir))


def cache_hit_rate(spark, tables_dir):
    return rp.cache_hit_rate(_report_input(spark, tables_dir))


def avg_session_cost(spark, tables_dir):
    return rp.avg_session_cost(_report_input(spark, tables_dir))


def model_usage(spark, tables_dir):
    return rp.model_usage(_report_input(spark, tables_dir))


def daily_cost(spark, tables_dir):
    return rp.daily_cost(_report_input(spark, tables_dir))


def token_split(spark, tables_dir):
    return rp.token_split(_report_input(spark, tables_dir))


def requests_by_source(spark, tables_dir):
    return rp.requests_by_source(_clean(spark, tables_dir))


def user_spend(spark, tables_dir):
    return rp.user_spend(_report_input(spark, tables_dir))


def top_users_by_spend(spark, tables_dir):
    return rp.top_users_by_spend(_report_input(spark, tables_dir))


def top_users_by_calls(spark, tables_dir):
    return rp.top_users_by_calls(_report_input(spark, tables_dir))


def latency_histogram(spark, tables_dir):
    return rp.latency_histogram(_report_input(spark, tables_dir))


def record_listing(spark, tables_dir):
    return rp.record_listing(_report_input(spark, tables_dir))


def hourly_usage(spark, tables_dir):
    return rp.hourly_usage(_report_input(spark, tables_dir))


def cost_by_user_model(spark, tables_dir):
    return rp.cost_by_user_model(_report_input(spark, tables_dir))


def cache_savings(spark, tables_dir):
    return rp.cache_savings(_report_input(spark, tables_dir))


def active_users_daily(spark, tables_dir):
    return rp.active_users_daily(_report_input(spark, tables_dir))


def cost_per_thousand_tokens(spark, tables_dir):
    return rp.cost_per_thousand_tokens(_report_input(spark, tables_dir))


def model_latency(spark, tables_dir):
    return rp.model_latency(_report_input(spark, tables_dir))


def user_spend_jumps(spark, tables_dir):
    return rp.user_spend_jumps(_report_input(spark, tables_dir))


def user_retention(spark, tables_dir):
    return rp.user_retention(_report_input(spark, tables_dir))


def anonymous_usage_export(spark, tables_dir, secret: bytes | None = None):
    """Write the clean table under pseudonyms.  Without a ``secret`` a random one
    is drawn, and no later export can be matched with this one."""
    path = sn.run_dir(spark, "anonymous-usage")
    ps.anonymous_usage(_clean(spark, tables_dir), secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)


def source_share_daily(spark, tables_dir):
    return rp.source_share_daily(_clean(spark, tables_dir))


def dashboard_reports(spark, tables_dir):
    return dashboard.dashboard_summary(_clean(spark, tables_dir))


# Sessions.

def session_rollup(spark, tables_dir):
    return ss.session_rollup_report(_clean(spark, tables_dir))


def kpi_summary(spark, tables_dir):
    return ss.kpi_summary(_rollup(spark, tables_dir))


def avg_turns(spark, tables_dir):
    return ss.avg_turns(_rollup(spark, tables_dir))


def turns_per_session(spark, tables_dir):
    return ss.turns_per_session(_rollup(spark, tables_dir))


def turns_histogram(spark, tables_dir):
    return ss.turns_histogram(_rollup(spark, tables_dir))


def session_cost(spark, tables_dir):
    return ss.session_cost(_rollup(spark, tables_dir))


def session_duration(spark, tables_dir):
    return ss.session_duration(_rollup(spark, tables_dir))


def session_messages(spark, tables_dir):
    return cv.session_messages(_lines(spark, tables_dir))


def session_gaps(spark, tables_dir):
    return ss.session_gaps(_report_input(spark, tables_dir))


def model_switches(spark, tables_dir):
    """Over the stored and the recent requests together."""
    recent = read_table(spark, tables_dir, "recent_requests")
    return ss.model_switches(_clean(spark, tables_dir).unionByName(recent, allowMissingColumns=True))


def session_token_split(spark, tables_dir):
    return ss.session_token_split(_rollup(spark, tables_dir))


def avg_session_requests(spark, tables_dir):
    return ss.avg_session_requests(_rollup(spark, tables_dir))


def session_requests_histogram(spark, tables_dir):
    return ss.session_requests_histogram(_rollup(spark, tables_dir))


def session_requests(spark, tables_dir):
    return ss.session_requests(_clean(spark, tables_dir))


# Data checks.

def stray_records(spark, tables_dir):
    return qa.stray_records(_clean(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return qa.late_arrivals(_clean(spark, tables_dir))


def duplicate_requests(spark, tables_dir):
    return qa.duplicate_requests(_clean(spark, tables_dir))


def validate_clean_table(spark, tables_dir):
    return qa.validate_clean_table(_clean(spark, tables_dir))


def ingest_gaps(spark, tables_dir):
    return qa.ingest_gaps(read_table(spark, tables_dir, "extract_runs"))


def reconcile_days(spark, tables_dir):
    return qa.reconcile_days(read_table(spark, tables_dir, "extract_runs"), _lines(spark, tables_dir), _clean(spark, tables_dir))

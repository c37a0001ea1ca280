"""Table schemas, source labels and the default client rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The clean request table, in column order; ingest_date is the partition column.
CLEAN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("session_id", T.StringType()),
    ("request_id", T.StringType()),
    ("user", T.StringType()),
    ("model", T.StringType()),
    ("model_full", T.StringType()),
    ("cost_usd", T.DoubleType()),
    ("prompt_tokens", T.LongType()),
    ("completion_tokens", T.LongType()),
    ("total_tokens", T.LongType()),
    ("turns", T.LongType()),
    ("source", T.StringType()),
    ("cache_hit", T.BooleanType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("duration_s", T.DoubleType()),
    ("ingest_date", T.DateType()),
]
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_COLUMNS])
CLEAN_COLUMN_NAMES = [n for n, _ in CLEAN_COLUMNS]

# The raw archive: one row per line of a day's JSONL file.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_path", T.StringType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

# Archive lines after the load's one check: their kind, their text where it is
# still needed, and the clean columns.
CHECKED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("line_kind", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    *CLEAN_SCHEMA.fields,
])

# What the extract service holds, one row per line of a log day.
SERVICE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("log_day", T.DateType(), True),
    T.StructField("value", T.StringType(), True),
])

# The extract job's invocation log.
EXTRACT_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("run_day", T.DateType(), True),
    T.StructField("scheduled_at", T.TimestampType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("past_due", T.BooleanType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
])

# Ordered client classification rules.
SOURCE_RULES_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType(), True),
    T.StructField("pattern", T.StringType(), True),
    T.StructField("match_case", T.BooleanType(), True),
    T.StructField("label", T.StringType(), True),
])

# The client labels a clean row can carry.
SOURCE_LABELS = ("Claude-Code", "curl", "python-script", "SafeMind", "unknown")

# The reports' default source selection: every label except the safety bot's.
DEFAULT_SOURCES = ("Claude-Code", "curl", "python-script", "unknown")

# The default client rules (rule_order, pattern, match_case, label), tried in
# this order within each tag; used when no rules table is given.
DEFAULT_SOURCE_RULES = (
    (1, "Claude-Code", True, "Claude-Code"),
    (2, "curl", True, "curl"),
    (3, "python", False, "python-script"),
    (4, "safemind", False, "SafeMind"),
)

# Label for requests no rule matches, and the user given to requests without one.
UNKNOWN = "unknown"

TABLES = {
    "gateway_log_lines": LINE_SCHEMA,
    "usage_requests": CLEAN_SCHEMA,
    "service_log_lines": SERVICE_LINE_SCHEMA,
    "extract_runs": EXTRACT_RUNS_SCHEMA,
    "source_rules": SOURCE_RULES_SCHEMA,
}

"""Flattening accepted log records into the clean request table.

One accepted line gives one clean row; nothing is deduplicated.  The work is a
single narrow projection over the archive, so it scales with the number of
input splits and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.functions import fields as fx
from gatewaylens.schemas import CLEAN_COLUMN_NAMES, DEFAULT_SOURCE_RULES
from gatewaylens.sources.archive import accepted_records, parsed_lines

Rule = tuple[int, str, bool, str]

# The rules table is configuration; a larger table is refused rather than
# compiled into one very large expression.
MAX_SOURCE_RULES = 256


def load_source_rules(rules: DataFrame | None) -> list[Rule]:
    """The ordered rules from a ``source_rules`` DataFrame (or the defaults)."""
    if rules is None:
        return list(DEFAULT_SOURCE_RULES)
    rows = rules.orderBy("rule_order").limit(MAX_SOURCE_RULES + 1).collect()
    if len(rows) > MAX_SOURCE_RULES:
        raise ValueError(f"source_rules holds more than {MAX_SOURCE_RULES} rules")
    return fx.rules_from_rows(rows)


def _records(lines: DataFrame) -> DataFrame:
    return accepted_records(lines)


def count_user_messages(lines: DataFrame) -> DataFrame:
    """``(line_id, turns)``: user messages in each request's resent history."""
    return _records(lines).select("line_id", fx.user_message_count(F.col("record")).alias("turns"))


def classify_source(lines: DataFrame, rules: Sequence[Rule] = DEFAULT_SOURCE_RULES) -> DataFrame:
    """``(line_id, source)``: the client named by the tags and ordered rules."""
    return _records(lines).select(
        "line_id", fx.source_label(fx.request_tags(F.col("record")), rules).alias("source"))


def normalize_model(lines: DataFrame) -> DataFrame:
    """``(line_id, model, model_full)``."""
    full = fx.model_full(F.col("record"))
    return (_records(lines).select("line_id", full.alias("model_full"))
            .select("line_id", fx.model_short(F.col("model_full")).alias("model"), "model_full"))


def default_identifiers(lines: DataFrame) -> DataFrame:
    """``(line_id, session_id, request_id, user)`` with the table's defaults."""
    rec = F.col("record")
    return _records(lines).select(
        "line_id",
        fx.identifier(rec, "session_id").alias("session_id"),
        fx.identifier(rec, "request_id").alias("request_id"),
        fx.user_name(rec).alias("user"))


def coerce_measures(lines: DataFrame) -> DataFrame:
    """``(line_id, cost_usd, prompt_tokens, completion_tokens, total_tokens)``."""
    rec = F.col("record")
    return _records(lines).select(
        "line_id",
        fx.measure_double(rec, "spend").alias("cost_usd"),
        fx.measure_count(rec, "prompt_tokens").alias("prompt_tokens"),
        fx.measure_count(rec, "completion_tokens").alias("completion_tokens"),
        fx.measure_count(rec, "total_tokens").alias("total_tokens"))


def coerce_cache_hit(lines: DataFrame) -> DataFrame:
    """``(line_id, cache_hit)`` by the truthiness of the logged value."""
    return _records(lines).select("line_id", fx.truthy(F.col("record"), "cache_hit").alias("cache_hit"))


def derive_date(lines: DataFrame) -> DataFrame:
    """``(line_id, date)`` from the first ten characters of ``startTime``."""
    return _records(lines).select(
        "line_id", fx.record_date(fx.field(F.col("record"), "startTime")).alias("date"))


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """``(line_id, start_time, end_time)`` as UTC instants."""
    rec = F.col("record")
    return _records(lines).select(
        "line_id",
        fx.iso_timestamp(fx.field(rec, "startTime")).alias("start_time"),
        fx.iso_timestamp(fx.field(rec, "endTime")).alias("end_time"))


def request_duration(lines: DataFrame) -> DataFrame:
    """``(line_id, duration_s)``: end minus start in seconds."""
    return parse_timestamps(lines).select(
        "line_id", fx.duration_seconds(F.col("start_time"), F.col("end_time")).alias("duration_s"))


def _flatten(records: DataFrame, rules: Sequence[Rule], *more: str) -> DataFrame:
    """The clean columns of parsed records, after the columns ``more``."""
    rec = F.col("record")
    start_text = fx.field(rec, "startTime")
    flat = records.select(
        *more,
        fx.record_date(start_text).alias("date"),
        fx.identifier(rec, "session_id").alias("session_id"),
        fx.identifier(rec, "request_id").alias("request_id"),
        fx.user_name(rec).alias("user"),
        fx.model_full(rec).alias("model_full"),
        fx.measure_double(rec, "spend").alias("cost_usd"),
        fx.measure_count(rec, "prompt_tokens").alias("prompt_tokens"),
        fx.measure_count(rec, "completion_tokens").alias("completion_tokens"),
        fx.measure_count(rec, "total_tokens").alias("total_tokens"),
        fx.user_message_count(rec).alias("turns"),
        fx.source_label(fx.request_tags(rec), rules).alias("source"),
        fx.truthy(rec, "cache_hit").alias("cache_hit"),
        fx.iso_timestamp(start_text).alias("start_time"),
        fx.iso_timestamp(fx.field(rec, "endTime")).alias("end_time"),
        "ingest_date",
    )
    return flat.select(
        *more,
        *(F.col(c) for c in CLEAN_COLUMN_NAMES[:4]),
        fx.model_short(F.col("model_full")).alias("model"),
        *(F.col(c) for c in CLEAN_COLUMN_NAMES[5:15]),
        fx.duration_seconds(F.col("start_time"), F.col("end_time")).alias("duration_s"),
        "ingest_date",
    )


def clean_requests(lines: DataFrame, rules: Sequence[Rule] = DEFAULT_SOURCE_RULES) -> DataFrame:
    """The 17-column clean request table, one row per accepted line."""
    return _flatten(_records(lines), rules)


def checked_requests(lines: DataFrame, rules: Sequence[Rule] = DEFAULT_SOURCE_RULES) -> DataFrame:
    """Every line with its kind and text, and the clean columns, which mean
    something for accepted lines only.

    Stored once, this serves the rejects and the clean table of a load: each
    line is checked once, and each accepted one parsed once.
    """
    return _flatten(parsed_lines(lines), rules, "line_id", "line_kind", "value")


def clean_requests_minimal(lines: DataFrame) -> DataFrame:
    """The short nine-column cleaner of the design notes.

    ``date`` is the whole ``startTime`` text, ``turns`` the number of requests
    sharing the row's session (counted over the input), and ``source`` the tag
    list as JSON text.  Columns: date, session_id, request_id, user, model,
    cost_usd, total_tokens, turns, source.
    """
    from gatewaylens.operators.skew import attach_key_counts

    rec = F.col("record")
    rows = _records(lines).select(
        fx.field(rec, "startTime").alias("date"),
        fx.identifier(rec, "session_id").alias("session_id"),
        fx.identifier(rec, "request_id").alias("request_id"),
        fx.user_name(rec).alias("user"),
        fx.model_short(fx.model_full(rec)).alias("model"),
        fx.measure_double(rec, "spend").alias("cost_usd"),
        fx.measure_count(rec, "total_tokens").alias("total_tokens"),
        F.coalesce(F.to_json(fx.field(rec, "request_tags", "variant")), F.lit("[]")).alias("source"),
    )
    counted = attach_key_counts(rows, "session_id", "turns")
    return counted.select("date", "session_id", "request_id", "user", "model",
                          "cost_usd", "total_tokens", "turns", "source")

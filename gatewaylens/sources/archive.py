"""The raw log archive: day folders, line checks and parsed records.

``gateway_log_lines`` holds one row per line of a day's JSONL file, with the
file's path.  The folder ``.../YYYY/MM/DD/<name>`` is the ingest day; the file
name is never used.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewaylens.functions import fields as fx
from gatewaylens.functions import json_lines as jl

# The year/month/day folders just above the file name.
DAY_FOLDER = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def folder_day(file_path: Column) -> Column:
    """The ingest day named by the year/month/day folders of a file path."""
    text = F.concat_ws("-", *(F.regexp_extract(file_path, DAY_FOLDER, i) for i in (1, 2, 3)))
    return F.when(file_path.rlike(DAY_FOLDER), text.try_cast("date"))


def with_ingest_date(lines: DataFrame) -> DataFrame:
    """Add ``ingest_date`` from the file path's folders."""
    return lines.withColumn("ingest_date", folder_day(F.col("file_path")))


def service_lines(stored: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The lines that a stored copy of the extract service holds for some days, in the archive layout.

    ``stored`` has the columns ``line_id``, ``log_day`` and ``value``; no other
    day is read.
    """
    path = F.date_format("log_day", "'raw/'yyyy/MM/dd'/spend_logs_'yyyy-MM-dd'.jsonl'")
    return (stored.where(F.col("log_day").isin(list(days)))
            .select("line_id", path.alias("file_path"), F.lit(None).cast("bigint").alias("run_id"), "value"))


def partition_by_day(lines: DataFrame) -> DataFrame:
    """Every line's ``(line_id, ingest_date)``."""
    return lines.select("line_id", folder_day(F.col("file_path")).alias("ingest_date"))


def with_line_kind(lines: DataFrame) -> DataFrame:
    """Add ``ingest_date`` and ``line_kind`` (blank, rejected or accepted)."""
    return with_ingest_date(lines).withColumn("line_kind", jl.line_kind(F.col("value")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that are neither blank nor a single JSON object, unchanged."""
    kinds = with_line_kind(lines)
    return (kinds.where(F.col("line_kind") == jl.REJECTED)
            .select("line_id", "ingest_date", "value"))


def accepted_records(lines: DataFrame) -> DataFrame:
    """Accepted lines with their parsed ``record`` (a VARIANT object).

    Columns: line_id, ingest_date, record.  The variant is built once per line
    in its own projection, and the pass observes its number of accepted lines
    and bytes as query metrics (``accepted_lines-<id>``).  The metrics node also
    keeps later filters on cleaned fields (a source or date selection) above
    the parse: without it the optimizer would substitute the parse into each
    pushed-down predicate and parse every line several times.
    """
    kinds = with_line_kind(lines)
    parsed = (kinds.where(F.col("line_kind") == jl.ACCEPTED)
              .select("line_id", "ingest_date", jl.parse_record(F.col("value")).alias("record"),
                      F.length("value").alias("_chars")))
    observed = parsed.observe(f"accepted_lines-{uuid.uuid4().hex[:12]}",
                              F.count(F.lit(1)).alias("accepted_lines"),
                              F.sum("_chars").alias("accepted_chars"))
    return observed.drop("_chars")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind, and the ``record`` of accepted ones (else null)."""
    record = F.when(F.col("line_kind") == jl.ACCEPTED, jl.parse_record(F.col("value")))
    return with_line_kind(lines).select("line_id", "ingest_date", "line_kind", "value", record.alias("record"))


def scan_jsonl(lines: DataFrame) -> DataFrame:
    """The identifying text fields of every accepted line, unchanged."""
    rec = F.col("record")
    return accepted_records(lines).select(
        "line_id", "ingest_date",
        fx.field(rec, "request_id").alias("request_id"),
        fx.field(rec, "session_id").alias("session_id"),
        fx.field(rec, "user").alias("user"),
        fx.field(rec, "model").alias("model"),
        fx.field(rec, "startTime").alias("start_text"),
        fx.field(rec, "endTime").alias("end_text"),
    )


def ingest_day_summary(lines: DataFrame) -> DataFrame:
    """Per folder day: lines, and how many were blank, rejected and accepted."""
    kind = F.col("line_kind")
    return (with_line_kind(lines)
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(kind == jl.BLANK).alias("blank"),
                 F.count_if(kind == jl.REJECTED).alias("rejected"),
                 F.count_if(kind == jl.ACCEPTED).alias("accepted")))

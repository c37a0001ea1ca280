"""Data checks on the clean table and the extract log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.functions.json_lines import ACCEPTED
from gatewaylens.schemas import SOURCE_LABELS
from gatewaylens.sources.archive import with_line_kind


def stray_records(clean: DataFrame) -> DataFrame:
    """Per ingest day, rows whose record date is missing, earlier or later
    than the day folder; days where every date matches are absent."""
    d, day = F.col("date"), F.col("ingest_date")
    return (clean.groupBy("ingest_date")
            .agg(F.count_if(d.isNull()).alias("null_date"),
                 F.count_if(d < day).alias("earlier"),
                 F.count_if(d > day).alias("later"))
            .where((F.col("null_date") + F.col("earlier") + F.col("later")) > 0))


def late_arrivals(clean: DataFrame, min_days_late: int = 2) -> DataFrame:
    """Per ingest day and number of days late: rows whose record date lies at
    least ``min_days_late`` days before the day folder they were loaded into.
    Sizes how much data a fetch of yesterday only would have missed."""
    late = F.datediff("ingest_date", "date")
    return (clean.where(late >= min_days_late)
            .groupBy("ingest_date", late.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("ingest_date", "days_late"))


def duplicate_requests(clean: DataFrame) -> DataFrame:
    """Request ids (except ``""``) on two or more rows, with their number of
    rows, distinct costs and distinct ingest days."""
    return (clean.where(F.col("request_id") != "")
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("cost_usd").alias("distinct_costs"),
                 F.count_distinct("ingest_date").alias("days"))
            .where(F.col("rows") >= 2))


def validate_clean_table(clean: DataFrame) -> DataFrame:
    """One row per rule of the clean table with its number of failing rows."""
    c = F.col
    tokens = ["prompt_tokens", "completion_tokens", "total_tokens"]
    checks = [
        ("session_id_null", c("session_id").isNull()),
        ("request_id_null", c("request_id").isNull()),
        ("user_missing", c("user").isNull() | (c("user") == "")),
        ("model_null", c("model").isNull()),
        ("cost_invalid", c("cost_usd").isNull() | F.isnan("cost_usd") | (c("cost_usd") < 0)),
        ("tokens_invalid", F.greatest(*(c(t).isNull() | (c(t) < 0) for t in tokens))),
        ("turns_invalid", c("turns").isNull() | (c("turns") < 0)),
        ("source_label", c("source").isNull() | ~c("source").isin(list(SOURCE_LABELS))),
        ("cache_hit_null", c("cache_hit").isNull()),
        ("ingest_date_null", c("ingest_date").isNull()),
    ]
    counts = clean.agg(*(F.count_if(F.coalesce(cond, F.lit(True))).alias(name) for name, cond in checks))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("check"), F.col(name).alias("violations")) for name, _ in checks))))


def ingest_gaps(runs: DataFrame) -> DataFrame:
    """Log days, from the first to the last run day, without a succeeded run.

    Exact copies of a run count once.  ``runs`` is the number of distinct runs
    of the day and ``last_status`` the status of the latest started one (ties
    by larger run_id), null when the day had no run.
    """
    distinct_runs = runs.dropDuplicates(["run_id"])
    per_day = distinct_runs.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )
    calendar = (distinct_runs.agg(F.min("run_day").alias("lo"), F.max("run_day").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    joined = calendar.join(per_day, calendar["day"] == per_day["run_day"], "left")
    return (joined.where(F.coalesce(F.col("succeeded"), F.lit(0)) == 0)
            .select("day", F.coalesce(F.col("runs"), F.lit(0).cast("bigint")).alias("runs"), "last_status"))


def reconcile_days(runs: DataFrame, lines: DataFrame, clean: DataFrame) -> DataFrame:
    """The extract log, the raw archive and the clean table side by side, day by day.

    Every day from the first to the last known to any of them has a row.
    ``run_id`` is the latest succeeded run, which should have written the day's
    file; ``foreign_lines`` are archive lines of other runs.  Each table is reduced
    to days, or to days and runs, before anything is joined.
    """
    runs = runs.dropDuplicates(["run_id"])
    wrote = (runs.where("status = 'succeeded'").groupBy(F.col("run_day").alias("day"))
             .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")))
    archived = (with_line_kind(lines).groupBy(F.col("ingest_date").alias("day"), F.col("run_id").alias("writer"))
                .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line_kind") == ACCEPTED).alias("accepted")))
    own = F.coalesce(F.col("writer") == F.col("run_id"), F.lit(False))
    archive = (archived.join(wrote, "day", "left").groupBy("day")
               .agg(F.sum("lines").alias("archive_lines"), F.sum("accepted").alias("accepted_lines"),
                    F.sum(F.when(own, 0).otherwise(F.col("lines"))).alias("foreign_lines")))
    loaded = clean.groupBy(F.col("ingest_date").alias("day")).agg(F.count(F.lit(1)).alias("clean_rows"))
    known = runs.select(F.col("run_day").alias("day")).union(archive.select("day")).union(loaded.select("day"))
    calendar = (known.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
                .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day")))
    counts = ["archive_lines", "accepted_lines", "foreign_lines", "clean_rows"]
    return (calendar.join(wrote, "day", "left").join(archive, "day", "left").join(loaded, "day", "left")
            .select("day", "run_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))

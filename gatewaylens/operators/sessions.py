"""Session reports.

A session is the set of rows sharing a ``session_id``; requests without one
share ``""`` and form one (large) session.  Sessions span days, so they are
computed over the whole range on read, never per partition.

:func:`session_rollup` is the one shuffle on ``session_id`` that serves every
session report.  It aggregates the range *before* the source filter, so a
session's full request count (``session_requests``) and its filtered figures
come out of the same pass; conditional aggregates apply the filter.  The
partial aggregate runs map-side, so even the hot ``""`` session sends one row
per task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewaylens.operators.filters import DateLike, day_range
from gatewaylens.operators.measures import as_double, exact_cost, first_row_order
from gatewaylens.operators.skew import attach_key_counts, previous_in_group
from gatewaylens.schemas import CLEAN_COLUMN_NAMES, DEFAULT_SOURCES

HISTOGRAM_BINS = 20


def selected(sources: Sequence[str] | None) -> Column:
    """Whether a row's source is one of ``sources``; an empty selection takes all."""
    if not sources:
        return F.lit(True)
    return F.coalesce(F.col("source").isin(list(sources)), F.lit(False))


def session_rollup(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                   sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """One row per session of the report input.

    Columns: session_id, requests (rows after the source filter),
    session_requests (rows in the range before it), total_cost (exact),
    prompt_tokens, completion_tokens, total_tokens, and the turns and source of
    the session's first row (see :func:`first_row_order`).
    """
    keep = selected(sources)
    in_range = clean.where(day_range(start, end))
    first = F.min(F.when(keep, F.struct(first_row_order().alias("o"),
                                       F.col("turns").alias("turns"), F.col("source").alias("source"))))
    rolled = in_range.groupBy("session_id").agg(
        F.count_if(keep).alias("requests"),
        F.count(F.lit(1)).alias("session_requests"),
        exact_cost(F.when(keep, F.col("cost_usd"))).alias("cost"),
        F.sum(F.when(keep, F.col("prompt_tokens"))).alias("prompt_tokens"),
        F.sum(F.when(keep, F.col("completion_tokens"))).alias("completion_tokens"),
        F.sum(F.when(keep, F.col("total_tokens"))).alias("total_tokens"),
        F.count_if(keep & F.col("cache_hit")).alias("cache_hits"),
        F.min(F.when(keep, F.col("start_time"))).alias("first_start"),
        F.max(F.when(keep, F.col("end_time"))).alias("last_end"),
        first.alias("first"),
    )
    zero = F.lit(0).cast("bigint")
    return rolled.where(F.col("requests") > 0).select(
        "session_id", "requests", "session_requests",
        as_double(F.col("cost")).alias("total_cost"),
        F.coalesce("prompt_tokens", zero).alias("prompt_tokens"),
        F.coalesce("completion_tokens", zero).alias("completion_tokens"),
        F.coalesce("total_tokens", zero).alias("total_tokens"),
        F.col("first.turns").alias("turns"),
        F.col("first.source").alias("source"),
        "cache_hits",
        F.col("cost").alias("cost_exact"),
        "first_start",
        "last_end",
    )


def session_rollup_report(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                          sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """:func:`session_rollup` with its published columns."""
    return session_rollup(clean, start, end, sources).drop("cache_hits", "cost_exact", "first_start", "last_end")


def kpi_summary(rollup: DataFrame) -> DataFrame:
    """The headline row from the session rollup: requests, sessions, exact
    cost, total tokens, mean first turns, cache-hit percentage and cost per
    session.  One row also for an empty input (sums 0, means null)."""
    agg = rollup.agg(
        F.coalesce(F.sum("requests"), F.lit(0).cast("bigint")).alias("requests"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("cost_exact").alias("cost"),
        F.coalesce(F.sum("total_tokens"), F.lit(0).cast("bigint")).alias("total_tokens"),
        F.avg("turns").alias("avg_turns"),
        F.sum("cache_hits").alias("hits"),
    )
    cost = F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    return agg.select(
        "requests", "sessions", cost.alias("cost_usd"), "total_tokens", "avg_turns",
        F.try_divide(F.col("hits") * F.lit(100.0), F.col("requests")).alias("cache_hit_pct"),
        F.coalesce(F.try_divide(cost, F.col("sessions")), F.lit(0.0)).alias("avg_session_cost"),
    )


def turns_per_session(rollup: DataFrame) -> DataFrame:
    return rollup.select("session_id", "turns")


def avg_turns(rollup: DataFrame) -> DataFrame:
    """Mean over sessions of each session's first ``turns``."""
    return rollup.agg(F.avg("turns").alias("avg_turns"))


def avg_session_requests(rollup: DataFrame) -> DataFrame:
    """Mean over the remaining sessions of their full request counts."""
    return rollup.agg(F.avg("session_requests").alias("avg_session_requests"))


def session_cost(rollup: DataFrame) -> DataFrame:
    return rollup.select("session_id", "total_cost", "turns", "source")


def session_duration(rollup: DataFrame) -> DataFrame:
    """Per session: its requests, earliest start, latest end and the span in
    seconds between them (null when either is missing)."""
    span = (F.unix_micros("last_end") - F.unix_micros("first_start")) / F.lit(1_000_000.0)
    return rollup.select("session_id", "requests", "first_start", "last_end", span.alias("span_s"))


def session_token_split(rollup: DataFrame) -> DataFrame:
    return rollup.select("session_id", "prompt_tokens", "completion_tokens")


def integer_histogram(values: DataFrame, col: str, out_count: str = "sessions",
                      bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per bin of an integer column on at most ``bins`` equal-width bins.

    width = ceil((hi - lo + 1) / bins), at least 1; bin = (x - lo) div width.
    The values are first counted per distinct value (a small table), and the
    bounds come from that table as a scalar subquery.
    """
    per_value = values.groupBy(F.col(col).alias("x")).agg(F.count(F.lit(1)).alias("n"))
    bounds = per_value.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    framed = per_value.withColumn("b", bounds).select(
        "x", "n", F.col("b.lo").alias("lo"),
        F.greatest(F.ceil((F.col("b.hi") - F.col("b.lo") + 1) / F.lit(float(bins))), F.lit(1))
        .cast("bigint").alias("width"))
    binned = (framed.groupBy(F.floor((F.col("x") - F.col("lo")) / F.col("width")).alias("b"), "lo", "width")
              .agg(F.sum("n").alias(out_count)))
    return binned.select(
        F.col("b").cast("int").alias("bin"),
        (F.col("lo") + F.col("b") * F.col("width")).cast("bigint").alias("bin_lo"),
        (F.col("lo") + F.col("b") * F.col("width") + F.col("width") - 1).cast("bigint").alias("bin_hi"),
        F.col(out_count).cast("bigint").alias(out_count),
    )


def turns_histogram(rollup: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sessions per bin of their first-request ``turns``."""
    return integer_histogram(rollup, "turns", "sessions", bins)


def session_requests_histogram(rollup: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sessions per bin of their full request counts."""
    return integer_histogram(rollup, "session_requests", "sessions", bins)


def session_requests(clean: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every row of the range plus ``session_requests``: rows in the range
    sharing its session id (before any source filter).  Joined back with a
    salted join so the hot empty session is spread over many tasks."""
    in_range = clean.where(day_range(start, end)).select(*CLEAN_COLUMN_NAMES)
    counted = attach_key_counts(in_range, "session_id", "session_requests")
    return counted.select(*CLEAN_COLUMN_NAMES, "session_requests")


def model_switches(requests: DataFrame) -> DataFrame:
    """Per user, how often a request uses another model than the one before it
    in its session, to see whether clients fall back between models.

    A session's requests are taken by ``start_time``, then ``request_id``, model
    and user.  The empty session id, which mixes unrelated requests, and rows
    without a start time are left out.  Every request but a session's first
    counts as a follow-up of its own user.
    """
    order = ["start_time", "request_id", "model", "user"]
    timed = (requests.where((F.col("session_id") != "") & F.col("start_time").isNotNull())
             .select("session_id", *order, F.struct("model").alias("used")))
    follow_ups = previous_in_group(timed, "session_id", order, "used", "before").where("before is not null")
    counted = follow_ups.groupBy("user").agg(
        F.count(F.lit(1)).alias("follow_ups"),
        F.count_if(~F.col("model").eqNullSafe(F.col("before.model"))).alias("switches"))
    return counted.withColumn("switch_pct", F.col("switches") * F.lit(100.0) / F.col("follow_ups"))


# Idle-time buckets for session gaps, in seconds: (order, label, low, high);
# a null high bound is open.  Negative gaps are overlapping requests.
GAP_BUCKETS = (
    (0, "overlapping", None, 0.0),
    (1, "under 1 s", 0.0, 1.0),
    (2, "1-10 s", 1.0, 10.0),
    (3, "10-60 s", 10.0, 60.0),
    (4, "1-5 min", 60.0, 300.0),
    (5, "5-30 min", 300.0, 1800.0),
    (6, "30 min-2 h", 1800.0, 7200.0),
    (7, "over 2 h", 7200.0, None),
)


def session_gaps(r: DataFrame) -> DataFrame:
    """Idle time between consecutive requests of a session, bucketed, to
    choose a session timeout.

    Within each session (the empty id is left out: it mixes unrelated
    requests) requests are taken by ``start_time``, then ``request_id`` and
    ``end_time``; a gap is a request's start minus the previous request's end.
    Pairs with a missing time are left out.  The ordering runs through
    :func:`previous_in_group`, so one very long session is spread over many
    tasks.  Columns: bucket_order, bucket, lo_s, hi_s (null for open bounds),
    gaps.
    """
    timed = (r.where((F.col("session_id") != "") & F.col("start_time").isNotNull())
             .select("session_id", "start_time", "request_id", "end_time"))
    ordered = previous_in_group(timed, "session_id", ["start_time", "request_id", "end_time"],
                                "end_time", "previous_end")
    gap = (F.unix_micros("start_time") - F.unix_micros("previous_end")) / F.lit(1_000_000.0)
    gaps = ordered.where(F.col("previous_end").isNotNull()).select(gap.alias("gap_s"))
    bucket = None
    for order, _, _, high in GAP_BUCKETS:
        cond = F.col("gap_s") < F.lit(high) if high is not None else F.lit(True)
        bucket = F.when(cond, F.lit(order)) if bucket is None else bucket.when(cond, F.lit(order))
    counted = gaps.groupBy(bucket.alias("bucket_order")).agg(F.count(F.lit(1)).alias("gaps"))
    labels = r.sparkSession.createDataFrame(
        [(o, label, lo, hi) for o, label, lo, hi in GAP_BUCKETS],
        "bucket_order INT, bucket STRING, lo_s DOUBLE, hi_s DOUBLE")
    return (counted.join(labels, "bucket_order")
            .select("bucket_order", "bucket", "lo_s", "hi_s", "gaps")
            .orderBy("bucket_order"))

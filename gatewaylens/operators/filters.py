"""Row selection for the reports: ingest-day range and client sources.

The range applies to ``ingest_date``, the partition column of the clean
table, so on a partitioned table it becomes a partition filter and whole day
folders are skipped without being opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewaylens.schemas import DEFAULT_SOURCES

DEFAULT_RANGE_DAYS = 31

DateLike = dt.date | str | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range(start: DateLike = None, end: DateLike = None) -> Column:
    """Predicate for ``ingest_date`` within ``[start, end]``; a missing bound
    is open."""
    lo, hi = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("ingest_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("ingest_date") <= F.lit(hi))
    return cond


def filter_date_range(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                      days: int = DEFAULT_RANGE_DAYS) -> DataFrame:
    """Rows whose ``ingest_date`` lies in ``[start, end]``.

    A single date (``start`` only) selects that day.  With neither bound the
    range is the ``days`` days ending at the latest ingest day of the table;
    the latest day is a scalar subquery, so the plan stays one lazy query.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo is None and hi is None:
        latest = clean.select(F.max("ingest_date")).scalar()
        return clean.where((F.col("ingest_date") <= latest)
                           & (F.col("ingest_date") >= F.date_sub(latest, days - 1)))
    if hi is None:
        hi = lo
    if lo is None:
        lo = hi
    return clean.where(day_range(lo, hi))


def filter_sources(clean: DataFrame, sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """Rows whose ``source`` is one of ``sources`` (exact match).  An empty
    list, or None, keeps every row."""
    if not sources:
        return clean
    return clean.where(F.col("source").isin(list(sources)))


def report_input(clean: DataFrame, start: DateLike = None, end: DateLike = None,
                 sources: Sequence[str] | None = DEFAULT_SOURCES) -> DataFrame:
    """The reports' input: the ingest-day range (default all days), then the
    source selection (default every source but SafeMind)."""
    return filter_sources(clean.where(day_range(start, end)), sources)


def empty_range(clean: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row, ``is_empty``: no row has ``ingest_date`` in the range.  The
    source selection is not applied first."""
    in_range = clean.where(day_range(start, end)).select(F.lit(1).alias("one")).limit(1)
    return in_range.groupBy().agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def filter_model_turns(clean: DataFrame, models: Sequence[str] | None = None,
                       min_turns: int | None = 2, max_turns: int | None = None) -> DataFrame:
    """Rows whose short ``model`` is listed (an empty list keeps all) and whose
    ``turns`` lies within the inclusive bounds (None means no bound)."""
    out = clean
    if models:
        out = out.where(F.col("model").isin(list(models)))
    if min_turns is not None:
        out = out.where(F.col("turns") >= F.lit(min_turns))
    if max_turns is not None:
        out = out.where(F.col("turns") <= F.lit(max_turns))
    return out

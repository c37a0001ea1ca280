"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs are summed as decimals so totals do not depend on row order or
# partitioning; each double enters the sum as its shortest decimal text.
COST_DECIMAL = "decimal(38,18)"


def exact_cost(col: str | Column = "cost_usd") -> Column:
    """Sum of the costs as a decimal (null for no rows)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(COST_DECIMAL))


def as_double(total: Column, zero_if_null: bool = True) -> Column:
    out = total.cast("double")
    return F.coalesce(out, F.lit(0.0)) if zero_if_null else out


def long_sum(col: str) -> Column:
    """Sum of a BIGINT column, 0 for no rows."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def first_row_order() -> Column:
    """The order that picks a session's first row: smallest ingest_date, then
    start_time (nulls last), then request_id, turns and source."""
    return F.struct(
        F.col("ingest_date"),
        F.col("start_time").isNull().alias("no_start"),
        F.col("start_time"),
        F.col("request_id"),
        F.col("turns"),
        F.col("source"),
    )

"""A small stored summary of usage, kept up to date day by day.

It holds one row per ingest day, record date, source, model, user and cache hit,
partitioned by ingest day like the clean table.  Requests, cost and tokens of any
range and choice of sources add up from it without reading single requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewaylens.operators.clean import Rule
from gatewaylens.operators.measures import as_double, exact_cost, long_sum
from gatewaylens.plans.ingest import load_days
from gatewaylens.schemas import DEFAULT_SOURCE_RULES
from gatewaylens.sources.lake import Lake, overwrite_days, read_clean

KEYS = ["ingest_date", "date", "source", "model", "user", "cache_hit"]
SUMMARY_SCHEMA = ("date DATE, source STRING, model STRING, user STRING, cache_hit BOOLEAN, requests BIGINT, cost_usd DOUBLE, "
                  "prompt_tokens BIGINT, completion_tokens BIGINT, total_tokens BIGINT, ingest_date DATE")


def summarize_usage(clean: DataFrame) -> DataFrame:
    """Requests, exact cost and tokens for each combination of the summary's keys."""
    return clean.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("requests"), as_double(exact_cost()).alias("cost_usd"),
        *(long_sum(tokens).alias(tokens) for tokens in ("prompt_tokens", "completion_tokens", "total_tokens")))


def read_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(lake.summary)
    return stored.select(*KEYS, *(c for c in stored.columns if c not in KEYS))


def refresh_summary(spark: SparkSession, lake: Lake, loaded: DataFrame | None = None) -> None:
    """Compute the summary of the days that ``loaded`` rows replaced, or of all days.

    Other days are neither read nor written.
    """
    clean = read_clean(spark, lake.clean)
    if loaded is not None:
        days = [r[0] for r in loaded.select("ingest_date").distinct().collect()]  # calendar days
        same_day = F.lit(False)
        if None in days:
            same_day = F.col("ingest_date").isNull()
        clean = clean.where(same_day | F.col("ingest_date").isin([d for d in days if d is not None]))
    overwrite_days(summarize_usage(clean)).parquet(lake.summary)


def load_and_summarize(lines: DataFrame, lake: Lake, rules: Sequence[Rule] = DEFAULT_SOURCE_RULES) -> DataFrame:
    """Load archive lines into the clean table and let the summary follow; returns the summary."""
    spark = lines.sparkSession
    refresh_summary(spark, lake, load_days(lines, lake, rules))
    return read_summary(spark, lake)

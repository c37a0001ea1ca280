"""Per-key row counts joined back onto the rows, safe under one hot key.

Requests without a session share the session id ``""``, which can hold a large
share of all rows.  A window partitioned by the key would put that whole group
in one task, and a plain shuffle join would do the same on the probe side.
Instead:

1. rows are counted per key with a partial (map-side) aggregate;
2. keys holding more than ``1 / HOT_KEY_SHARE`` of all rows are *hot*; there
   can be at most ``HOT_KEY_SHARE`` of them, so their list is broadcast;
3. a hot key's rows get a salt in ``[0, salt_buckets)`` from a hash of the
   row, and its count row is replicated once per salt value; other keys use
   salt 0;
4. rows and counts are joined on ``(key, salt)``, which spreads every hot
   group over ``salt_buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.session import run_dir

HOT_KEY_SHARE = 1000
DEFAULT_SALT_BUCKETS = 64


def hot_keys(counts: DataFrame, key: str, count_col: str, total, share: int = HOT_KEY_SHARE) -> DataFrame:
    """Keys whose count exceeds ``1/share`` of ``total`` rows: at most
    ``share`` of them.  Columns: ``_hot_key``, ``_hot``."""
    return (counts.where(F.col(count_col) * F.lit(share) > total)
            .select(F.col(key).alias("_hot_key"), F.lit(True).alias("_hot")))


def attach_key_counts(rows: DataFrame, key: str, count_col: str,
                      salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """``rows`` plus ``count_col``: the number of rows sharing each row's key.
    Keys are matched null-safely, so rows with a null key are kept and
    counted together."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = rows.select(F.count(F.lit(1))).scalar()
    hot = F.broadcast(hot_keys(counts, key, count_col, total))
    # The salt is a hash of the row itself: deterministic, so a recomputed task
    # after an executor loss sends every row to the same place again.
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(salt_buckets))
    salted_rows = (rows.join(hot, rows[key].eqNullSafe(hot["_hot_key"]), "left")
                   .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0).cast("bigint")))
                   .drop("_hot", "_hot_key"))
    all_salts = F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))
    salted_counts = (counts.join(hot, counts[key].eqNullSafe(hot["_hot_key"]), "left")
                     .select(F.col(key).alias("_count_key"), count_col,
                             F.explode(F.when(F.col("_hot"), all_salts)
                                       .otherwise(F.array(F.lit(0).cast("bigint")))).alias("_count_salt")))
    matched = salted_rows.join(
        salted_counts,
        salted_rows[key].eqNullSafe(salted_counts["_count_key"]) & (salted_rows["_salt"] == salted_counts["_count_salt"]),
        "inner")
    return matched.drop("_salt", "_count_key", "_count_salt")


def previous_in_group(rows: DataFrame, key: str, order: list[str], value: str, out: str,
                      partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``out``: ``value`` of the previous row of the same ``key``
    in ``order`` (null for a group's first row), without putting a large group
    in one task.

    A window partitioned by ``key`` sends a whole group to one task.  Instead:

    1. rows are range-partitioned on ``(key, *order)``; a large group spans
       several partitions, each holding a contiguous slice of it.  The sliced
       rows are stored in the shared folder, because the range bounds come from
       a sample and a second shuffle could cut elsewhere;
    2. within a (key, partition) slice the previous value comes from a window,
       so no slice is larger than a range partition;
    3. each slice's last value is passed to the next slice of the same key
       through a per-slice table (one row per slice; a key has at most as many
       slices as there are partitions).

    ``order`` must order rows within a key completely (add a unique column).
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id())
    path = run_dir(rows.sparkSession, "slices")
    sliced.write.parquet(path)
    ranged = rows.sparkSession.read.schema(sliced.schema).parquet(path)
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    with_prev = ranged.withColumn(out, F.lag(value).over(in_slice)) \
                      .withColumn("_first_in_slice", F.row_number().over(in_slice) == 1)
    slices = ranged.groupBy(key, "_slice").agg(
        F.max_by(value, F.struct(*order)).alias("_slice_last"))
    slices = slices.withColumn("_carry", F.lag("_slice_last").over(Window.partitionBy(key).orderBy("_slice")))
    carry = slices.select(F.col(key).alias("_carry_key"), F.col("_slice").alias("_carry_slice"), "_carry")
    joined = with_prev.join(
        carry, with_prev[key].eqNullSafe(carry["_carry_key"]) & (with_prev["_slice"] == carry["_carry_slice"]),
        "left")
    filled = joined.withColumn(out, F.when(F.col("_first_in_slice"), F.col("_carry")).otherwise(F.col(out)))
    return filled.drop("_slice", "_first_in_slice", "_carry_key", "_carry_slice", "_carry")

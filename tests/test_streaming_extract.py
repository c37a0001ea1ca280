"""Streaming ingest with restarts, and the extract source on a local mirror."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gatewaylens.operators.clean import clean_requests, load_source_rules
from gatewaylens.operators.quality import ingest_gaps
from gatewaylens.sources.http_extract import read_extract, split_lines
from gatewaylens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def is_object(line):
    def refuse(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(line.strip(), parse_constant=refuse), dict)
    except ValueError:
        return False


def _land(lines, landing, k, cuts):
    lo, hi = cuts[k], cuts[k + 1]
    part = lines.where((F.col("line_id") > lo) & (F.col("line_id") <= hi))
    part.coalesce(1).write.parquet(f"{landing}/chunk-{k:03d}")


def test_split_lines_keeps_blank_and_carriage_returns():
    assert split_lines("a\n\n b\r\n") == ["a", "", " b\r"]
    assert split_lines("") == []
    assert split_lines("x") == ["x"]


def test_stored_day_is_numbered_across_splits(spark, scratch):
    # Made-up lines, in two files that are each cut into many splits.
    values = [f"{i} é" * (i % 5) for i in range(3000)]
    os.makedirs(f"{scratch}/d=2026-05-01")
    for name, part in (("a.txt", values[:1000]), ("b.txt", values[1000:])):
        with open(f"{scratch}/d=2026-05-01/{name}", "w", encoding="utf-8") as file:
            file.write("".join(v + "\n" for v in part))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_extract(spark, f"{scratch}/d={{date}}", ["2026-05-01", "2026-05-02"])
        got = lines.orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.value for r in got] == values
    assert [r.line_id - got[0].line_id for r in got] == list(range(3000))


def test_stored_lines_are_not_shuffled(spark, scratch):
    os.makedirs(f"{scratch}/d=2026-05-01")
    with open(f"{scratch}/d=2026-05-01/a.txt", "w", encoding="utf-8") as file:
        file.write("one\ntwo\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where the text is large
    try:
        lines = read_extract(spark, f"{scratch}/d={{date}}", ["2026-05-01"])
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.value for r in lines.orderBy("line_id").collect()] == ["one", "two"]

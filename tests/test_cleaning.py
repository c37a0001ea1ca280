"""The cleaning expressions against the plain-Python model, on real and
made-up lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gatewaylens.operators import clean as cl
from gatewaylens.schemas import LINE_SCHEMA
from gatewaylens.sources import archive as ar
from gatewaylens.sources.tables import read_table

from . import line_model as lm


def _model_rows(lines_rows):
    out = []
    for r in lines_rows:
        kind, rec = lm.parse(r["value"])
        out.append((r["line_id"], r["file_path"], kind, rec))
    return out


def _matches(actual, expected):
    if expected is lm.OPEN:
        return True
    if isinstance(expected, float) and isinstance(actual, float):
        return abs(actual - expected) <= 1e-12 * max(1.0, abs(expected))
    return actual == expected


@pytest.fixture(scope="module")
def lines_and_model(spark, tables_dir):
    lines = read_table(spark, tables_dir, "gateway_log_lines")
    return lines, _model_rows(lines.collect())


def test_line_kinds(lines_and_model):
    lines, model = lines_and_model
    got = {r["line_id"]: r["line_kind"] for r in ar.with_line_kind(lines).collect()}
    assert got == {lid: kind for lid, _, kind, _ in model}


def test_ingest_day_summary_adds_up(lines_and_model):
    lines, model = lines_and_model
    rows = ar.ingest_day_summary(lines).collect()
    expected = {}
    for _, path, kind, _ in model:
        counts = expected.setdefault(lm.folder_day(path), {"blank": 0, "rejected": 0, "accepted": 0})
        counts[kind] += 1
    assert len(rows) == len(expected)
    for r in rows:
        assert r["blank"] + r["rejected"] + r["accepted"] == r["lines"]
        assert {k: r[k] for k in ("blank", "rejected", "accepted")} == expected[r["ingest_date"]]


def test_clean_requests_rows(lines_and_model):
    lines, model = lines_and_model
    expected = {}
    for lid, path, kind, rec in model:
        if kind == "accepted":
            expected[lid] = lm.clean_row(rec, lm.folder_day(path))
    with_ids = ar.accepted_records(lines).select("line_id")
    assert sorted(r[0] for r in with_ids.collect()) == sorted(expected)
    got = cl.clean_requests(lines).collect()
    assert len(got) == len(expected)
    by_line = {}
    for lid, row in zip(sorted(expected), _clean_by_line(lines)):
        by_line[lid] = row
    for lid, exp in expected.items():
        act = by_line[lid]
        for name, a, e in zip(cl.CLEAN_COLUMN_NAMES, act, exp):
            assert _matches(a, e), f"line {lid} column {name}: {a!r} != {e!r}"


def _clean_by_line(lines):
    # clean_requests carries no line_id, so the same field expressions are
    # evaluated with it here; test_clean_requests_equals_field_operators ties
    # the two together.
    from gatewaylens.functions import fields as fx
    rec = F.col("record")
    recs = ar.accepted_records(lines)
    full = recs.select(
        "line_id",
        fx.record_date(fx.field(rec, "startTime")).alias("date"),
        fx.identifier(rec, "session_id").alias("session_id"),
        fx.identifier(rec, "request_id").alias("request_id"),
        fx.user_name(rec).alias("user"),
        fx.model_short(fx.model_full(rec)).alias("model"),
        fx.model_full(rec).alias("model_full"),
        fx.measure_double(rec, "spend").alias("cost_usd"),
        fx.measure_count(rec, "prompt_tokens").alias("prompt_tokens"),
        fx.measure_count(rec, "completion_tokens").alias("completion_tokens"),
        fx.measure_count(rec, "total_tokens").alias("total_tokens"),
        fx.user_message_count(rec).alias("turns"),
        fx.source_label(fx.request_tags(rec)).alias("source"),
        fx.truthy(rec, "cache_hit").alias("cache_hit"),
        fx.iso_timestamp(fx.field(rec, "startTime")).alias("start_time"),
        fx.iso_timestamp(fx.field(rec, "endTime")).alias("end_time"),
        "ingest_date",
    ).withColumn("duration_s", fx.duration_seconds(F.col("start_time"), F.col("end_time")))
    rows = full.orderBy("line_id").select(*cl.CLEAN_COLUMN_NAMES).collect()
    return [tuple(r) for r in rows]


def test_clean_requests_equals_field_operators(spark, lines_and_model):
    lines, _ = lines_and_model
    whole = cl.clean_requests(lines)
    parts = (cl.default_identifiers(lines)
             .join(cl.normalize_model(lines), "line_id")
             .join(cl.coerce_measures(lines), "line_id")
             .join(cl.count_user_messages(lines), "line_id")
             .join(cl.classify_source(lines), "line_id")
             .join(cl.coerce_cache_hit(lines), "line_id")
             .join(cl.derive_date(lines), "line_id")
             .join(cl.parse_timestamps(lines), "line_id")
             .join(cl.request_duration(lines), "line_id")
             .join(ar.partition_by_day(lines), "line_id")
             .select(*cl.CLEAN_COLUMN_NAMES))
    assert whole.exceptAll(parts).count() == 0
    assert parts.exceptAll(whole).count() == 0


def test_rejects_and_scan(lines_and_model):
    lines, model = lines_and_model
    rejected = {r["line_id"] for r in ar.rejected_lines(lines).collect()}
    assert rejected == {lid for lid, _, kind, _ in model if kind == "rejected"}
    scanned = {r["line_id"]: r for r in ar.scan_jsonl(lines).collect()}
    for lid, _, kind, rec in model:
        if kind != "accepted":
            continue
        for field, col in [("request_id", "request_id"), ("session_id", "session_id"), ("user", "user"),
                           ("model", "model"), ("startTime", "start_text"), ("endTime", "end_text")]:
            v = rec.get(field)
            if v is None or isinstance(v, str):
                assert scanned[lid][col] == v


# Made-up lines for the edge cases of each rule; none is real log data.
EDGE_LINES = [
    "{}",
    "   ",
    "",
    '{"a": 1',
    "[]",
    "null",
    '"ok"',
    "42",
    '{"request_id": "r1"} junk',
    '{"request_id": "r1"}{"request_id": "r2"}',
    '{"request_id": "r1"}]',
    "{'request_id': 'r1'}",
    '{"spend": NaN}',
    '{"request_tags": ["safemind", "curl"]}',
    '{"request_tags": ["python curl"]}',
    '{"request_tags": ["claude-code/1.0", "CURL"]}',
    '{"request_tags": [null, 5, "PYTHON"]}',
    '{"request_tags": "curl"}',
    '{"request_tags": {"curl": 1}}',
    '{"model": "a/b/c"}',
    '{"model": "a/"}',
    '{"model": ""}',
    '{"model": "plain"}',
    '{"proxy_server_request": "text"}',
    '{"proxy_server_request": {"messages": [null, {"role": "User"}, {"content": "x"}, {"role": "user"}, "user"]}}',
    '{"prompt_tokens": 12.9, "completion_tokens": "7", "total_tokens": "12.9"}',
    '{"spend": "abc", "prompt_tokens": "N/A", "completion_tokens": null}',
    '{"spend": " 0.5 ", "prompt_tokens": 3, "completion_tokens": 4}',
    '{"cache_hit": "False"}',
    '{"cache_hit": "false"}',
    '{"cache_hit": 1}',
    '{"cache_hit": false}',
    '{"cache_hit": null}',
    '{"cache_hit": 0}',
    '{"cache_hit": 0.0}',
    '{"cache_hit": ""}',
    '{"cache_hit": []}',
    '{"cache_hit": {}}',
    '{"cache_hit": "yes"}',
    '{"startTime": null, "endTime": "x"}',
    '{"startTime": "2026-04-02T23:30:00+02:00", "endTime": "2026-04-02T23:30:01.5+02:00"}',
    '{"startTime": "2026-04-02 10:00:00", "endTime": "2026-04-02T09:59:59Z"}',
    '{"startTime": "2026-04-02T10:00:00.123456Z", "endTime": "2026-04-02T10:00:01"}',
    '{"startTime": "n/a"}',
    '{"startTime": "2026-02-30T10:00:00"}',
    '{"session_id": "", "user": "", "request_id": null}',
    '{"session_id": " s ", "user": "Bob ", "request_id": "R"}',
    '{"user": "\\u00e9quipe"}',
    '{"request_id": "r1", "request_id": "r2"}',
    '  {"request_id": "padded"}  \r',
]


def test_edge_lines(spark):
    rows = [(i, "raw/2026/04/01/logs.jsonl", 1, v) for i, v in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    kinds = {r["line_id"]: r["line_kind"] for r in ar.with_line_kind(lines).collect()}
    cleaned = {}
    from gatewaylens.functions import fields as fx
    rec = F.col("record")
    for r in ar.accepted_records(lines).select(
            "line_id", fx.source_label(fx.request_tags(rec)).alias("source"),
            fx.truthy(rec, "cache_hit").alias("cache_hit"),
            fx.user_message_count(rec).alias("turns")).collect():
        cleaned[r["line_id"]] = r
    for i, value in enumerate(EDGE_LINES):
        kind, record = lm.parse(value)
        assert kinds[i] == kind, f"{value!r}: {kinds[i]} != {kind}"
        if kind == "accepted":
            assert _matches(cleaned[i]["source"], lm.source(record)), value
            assert cleaned[i]["cache_hit"] == lm.truthy(record, "cache_hit"), value
            assert cleaned[i]["turns"] == lm.turns(record), value
    got = {r[0]: r for r in cl.classify_source(lines).collect()}
    assert got[13]["source"] == "SafeMind"
    assert got[14]["source"] == "curl"
    assert got[15]["source"] == "unknown"
    assert got[16]["source"] == "python-script"
    assert got[17]["source"] == "unknown"
    models = {r["line_id"]: (r["model"], r["model_full"]) for r in cl.normalize_model(lines).collect()}
    assert models[19] == ("c", "a/b/c")
    assert models[20] == ("", "a/")
    assert models[21] == ("unknown", "unknown")
    measures = {r["line_id"]: r for r in cl.coerce_measures(lines).collect()}
    assert (measures[25]["prompt_tokens"], measures[25]["completion_tokens"], measures[25]["total_tokens"]) == (12, 7, 12)
    assert measures[26]["cost_usd"] == 0.0 and measures[26]["prompt_tokens"] == 0
    assert measures[27]["cost_usd"] == 0.5 and measures[27]["total_tokens"] == 0
    times = {r["line_id"]: r for r in cl.request_duration(lines).collect()}
    assert times[39]["duration_s"] is None
    assert times[40]["duration_s"] == 1.5
    assert times[41]["duration_s"] == -1.0
    dates = {r["line_id"]: r["date"] for r in cl.derive_date(lines).collect()}
    assert dates[40] == dt.date(2026, 4, 2)
    assert dates[43] is None and dates[44] is None
    ids = {r["line_id"]: r for r in cl.default_identifiers(lines).collect()}
    assert (ids[45]["session_id"], ids[45]["request_id"], ids[45]["user"]) == ("", "", "unknown")
    assert (ids[46]["session_id"], ids[46]["user"]) == (" s ", "Bob ")
    assert ids[47]["user"] == "équipe"
    assert ids[48]["request_id"] == "r2"
    assert kinds[49] == "accepted"
    assert json.loads(EDGE_LINES[49].strip())["request_id"] == "padded"

"""Conversations, the usage summary and the day-by-day comparison, against plain Python."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

from gatewaylens import jobs
from gatewaylens.operators.clean import clean_requests, parse_timestamps
from gatewaylens.operators.conversations import session_messages
from gatewaylens.plans import usage_summary as us
from gatewaylens.schemas import LINE_SCHEMA
from gatewaylens.sources import archive as ar
from gatewaylens.sources.tables import read_table

from .compare import assert_rows_equal, spark_rows


def plain_messages(lines):
    """The expected rows, from each accepted line's record and start time."""
    held = defaultdict(list)
    times = {r.line_id: r.start_time for r in parse_timestamps(lines).collect()}
    session = {r.line_id: r.session_id or "" for r in ar.scan_jsonl(lines).collect()}
    for r in lines.collect():
        if r.line_id not in times:
            continue
        request = json.loads(r.value.strip()).get("proxy_server_request")
        messages = request.get("messages") if isinstance(request, dict) else None
        places = defaultdict(list)
        for i, m in enumerate(messages if isinstance(messages, list) else []):
            if isinstance(m, dict) and isinstance(m.get("role"), str) and isinstance(m.get("content"), str):
                places[m["role"], m["content"]].append(i)
        for key, at in places.items():
            held[session[r.line_id], *key].append((times[r.line_id], min(at), len(at)))
    out = []
    for key, each in held.items():
        first = min((t for t, _, _ in each if t is not None), default=None)
        out.append((*key, first, min(p for t, p, _ in each if first is None or t == first), max(n for _, _, n in each), len(each)))
    return out


def test_session_messages(spark, tables_dir):
    expected = plain_messages(read_table(spark, tables_dir, "gateway_log_lines"))
    assert_rows_equal(spark_rows(jobs.session_messages(spark, tables_dir)), expected)


def test_session_messages_odd_histories(spark):
    # Made-up chat turns, some of them malformed.
    hi, yo = {"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}
    records = [{"session_id": "s", "startTime": "2026-05-01T10:00:00Z", "proxy_server_request": {"messages": [None, hi, yo, hi]}},
               {"session_id": "s", "startTime": "2026-05-01T09:00:00Z", "proxy_server_request": {"messages": [yo, 5, {"role": 1, "content": "x"}, hi]}},
               {"session_id": "s", "startTime": "n/a", "proxy_server_request": {"messages": [hi]}},
               {"session_id": 7, "proxy_server_request": {"messages": [{"role": "user"}, {"role": "user", "content": ["hi"]}, hi]}},
               {"proxy_server_request": "text"}, {"session_id": None, "proxy_server_request": {"messages": hi}}, {"proxy_server_request": {"messages": [hi, [hi]]}}]
    lines = spark.createDataFrame([(i, "raw/2026/05/01/a.jsonl", 1, json.dumps(r)) for i, r in enumerate(records)], LINE_SCHEMA)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in session_messages(lines).collect()}
    nine = dt.datetime(2026, 5, 1, 9)
    assert {k: (v[0] and v[0].replace(tzinfo=None), *v[1:]) for k, v in found.items()} == {
        ("s", "user", "hi"): (nine, 3, 2, 3), ("s", "assistant", "yo"): (nine, 0, 1, 2), ("7", "user", "hi"): (None, 2, 1, 1), ("", "user", "hi"): (None, 0, 1, 1)}


def test_usage_summary(spark, tables_dir):
    sums = defaultdict(lambda: [0, Decimal(0), 0, 0, 0])
    for r in read_table(spark, tables_dir, "usage_requests").collect():
        of = sums[r.ingest_date, r.date, r.source, r.model, r.user, r.cache_hit]
        for i, value in enumerate((1, Decimal(repr(r.cost_usd)), r.prompt_tokens, r.completion_tokens, r.total_tokens)):
            of[i] += value
    got = us.summarize_usage(read_table(spark, tables_dir, "usage_requests"))
    assert_rows_equal(spark_rows(got), [(*k, *v) for k, v in sums.items()])


def test_reconcile_days(spark, tables_dir):
    runs, lines, clean = (read_table(spark, tables_dir, n) for n in ("extract_runs", "gateway_log_lines", "usage_requests"))
    accepted = {r.line_id for r in ar.scan_jsonl(lines).select("line_id").collect()}
    archive = [(r.line_id, dt.date(*map(int, r.file_path.split("/")[-4:-1])), r.run_id) for r in lines.collect()]
    loaded = Counter(r.ingest_date for r in clean.select("ingest_date").collect())
    log = {r.run_id: r for r in runs.collect()}.values()
    days = {r.run_day for r in log} | {d for _, d, _ in archive} | set(loaded)
    expected = []
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(n)
        run = max(((r.started_at, r.run_id) for r in log if r.run_day == day and r.status == "succeeded"), default=(None, None))[1]
        held = [(i, w) for i, d, w in archive if d == day]
        expected.append((day, run, len(held), sum(i in accepted for i, _ in held), sum(w != run for _, w in held), loaded[day]))
    assert_rows_equal(spark_rows(jobs.reconcile_days(spark, tables_dir)), expected)

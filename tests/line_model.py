"""A plain-Python model of the line checks and field rules, one line at a time.

Used only by the tests as an independent, brute-force statement of the
cleaning rules to compare the Spark expressions with.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

OPEN = object()  # a value the rules leave open; matches anything

RULES = [(1, "Claude-Code", True, "Claude-Code"), (2, "curl", True, "curl"),
         (3, "python", False, "python-script"), (4, "safemind", False, "SafeMind")]
NUMBER = re.compile(r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$")
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$")
DAY = re.compile(r"(\d{4})/(\d{2})/(\d{2})/[^/]*$")


def _no_constants(name):
    raise ValueError(name)


def parse(value: str):
    """(kind, record) for one raw line."""
    text = value.strip()
    if not text:
        return "blank", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "rejected", None
    if not isinstance(obj, dict):
        return "rejected", None
    return "accepted", obj


def folder_day(path: str):
    m = DAY.search(path)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def text_value(rec, name, missing):
    v = rec.get(name)
    if v is None or v == "":
        return missing
    return v if isinstance(v, str) else OPEN


def number_text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        m = NUMBER.match(v)
        return m.group(1) if m else None
    return None


def measure_double(rec, name):
    t = number_text(rec.get(name))
    return float(t) if t is not None else 0.0


def measure_count(rec, name):
    t = number_text(rec.get(name))
    if t is None:
        return 0
    n = int(Decimal(t))
    return n if -(2 ** 63) <= n < 2 ** 63 else 0


def truthy(rec, name):
    v = rec.get(name)
    if v is None:
        return False
    if isinstance(v, (bool, int, float)):
        return v != 0
    return len(v) > 0


def turns(rec):
    psr = rec.get("proxy_server_request")
    if not isinstance(psr, dict):
        return 0
    msgs = psr.get("messages")
    if not isinstance(msgs, list):
        return 0
    return sum(1 for m in msgs if isinstance(m, dict) and m.get("role") == "user")


def source(rec, rules=RULES):
    tags = rec.get("request_tags")
    if not isinstance(tags, list):
        return "unknown"
    for t in tags:
        if t is None:
            continue
        if isinstance(t, (list, dict)):
            return OPEN
        text = t if isinstance(t, str) else json.dumps(t)
        for _, pattern, case, label in sorted(rules):
            if (pattern in text) if case else (pattern.lower() in text.lower()):
                return label
    return "unknown"


def record_date(rec):
    st = rec.get("startTime")
    if not isinstance(st, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", st[:10]):
        return None
    try:
        return dt.date.fromisoformat(st[:10])
    except ValueError:
        return None


def timestamp(rec, name):
    v = rec.get(name)
    if not isinstance(v, str):
        return None
    m = TS.match(v)
    if not m:
        return None
    zone = m.group(3) or "Z"
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{'+00:00' if zone == 'Z' else zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def clean_row(rec, ingest_date, rules=RULES):
    full = text_value(rec, "model", "unknown")
    start, end = timestamp(rec, "startTime"), timestamp(rec, "endTime")
    duration = None
    if start is not None and end is not None:
        duration = ((end - start) // dt.timedelta(microseconds=1)) / 1e6
    return (record_date(rec), text_value(rec, "session_id", ""), text_value(rec, "request_id", ""),
            text_value(rec, "user", "unknown"), OPEN if full is OPEN else full.rsplit("/", 1)[-1],
            full, measure_double(rec, "spend"), measure_count(rec, "prompt_tokens"),
            measure_count(rec, "completion_tokens"), measure_count(rec, "total_tokens"),
            turns(rec), source(rec, rules), truthy(rec, "cache_hit"), start, end, duration, ingest_date)

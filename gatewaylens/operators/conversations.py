"""Conversations, rebuilt from the message histories that clients resend with every request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewaylens.functions import fields as fx
from gatewaylens.functions import json_lines as jl
from gatewaylens.sources.archive import with_line_kind

_HISTORY = "session_id variant, startTime variant, proxy_server_request struct<messages:array<variant>>"
_PLACES = 1_000_000_000  # more than a history has messages


def _text(message: Column, name: str) -> Column:
    """A field of a message if it is a JSON string, else null."""
    value = F.try_variant_get(message, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _distinct_messages(messages: Column) -> Column:
    """Each message of one history once, with its first place and how often it occurs.

    Sorted by role, content and place, equal messages are neighbours, so only the
    places where a new one begins are needed.
    """
    found = F.filter(F.transform(messages, lambda m, i: F.struct(_text(m, "role").alias("role"), _text(m, "content").alias("content"), i.alias("place"))),
                     lambda m: m["role"].isNotNull() & m["content"].isNotNull())

    def of_sorted(held: Column) -> Column:
        def begins(i: Column) -> Column:
            here, before = F.get(held, i), F.get(held, i - 1)
            return (i == 0) | (here["role"] != before["role"]) | (here["content"] != before["content"])

        def of_starts(starts: Column) -> Column:
            ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(held)))
            return F.zip_with(starts, ends, lambda a, b: F.struct(F.get(held, a).alias("message"), (b - a).cast("long").alias("times")))

        starts = F.when(F.size(held) > 0, F.filter(F.sequence(F.lit(0), F.size(held) - 1), begins))
        return F.when(F.size(held) > 0, _bound(starts, of_starts))

    return _bound(F.array_sort(found), of_sorted)


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def session_messages(lines: DataFrame) -> DataFrame:
    """Every message of each session once, whatever number of requests resent it.

    Columns: session_id (``""`` for requests without one), role, content,
    first_time (the earliest start of a request that holds the message),
    position (its smallest place in the histories sent at that time, or in all if
    none has a time), times (the most often one request holds it) and lines (the
    number of log lines that hold it).

    Repeats within a request are counted where the line is read.  Requests are
    added up by message with partial sums, so the many requests without a session
    are no single group.
    """
    accepted = with_line_kind(lines).where(F.col("line_kind") == jl.ACCEPTED)
    parsed = accepted.select(F.from_json(jl.stripped(F.col("value")), _HISTORY).alias("record"))
    named = F.to_variant_object(F.struct("record.session_id", "record.startTime"))
    sent = parsed.select(fx.identifier(named, "session_id").alias("session_id"), fx.iso_timestamp(fx.field(named, "startTime")).alias("time"),
                         F.explode(_distinct_messages(F.col("record.proxy_server_request.messages"))).alias("held"))
    flat = sent.select("session_id", "held.message.role", "held.message.content", "time", "held.times", F.col("held.message.place").cast("long").alias("place"))
    by_time = F.unix_micros("time").cast("decimal(20,0)") * F.lit(_PLACES) + F.col("place")
    return (flat.groupBy("session_id", "role", "content")
            .agg(F.min("time").alias("first_time"), F.min(by_time).alias("earliest"), F.min("place").alias("smallest"),
                 F.max("times").alias("times"), F.count(F.lit(1)).alias("lines"))
            .select("session_id", "role", "content", "first_time",
                    F.coalesce(F.pmod("earliest", F.lit(_PLACES)).cast("long"), F.col("smallest")).alias("position"), "times", "lines"))

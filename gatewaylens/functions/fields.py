"""Field coercions from a parsed request record (a ``VARIANT``) to clean columns.

Each function takes the record column and returns one typed column, following
the clean table's rules for missing and unreadable values.  They are plain
Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewaylens.schemas import DEFAULT_SOURCE_RULES, UNKNOWN

# A decimal number with optional sign, fraction, exponent and surrounding
# white space; group 1 is the number itself.
NUMBER_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
INTEGER_TEXT = r"^[+-]?\d+$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# ISO-8601 date, T or space, hh:mm:ss with up to six fraction digits, then an
# optional zone: Z or a signed hh:mm offset.
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def field(record: Column, name: str, as_type: str = "string") -> Column:
    """A top-level field of the record cast to ``as_type``; null if absent,
    JSON null or not castable."""
    return F.try_variant_get(record, f"$.{name}", as_type)


def text_or(record: Column, name: str, default: str) -> Column:
    """The string field, or ``default`` when absent, null or empty."""
    return F.coalesce(F.nullif(field(record, name), F.lit("")), F.lit(default))


def identifier(record: Column, name: str) -> Column:
    """Request and session ids: the value unchanged, ``""`` when missing."""
    return F.coalesce(field(record, name), F.lit(""))


def user_name(record: Column) -> Column:
    """The user unchanged; ``unknown`` when absent, null or empty."""
    return text_or(record, "user", UNKNOWN)


def model_full(record: Column) -> Column:
    """The model as logged; ``unknown`` when absent, null or empty."""
    return text_or(record, "model", UNKNOWN)


def model_short(full: Column) -> Column:
    """The text after the last slash of the full model name."""
    return F.substring_index(full, "/", -1)


def _number_text(record: Column, name: str) -> Column:
    return F.regexp_extract(F.coalesce(field(record, name), F.lit("")), NUMBER_TEXT, 1)


def measure_double(record: Column, name: str) -> Column:
    """A JSON number or decimal string as a double; 0.0 otherwise."""
    text = _number_text(record, name)
    return F.coalesce(F.when(text != "", text.try_cast("double")), F.lit(0.0))


def measure_count(record: Column, name: str) -> Column:
    """A JSON number or decimal string truncated toward zero; 0 otherwise."""
    text = _number_text(record, name)
    whole = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    truncated = F.when(text != "", text.try_cast("double").try_cast("bigint"))
    return F.coalesce(whole, truncated, F.lit(0).cast("bigint"))


def truthy(record: Column, name: str) -> Column:
    """Truthiness of a JSON value: false for absent, null, false, zero, "",
    [] and {}; true for anything else.  Text is not interpreted."""
    as_json = F.to_json(field(record, name, "variant"))
    number = F.when(as_json.rlike(r"^-?[0-9]"), as_json.try_cast("double") != F.lit(0.0))
    falsy = as_json.isin("null", "false", '""', "[]", "{}")
    return F.coalesce(number, ~falsy, F.lit(False))


def user_message_count(record: Column) -> Column:
    """Elements of ``proxy_server_request.messages`` whose role is exactly
    ``user``; 0 when the history is missing or not an array.

    The usual history (objects and nulls) is read as ``array<struct<role>>``,
    which touches only the roles; if some element is not an object that cast
    fails as a whole and each element is inspected as a variant instead.
    """
    path = "$.proxy_server_request.messages"
    roles = F.try_variant_get(record, path, "array<struct<role:string>>")
    by_role = F.array_size(F.filter(roles, lambda m: m["role"] == F.lit("user")))
    messages = F.try_variant_get(record, path, "array<variant>")
    by_element = F.array_size(F.filter(messages, lambda m: F.try_variant_get(m, "$.role", "string") == F.lit("user")))
    return F.coalesce(by_role.cast("bigint"), by_element.cast("bigint"), F.lit(0).cast("bigint"))


def request_tags(record: Column) -> Column:
    """The tags as text (numbers and booleans as JSON text); null unless the
    field is a JSON array."""
    return F.try_variant_get(record, "$.request_tags", "array<string>")


def source_label(tags: Column, rules: Sequence[tuple[int, str, bool, str]] = DEFAULT_SOURCE_RULES) -> Column:
    """The client from the tags: the first tag that any rule matches decides,
    and within it the first matching rule in ``rule_order`` gives the label.
    ``unknown`` when nothing matches or the tags are not an array."""
    ordered = sorted(rules, key=lambda r: r[0])

    def label_of(tag: Column) -> Column:
        result = None
        for _, pattern, match_case, label in ordered:
            hit = tag.contains(pattern) if match_case else F.lower(tag).contains(pattern.lower())
            result = F.when(hit, F.lit(label)) if result is None else result.when(hit, F.lit(label))
        return result if result is not None else F.lit(None).cast("string")

    labels = F.filter(F.transform(tags, label_of), lambda x: x.isNotNull())
    return F.coalesce(F.get(labels, 0), F.lit(UNKNOWN))


def record_date(start_text: Column) -> Column:
    """The first ten characters of the start time as a date, no zone change."""
    head = F.substring(start_text, 1, 10)
    return F.when(head.rlike(DATE_TEXT), head.try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 timestamp text as a UTC instant; a missing zone means UTC.
    Any other text gives null."""
    day = F.regexp_extract(text, TIMESTAMP_TEXT, 1)
    clock = F.regexp_extract(text, TIMESTAMP_TEXT, 2)
    zone = F.regexp_extract(text, TIMESTAMP_TEXT, 3)
    normalised = F.concat(day, F.lit("T"), clock, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(text.rlike(TIMESTAMP_TEXT), normalised.try_cast("timestamp"))


def duration_seconds(start: Column, end: Column) -> Column:
    """End minus start in seconds with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def rules_from_rows(rows: Iterable) -> list[tuple[int, str, bool, str]]:
    """Rule tuples from ``source_rules`` rows."""
    return [(int(r["rule_order"]), r["pattern"], bool(r["match_case"]), r["label"]) for r in rows]

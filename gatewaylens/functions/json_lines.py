"""Deciding which archive lines are single JSON objects, and parsing them.

A line is *blank* when it is empty or white space only, *accepted* when its
text, apart from surrounding white space, is exactly one JSON object under the
JSON standard, and *rejected* otherwise.

All checks are JVM expressions, evaluated on the executors:

* ``from_json`` of ``[line]`` with every lenient reader option switched off
  and an empty element schema rejects single quotes, bare ``NaN``/``Infinity``,
  leading zeros, comments, unquoted names, raw control characters and
  truncated text, and counts the array's elements while skipping their values;
  one element means nothing but separators followed the object;
* the reader stops after the first complete value, so text after the object
  that starts with ``]`` closes the wrapper early; parsing ``{"k": line}``
  catches that case, as the ``]`` cannot close an object.

Only accepted lines are then parsed once into a ``VARIANT``, which keeps the
JSON type of every field (``false`` apart from ``"false"``, numbers apart
from numeric strings) for the field coercions in :mod:`.fields`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line before it is checked: every
# character that Python's str.strip() treats as white space.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

BLANK = "blank"
REJECTED = "rejected"
ACCEPTED = "accepted"


def stripped(value: Column) -> Column:
    """The line without surrounding white space."""
    return F.trim(value, F.lit(WHITE_SPACE))


def is_blank(value: Column) -> Column:
    """True for empty and white-space-only lines (null counts as blank)."""
    return F.coalesce(stripped(value) == F.lit(""), F.lit(True))


def is_single_object(text: Column) -> Column:
    """True when ``text`` (already stripped) is exactly one strict JSON object."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<>>", _STRICT_JSON)
    one_key = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.startswith("{") & (F.size(elements) == F.lit(1)) & one_key, F.lit(False))


def line_kind(value: Column) -> Column:
    """``blank``, ``rejected`` or ``accepted`` for each raw line."""
    text = stripped(value)
    return (F.when(is_blank(value), F.lit(BLANK))
            .when(is_single_object(text), F.lit(ACCEPTED))
            .otherwise(F.lit(REJECTED)))


_NARROW_RECORD = ", ".join(f"{name} variant" for name in (
    "request_id", "session_id", "user", "model", "spend", "prompt_tokens", "completion_tokens", "total_tokens",
    "startTime", "endTime", "cache_hit", "request_tags")) + ", proxy_server_request struct<messages:array<struct<role:variant>>>"


def parse_record(value: Column) -> Column:
    """The accepted line as a ``VARIANT`` object.

    A variant holds 16 MB at most.  Of longer lines only the fields that
    cleaning reads are kept, without the messages' content.  A line that still
    gives no record raises an error rather than a row of defaults.
    """
    text = stripped(value)
    narrow = F.to_variant_object(F.from_json(text, _NARROW_RECORD))
    failed = F.raise_error(F.lit("an accepted log line could not be parsed")).cast("variant")
    return F.coalesce(F.try_parse_json(text), narrow, failed)

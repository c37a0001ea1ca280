"""Pseudonyms for people, sessions and requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(value: Column, secret: bytes) -> Column:
    """The hexadecimal HMAC-SHA-256 of a string under ``secret``, in built-in functions."""
    key = (secret if len(secret) <= BLOCK else hashlib.sha256(secret).digest()).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def anonymous_usage(clean: DataFrame, secret: bytes) -> DataFrame:
    """The clean rows with pseudonyms for ``user``, ``session_id`` and ``request_id``.

    Equal values of a column get equal pseudonyms, in every run with the same
    secret.  Empty ids and the user ``unknown`` stay.  The query plan holds keys
    made from the secret: keep plans and event logs as safe as the secret itself.
    """
    if not secret:
        raise ValueError("the secret is empty")
    kept = {"user": ["", "unknown"], "session_id": [""], "request_id": [""]}
    return clean.withColumns({c: F.when(F.col(c).isin(same), F.col(c)).otherwise(pseudonym(F.col(c), secret))
                              for c, same in kept.items()})

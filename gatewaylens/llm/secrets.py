"""Finding credentials in texts, with Spark's own expressions only.

Three patterns name the well-known shapes.  Beyond them, any long run of key
characters is a candidate: a window slides over it and its Shannon entropy is
kept up to date from the counts of the character that enters and the one that
leaves.  What reaches the limit of its character class is reported, unless the
allow-list knows it as harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "(?<![0-9a-f])[0-9a-f]{24,}",
    "entropy": "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}",
}
ASSIGNED_AT_LEAST = 6
WINDOW = 20
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
BITS, PACKED = 5, 12   # of a count in a window, and counts in one long
BLOCK = 256            # matches kept together while they are collected
# Bits per character that random text of a class reaches within one window.
LEAST_ENTROPY = {"^[0-9a-fA-F]+$": 3.0, "^[A-Za-z0-9]+$": 3.8, "": 4.0}
# Harmless runs: words and paths without digits, plain numbers, UUIDs, and marked placeholders.
ALLOWED = ["^[A-Za-z+/_=-]+$", "^[0-9+/_=-]+$",
           "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           "(?i)example|sample|placeholder|dummy|xxxx"]
REDACTED = "[redacted]"


def _collected(item: str) -> Column:
    """An empty list that :func:`_with` extends in steps that don't grow with it."""
    return F.struct(F.array().cast(f"array<array<{item}>>").alias("full"), F.array().cast(f"array<{item}>").alias("last"))


def _with(held: Column, item: Column) -> Column:
    room = F.size(held["last"]) < BLOCK
    return F.struct(F.when(room, held["full"]).otherwise(F.concat(held["full"], F.array(held["last"]))).alias("full"),
                    F.when(room, F.concat(held["last"], F.array(item))).otherwise(F.array(item)).alias("last"))


def _all(held: Column) -> Column:
    return F.concat(F.flatten(held["full"]), held["last"])


def _places(text: Column, kind: str, rank: int) -> Column:
    """Every match of a kind as (start, rank, kind, stop, found), counted in code points.

    The gaps between matches and the matches themselves alternate, so their
    running length gives each match's place.
    """
    pattern = PATTERNS[kind]
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    row = "struct<start:int,rank:int,kind:string,stop:int,found:string>"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["found"])
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                         stop.alias("stop"), pair["found"].alias("found")).cast(row)
        return F.struct(stop.alias("at"), _with(state["places"], place).alias("places"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    every = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), _collected(row).alias("places")), add, lambda s: _all(s["places"]))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(f"array<{row}>"))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(found: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window over a string of key characters.

    The state holds the window's character counts, five bits each, and the sum of
    ``n * log2(n)`` over them.  The character that enters and the one that leaves
    change one count each, so a string takes time in proportion to its length.
    """
    def count(counts: Column, char: Column) -> Column:
        word = F.get(counts, F.floor(char / PACKED).cast("int"))
        return F.call_function("shiftright", word, char % PACKED * BITS).bitwiseAND(2 ** BITS - 1)

    def one(char: Column, word: Column) -> Column:
        here = F.floor(char / PACKED) == word
        return F.when(here, F.call_function("shiftleft", F.lit(1).cast("long"), char % PACKED * BITS)).otherwise(F.lit(0).cast("long"))

    def slide(state: Column, step: Column) -> Column:
        new, old = step["new"], step["old"]
        full = old >= 0
        before = F.when(full, count(state["counts"], old)).otherwise(1)
        there = count(state["counts"], new) - F.when(new == old, 1).otherwise(0)
        total = state["sum"] + _weight(there + 1) - _weight(there) - _weight(before) + _weight(before - 1)
        seen = state["seen"] + 1
        return F.struct(
            F.transform(state["counts"], lambda n, word: n + one(new, word) - F.when(full, one(old, word)).otherwise(F.lit(0).cast("long"))).alias("counts"),
            total.alias("sum"), F.when(seen < window, state["least"]).otherwise(F.least(state["least"], total)).alias("least"), seen.alias("seen"))

    codes = F.transform(F.split(found, ""), lambda c: F.call_function("locate", c, F.lit(KEY_CHARACTERS)) - 1)
    steps = F.zip_with(codes, F.concat(F.array_repeat(F.lit(-1), window), codes), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), -(-len(KEY_CHARACTERS) // PACKED)).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"), F.lit(0).alias("seen"))
    return F.aggregate(F.filter(steps, lambda s: s["new"].isNotNull()), start, slide,
                       lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _suspicious(found: Column, allowed: list[str]) -> Column:
    limit = F.lit(None).cast("double")
    for chars, bits in reversed(LEAST_ENTROPY.items()):
        limit = F.when(found.rlike(chars), F.lit(bits)).otherwise(limit)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | found.rlike(pattern)
    return F.when(harmless, False).otherwise(highest_entropy(found) >= limit)


def secret_places(text: Column, allowed: list[str] | None = None) -> Column:
    """All secrets of a text as an array of (start, rank, kind, stop, found), in order; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    kinds = [_places(text, kind, rank) for rank, kind in enumerate(PATTERNS)]
    kinds[0] = F.filter(kinds[0], lambda p: F.length(F.regexp_extract(p["found"], ASSIGN, 2)) >= ASSIGNED_AT_LEAST)
    kinds[3] = F.filter(kinds[3], lambda p: _suspicious(p["found"], ALLOWED if allowed is None else allowed))
    return F.array_sort(F.concat(*kinds))


def find_secrets(docs: DataFrame, text: str = "text", allowed: list[str] | None = None) -> DataFrame:
    """Add the column ``secrets`` (see :func:`secret_places`) to every row; a column of that name is replaced."""
    return docs.withColumn("secrets", secret_places(F.col(text), allowed))


def _listed(places: Column) -> Column:
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["stop"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each pattern it holds and where all secrets lie.

    Null and empty texts hold none; repeated rows are reported one by one.
    """
    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda p: p["kind"] != "entropy")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"), of("entropy"))


def redact(text: Column, places: Column) -> Column:
    """The text with each stretch of secrets replaced by one mark.

    In UTF-32 every character has four bytes, so a part is cut out without
    walking to it.
    """
    def cut(whole: Column) -> Column:
        def part(first: Column, size: Column) -> Column:
            # Decoding takes away one byte order mark; this one, never a text's own.
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), F.substring(whole, first * 4 + 1, size * 4)), "UTF-32")

        def step(state: Column, p: Column) -> Column:
            between = F.concat(part(state["at"], p["start"] - state["at"]), F.lit(REDACTED))
            return F.struct(F.greatest(state["at"], p["stop"]).alias("at"),
                            F.when(p["start"] >= state["at"], _with(state["out"], between)).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), _collected("string").alias("out"))
        rest = F.octet_length(whole)
        return F.aggregate(places, start, step, lambda s: F.concat(F.array_join(_all(s["out"]), ""), part(s["at"], rest)))

    return F.when(F.size(places) > 0, F.get(F.transform(F.array(F.encode(text, "UTF-32")), cut), F.lit(0))).otherwise(text)

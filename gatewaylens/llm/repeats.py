"""Removing byte strings that occur more than once in a corpus.

A string of ``length`` bytes is filed under the least hash of the half-length
strings in it, so equal strings are always filed together.  Consecutive strings
of a text under one hash form a run.  A run whose hash occurs once repeats
nothing; a run that occurs twice as a whole repeats everything.  Only the rest,
where texts partly agree, has to be sorted: its suffixes are ordered by the
difference-cover method (sort the triples at two of three places, recurse on
their names, merge the remaining suffixes), and strings that repeat are then
neighbours with equal prefixes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged

LENGTH = 400
SORTED_TOGETHER = 1 << 20  # bytes of text whose suffixes one task sorts at a time, on average
LARGEST_GROUP = 1 << 22    # bytes under one hash; beyond, its strings are counted across tasks

_random = np.random.default_rng(20240607)
_BYTES = _random.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = [int(x) | 1 for x in _random.integers(1 << 40, 1 << 62, 2)]
_powers: list[np.ndarray] = []


def _power(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2 ** 64 - 1), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Hashes:
    """Hashes of all substrings of a text, from running sums of its bytes times powers of a base."""

    def __init__(self, text: bytes):
        data, n = np.frombuffer(text, np.uint8), len(text)
        if not _powers or len(_powers[0]) <= n:
            _powers[:] = [_power(b, max(1 << 16, 2 * n)) for base in _BASE for b in (base, pow(base, -1, 2 ** 64))]
        self.sums = []
        for i in range(2):
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTES[i][data] * _powers[2 * i][:n], out=total[1:])
            self.sums.append(total)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice, which: int) -> np.ndarray:
        back = _powers[2 * which + 1]
        total = self.sums[which][stops] - self.sums[which][starts]
        total *= back[starts] if isinstance(starts, np.ndarray) else back[starts][:len(total)]
        return (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts under one hash.

    Returns the hash, two hashes of the run's whole text, the first and last
    start, and whether the run itself may hold a string twice.
    """
    gram = length // 2
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 6
    hashes = Hashes(text)
    grams = hashes.of(slice(0, len(text) - gram + 1), slice(gram, len(text) + 1), 0)
    width = length - gram + 1
    least = sliding_minimum(grams, width)
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    first, last = np.append(0, changes), np.append(changes, len(least)) - 1
    found = least[first], hashes.of(first, last + length, 0), hashes.of(first, last + length, 1)
    # Where the least hash stands at one place only, no string of the run occurs twice in it.
    windows, value = np.lib.stride_tricks.sliding_window_view(grams, width), least[first][:, None]
    left = first + (windows[first] == value).argmax(axis=1)
    right = last + width - 1 - (windows[last] == value)[:, ::-1].argmax(axis=1)
    return (*(x.view(np.int64) for x in found), first, last, (left < right).astype(np.int64))


def _names(*keys: np.ndarray) -> np.ndarray:
    """Number rows of keys from 1 in their order; equal rows get equal numbers."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) + 1
    return names


def _packed(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Three keys as one number that sorts like them, if it fits."""
    widths = [int(k.max(initial=0)) + 1 for k in keys]
    if widths[0] * widths[1] * widths[2] >= 1 << 63:
        return keys
    return ((keys[0] * widths[1] + keys[1]) * widths[2] + keys[2],)


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The rank of every suffix of a sequence of positive numbers, from 0 (difference cover modulo 3)."""
    n = len(symbols)
    if n < 3:
        return np.argsort(np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64))
    s = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    one, two, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate([one, two])
    names = _names(*_packed(s[sampled], s[sampled + 1], s[sampled + 2]))
    if names.max() < len(names):
        names = suffix_ranks(names) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names

    # A remaining suffix is its first symbol and a ranked suffix; it is merged with either kind of sampled ones.
    wide = len(sampled) + 1
    key = s[rest] * wide + rank[rest + 1]
    order = np.argsort(key)
    below = np.searchsorted(np.sort(s[one] * wide + rank[one + 1]), key[order])
    both = np.concatenate([two, rest])
    pairs = _packed(s[both], s[both + 1], rank[both + 2])
    pairs = pairs[0] if len(pairs) == 1 else _names(*pairs)
    below += np.searchsorted(np.sort(pairs[:len(two)]), pairs[len(two):][order])
    out = np.empty(n + 1, np.int64)
    out[rest[order]] = below + np.arange(len(rest))
    out[sampled] = names - 1 + np.searchsorted(below, names - 1, side="right")
    return out[:n] - (n % 3 == 1)  # the empty suffix was sampled too, and comes first


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere in the texts."""
    joined = b"".join(texts)
    edges = np.cumsum([0, *map(len, texts)])
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(edges, edges[1:])])
    ranks = suffix_ranks(np.frombuffer(joined, np.uint8).astype(np.int64) + 1)
    order, hashes = starts[np.argsort(ranks[starts])], Hashes(joined)
    same = np.ones(max(0, len(order) - 1), bool)
    for which in (0, 1):
        prefix = hashes.of(order, order + length, which)
        same &= prefix[1:] == prefix[:-1]
    found = np.sort(order[np.append(same, False) | np.append(False, same)])
    return [found[slice(*np.searchsorted(found, (a, b)))] - a for a, b in zip(edges, edges[1:])]


def _ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive numbers as (first, last)."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return list(zip(starts[np.append(0, cuts)].tolist(), starts[np.append(cuts, len(starts)) - 1].tolist()))


_RUN = ["least", "hash_a", "hash_b"]
_FOUND = "least long, hash_a long, hash_b long, first long, last long"


def _find_runs(length: int):
    def find(batches):
        for batch in batches:
            found = [runs(text, length) for text in batch["text"]]
            out = pd.DataFrame({c: np.concatenate([f[i] for f in found]) for i, c in enumerate([*_RUN, "first", "last", "folded"])})
            of = np.repeat(np.arange(len(batch)), [len(f[0]) for f in found])
            yield out.assign(doc=batch["doc"].to_numpy()[of], mark=batch["mark"].to_numpy()[of])

    return find


def _sort_suffixes(length: int):
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(_RUN)
        found = repeated_starts(rows["text"].tolist(), length)
        out = [(*key, *part) for key, times, starts in zip(rows[_RUN].itertuples(index=False), rows["places"], found)
               if times == 1 for part in _ranges(starts)]
        return pd.DataFrame(out, columns=[*_RUN, "first", "last"])

    return sort


def _count_strings(partial: DataFrame, length: int) -> DataFrame:
    """The repeated strings of runs under very frequent hashes, by counting each string's hash."""
    def each(batches):
        for batch in batches:
            for least, a, b, text in zip(*(batch[c] for c in [*_RUN, "text"])):
                at, hashes = np.arange(len(text) - length + 1), Hashes(text)
                yield pd.DataFrame({"least": least, "hash_a": a, "hash_b": b, "first": at,
                                    "x": hashes.of(at, at + length, 0).view(np.int64), "y": hashes.of(at, at + length, 1).view(np.int64)})

    strings = partial.dropDuplicates(_RUN).mapInPandas(each, "least long, hash_a long, hash_b long, first long, x long, y long")
    again = strings.groupBy("x", "y").agg(F.count("*").alias("n")).where("n > 1")
    return strings.join(again, ["x", "y"]).select(*_RUN, "first", F.col("first").alias("last"))


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                kept, spans, end = hashlib.sha256(), 0, 0
                removed = 0
                for part in sorted((p["first"], p["last"]) for p in (starts if starts is not None else ())):
                    first, stop = part[0], part[1] + length
                    if first > end or not spans:
                        kept.update(text[end:first])
                        spans, removed, end = spans + 1, removed + stop - first, stop
                    elif stop > end:
                        removed, end = removed + stop - end, stop
                kept.update(text[end:])
                rows.append((doc_id, len(text), removed, spans, kept.hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield out.astype({"doc_id": "Int64"})

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Takes ``doc_id`` and ``text``; texts are UTF-8 and a null one is empty.
    Returns per row the number of bytes, of removed bytes and of removed
    stretches, and the SHA-256 of what is left.  Repeated rows are repeats of
    each other, so of long ones nothing is left.
    """
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select(F.col("doc_id").cast("long"), body.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                       F.xxhash64(F.col("doc_id").isNull(), "text").alias("mark"))
    every = staged(docs.where(F.octet_length("text") >= length).select("doc", "mark", "text")
                   .mapInPandas(_find_runs(length), f"{_FOUND}, folded long, doc long, mark long"), "runs")
    common = every.groupBy("least").agg(F.count("*").alias("n"), F.max("folded").alias("folded")).where("n > 1 or folded = 1").select("least")
    again = staged(every.join(common, "least", "left_semi"), "runs")
    distinct = staged(again.groupBy(*_RUN).agg(F.count("*").alias("places"), F.max("folded").alias("folded"), F.min(F.struct("doc", "mark", "first", "last")).alias("at")), "runs")

    size = F.col("at.last") - F.col("at.first") + length
    partly = (distinct.groupBy("least").agg(F.count("*").alias("n"), F.min("places").alias("fewest"), F.max("folded").alias("folded"), F.sum(size).alias("bytes"))
              .where("(n > 1 or folded = 1) and fewest = 1").select("least", "bytes"))
    partial = distinct.join(partly, "least").select(*_RUN, "places", "bytes", "at.*")
    partial = staged(partial.join(docs.select("doc", "mark", "text"), ["doc", "mark"])
                     .select(*_RUN, "places", "bytes", F.expr(f"substring(text, int(first) + 1, int(last - first) + {length})").alias("text")), "partial")
    small, large = partial.where(F.col("bytes") <= largest_group), partial.where(F.col("bytes") > largest_group)
    total = small.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("least"), F.lit(total // SORTED_TOGETHER + 1)).alias("group")
    found = small.groupBy(group).applyInPandas(_sort_suffixes(length), _FOUND).unionAll(_count_strings(large, length))

    whole = again.join(distinct.where("places > 1").select(*_RUN), _RUN).select("doc", "mark", "first", "last")
    parts = (again.select(*_RUN, "doc", "mark", F.col("first").alias("from")).join(found, _RUN)
             .select("doc", "mark", (F.col("from") + F.col("first")).alias("first"), (F.col("from") + F.col("last")).alias("last")))
    starts = whole.unionAll(parts).groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    return (docs.join(starts, ["doc", "mark"], "left").select("doc_id", "text", "starts")
            .mapInPandas(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))

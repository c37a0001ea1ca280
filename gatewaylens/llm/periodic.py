"""Finding and collapsing periodic runs of words, as left by broken generators and scrapers.

A run is a stretch in which each word equals the one ``period`` words before it,
at least twice the period and twelve words long, and as long as it can be.  Every
word of a run occurs in it twice or more.  So a word that is alone in its segment
cannot be in a run and splits the segment; the parts are split again until
nothing changes.  Most texts fall apart entirely.  What survives is scanned at
all lags, each at so few places that the whole scan takes n log n steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
BYTES_TOGETHER = 4_000_000   # texts handled at a time, unless one alone is larger
PLACES_TOGETHER = 1_000_000

_PRIMES = np.array([2147483647, 2147483629], np.uint64)  # the two largest below 2 ** 31
_BASES = np.random.default_rng(20240901).integers(1 << 20, 1 << 30, 2).astype(np.uint64)


def _neighbors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the places before and after it where it occurs next (-1 and the end if nowhere)."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def _split(first: int, stop: int, before: list[int], after: list[int]) -> list[tuple[int, int]]:
    """Split a segment at words that are alone in it, and its parts likewise, to stability.

    ``before`` and ``after`` start at ``first``.  Looking for such a word from both
    ends costs no more than the smaller part, so n log n steps are enough.
    """
    stable, work = [], [(first, stop)]
    while work:
        a, b = work.pop()
        if b - a < LEAST_WORDS:
            continue
        for i, j in zip(range(a - first, b - first), range(b - first - 1, a - first - 1, -1)):
            if i > j:
                stable.append((a, b))
                break
            if before[i] < a and after[i] >= b:
                work += [(a, first + i), (first + i + 1, b)]
                break
            if before[j] < a and after[j] >= b:
                work += [(a, first + j), (first + j + 1, b)]
                break
    return stable


def surviving_segments(words: np.ndarray) -> np.ndarray:
    """The segments (first, stop) in which every word occurs at least twice, in no order."""
    before, after = _neighbors(words)
    cuts = np.flatnonzero((before < 0) & (after >= len(words)))
    firsts, stops = np.append(0, cuts + 1), np.append(cuts, len(words))
    long = stops - firsts >= LEAST_WORDS
    found = [s for a, b in zip(firsts[long].tolist(), stops[long].tolist())
             for s in _split(a, b, before[a:b].tolist(), after[a:b].tolist())]
    return np.array(found, np.int64).reshape(-1, 2)


class _Stretches:
    """Tells how far two places of a sequence agree, by hashes of all its stretches."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, _BASES):
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * (power[-1] * base % prime) % prime])
            total = np.cumsum((words.astype(np.uint64) + np.uint64(1)) % prime * power[:len(words)] % prime, dtype=np.uint64)
            self.sums.append(np.append(np.uint64(0), total) % prime)
            self.powers.append(power)

    def equal(self, at: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        out = np.ones(len(at), bool)
        for prime, sums, power in zip(_PRIMES, self.sums, self.powers):
            here = (sums[at + length] + prime - sums[at]) % prime
            out &= here * power[lag] % prime == (sums[at + lag + length] + prime - sums[at + lag]) % prime
        return out

    def extent(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or back from it) equal those ``lag`` further, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (open_ := low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(at - half if back else at, lag, half)
            low, high = np.where(open_ & same, half, low), np.where(open_ & ~same, half - 1, high)
        return low


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers as rows (start, length, period), in order."""
    found, segments = [np.zeros((0, 3), np.int64)], surviving_segments(words)
    hashes = _Stretches(words) if len(segments) else None
    first, stop = segments.T
    lags = (stop - first) // 2
    segment, lag = np.repeat(np.arange(len(first)), lags), _ranges(lags) + 1
    # At its lag a run agrees over this many words at least, so one of them lies at a multiple of it.
    step = np.maximum(lag, LEAST_WORDS - lag)
    places = -(-(stop[segment] - first[segment] - lag) // step)
    block = np.cumsum(places) // PLACES_TOGETHER
    for part in np.split(np.arange(len(lag)), np.flatnonzero(np.diff(block)) + 1):
        row = np.repeat(part, places[part])
        at = first[segment[row]] + _ranges(places[part]) * step[row]
        same = words[at] == words[at + lag[row]]
        row, at = row[same], at[same]
        if not len(at):
            continue
        ahead = hashes.extent(at, lag[row], stop[segment[row]] - lag[row] - at)
        behind = hashes.extent(at, lag[row], at - first[segment[row]], back=True)
        long = ahead + behind >= step[row]
        found.append(np.stack([at - behind, ahead + behind + lag[row], lag[row]], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period give the same stretch again; the smallest comes first.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]


def _collapse(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repetitions."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    # One number of its own after each text keeps runs from crossing.
    numbers = pd.factorize(np.array([w for i, words in enumerate(split) for w in (*words, i)], object))[0]
    starts = np.cumsum(sizes + 1) - sizes - 1
    runs = periodic_runs(numbers)
    edge = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(edge) > 0
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found: list[list[dict]] = [[] for _ in texts]
    for i, (start, length, period) in zip(owner.tolist(), (runs - np.stack([starts[owner], 0 * owner, 0 * owner], axis=1)).tolist()):
        found[i].append({"start": start, "length": length, "period": period})
    rest = [b" ".join([w for w, gone in zip(words, dropped[a:a + len(words)].tolist()) if not gone] if runs else words)
            for words, a, runs in zip(split, starts.tolist(), found)]
    return found, rest


def _collapse_batches(batches):
    for batch in batches:
        texts = [text or b"" for text in batch["text"]]
        group = np.cumsum([len(text) for text in texts]) // BYTES_TOGETHER
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            runs, rest = _collapse([texts[i] for i in part])
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64"), "runs": runs, "text": rest})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, and its text with every run cut to one period.

    Takes ``doc_id`` and ``text``.  Returns per row ``doc_id``, ``runs`` (start,
    length and period in words, by start and period) and ``text``: the remaining
    words, joined by one space.  Null and empty texts have no words; repeated rows
    are handled one by one.  Long texts take time n log n.
    """
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(_collapse_batches, schema).withColumn("text", F.col("text").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length = -F.col("best.less")
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
                    F.col("best.period").alias("period"), F.floor(length * 1000 / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))

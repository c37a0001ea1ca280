"""Packing documents into training sequences of a fixed number of tokens.

Which lengths share a sequence is decided on the histogram of lengths alone:
patterns of up to three documents that fill a sequence are enumerated, a
non-negative least-squares fit says how often to use each, the counts are
rounded down, and what is left goes where it fits best.  The histogram has at
most ``capacity`` entries, so this step costs the same for any number of
documents.  The documents are then dealt to the planned places by their rank
among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged
from gatewaylens.llm.tokens import word_encoder
from gatewaylens.llm.workers import lean

END_ID = 1
STEPS = 64           # a sequence is this many steps long when patterns are fitted
SHORTEST = 4         # shorter documents (in steps) only fill gaps
RANKED_TOGETHER = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "length long, first_rank long, last_rank long, sequence_id long, in_each long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: its place in the document and a checksum of its ids.

    A document is its token ids followed by the end id; a null or empty text is
    the end id alone.  Only documents longer than ``capacity`` are cut.
    """
    def cut(batches):
        encode, end = word_encoder(tokenizer), np.asarray([END_ID], "<u4").tobytes()
        width = 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                for n, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(lean(cut, "packing"), PIECES)


def fit_patterns(wanted: np.ndarray, patterns: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative ``x`` that brings ``patterns.T @ x`` close to ``wanted`` (accelerated projected gradient)."""
    x = previous = np.zeros(len(patterns))
    gram, goal = patterns @ patterns.T, patterns @ wanted
    step = 1.0 / max(np.linalg.norm(gram, 2), 1e-9)
    for k in range(rounds):
        ahead = x + (k / (k + 3.0)) * (x - previous)
        previous, x = x, np.maximum(0.0, ahead - step * (gram @ ahead - goal))
    return x


def _patterns() -> list[tuple[int, ...]]:
    """Every set of one to three sizes, in steps, that adds up to a whole sequence."""
    out = [(STEPS,)]
    for a in range(SHORTEST, STEPS):
        if a <= STEPS - a:
            out.append((a, STEPS - a))
        out += [(a, b, STEPS - a - b) for b in range(a, STEPS) if STEPS - a - b >= b]
    return out


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences as ``([(length, how many), ...], repeats)`` that hold every document of the histogram."""
    left = dict(histogram)
    by_size: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        by_size[-(-length * STEPS // capacity)].append(length)
    patterns = _patterns()
    matrix = np.zeros((len(patterns), STEPS + 1))
    for i, sizes in enumerate(patterns):
        np.add.at(matrix[i], list(sizes), 1)
    wanted = np.zeros(STEPS + 1)
    for size, lengths in by_size.items():
        wanted[size] = sum(left[x] for x in lengths) if size >= SHORTEST else 0

    made: list[tuple[list[tuple[int, int]], int]] = []
    for sizes, repeats in zip(patterns, np.floor(fit_patterns(wanted, matrix) + 1e-6).astype(int)):
        while repeats > 0:
            taken: dict[int, int] = defaultdict(int)
            room = capacity
            for size in sizes[:-1]:
                while by_size[size] and not left[by_size[size][-1]]:
                    by_size[size].pop()
                length = next((x for x in reversed(by_size[size]) if left[x] > taken.get(x, 0)), None)
                if length is None:
                    break
                taken[length] += 1
                room -= length
            else:  # the last one fills the sequence exactly
                length = room if left.get(room, 0) > taken.get(room, 0) else None
                if length is not None:
                    taken[length] += 1
            if length is None:
                break
            times = min(int(repeats), *(left[x] // n for x, n in taken.items()))
            for x, n in taken.items():
                left[x] -= n * times
            made.append((list(taken.items()), times))
            repeats -= times
    return _fill_gaps(made, {x: n for x, n in left.items() if n}, capacity)


def _fill_gaps(made, left: dict[int, int], capacity: int):
    """Put the remaining documents, longest first, where they leave the least room."""
    open_: dict[int, list] = defaultdict(list)
    for parts, times in made:
        open_[capacity - sum(x * n for x, n in parts)].append((parts, times))
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r, groups in open_.items() if r >= length and groups), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(count, each)
                if full:
                    open_[capacity - each * length].append(([(length, each)], full))
                if rest:
                    open_[capacity - rest * length].append(([(length, rest)], 1))
                break
            parts, times = open_[room].pop()
            each = min(room // length, count)
            used = min(times, count // each)
            if used < times:
                open_[room].append((parts, times - used))
            open_[room - each * length].append((parts + [(length, each)], used))
            count -= each * used
    return [group for groups in open_.values() for group in groups]


def planned_places(sequences) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLACES``: which ranks of a length go to which sequences, at which offset."""
    next_rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for parts, times in sequences:
        offset = 0
        for length, each in parts:
            first = next_rank[length]
            next_rank[length] += each * times
            rows.append((length, first, first + each * times - 1, sequence, each, offset))
            offset += each * length
        sequence += times
    return rows


def _rank_in_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered in many parts."""
    order: list[str | Column] = ["doc_id", "piece", "start", "ids_crc32"]
    parts = F.ceil(F.col("pieces") / RANKED_TOGETHER)
    dealt = (pieces.join(F.broadcast(counts), "length")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), parts))
             .drop("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
    starts = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    return (dealt.withColumn("within", within).join(starts, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("within")).drop("part", "first", "within"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per piece with its ``sequence_id`` and gapless ``offset``.  Null and empty
    texts are one token long, repeated rows are packed each on their own, rows
    without an id keep a null id, and an empty table gives an empty result.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = pieces.groupBy("length").agg(F.count("*").alias("pieces"))
    histogram = {r.length: r.pieces for r in counts.collect()}  # at most ``capacity`` rows
    spark = docs.sparkSession
    counts = spark.createDataFrame(list(histogram.items()), "length long, pieces long")
    places = spark.createDataFrame(planned_places(plan_sequences(histogram, capacity)), PLACES)
    ranked = _rank_in_length(pieces, counts).alias("r")
    spot = F.broadcast(places).alias("p")
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(spot, (F.col("r.length") == F.col("p.length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "r.length", "ids_crc32",
                    (F.col("sequence_id") + F.floor(nth / F.col("in_each"))).cast("long").alias("sequence_id"),
                    (F.col("offset") + nth % F.col("in_each") * F.col("r.length")).cast("long").alias("offset")))

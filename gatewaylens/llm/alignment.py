"""Aligning the tokens that two tokenizers give the same text.

Each tokenizer's tokens and the bytes they cover form a sparse incidence matrix.
The product of one with the transpose of the other links tokens that overlap.
Where no link crosses, both tokenizers end a token: these places cut the text into
groups.  The product of the group incidences then links all tokens that share a
group.  All matrices are compressed rows in numpy arrays, multiplied row by row.

Neither tokenizer joins a word with the space after it, so texts are cut at single
spaces, a worker tokenizes and aligns each distinct piece once, and a last product
adds the pieces up to documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged

TEXT_TOGETHER = 3_000_000   # characters aligned at a time, unless one text alone is longer
LEARNED_TOGETHER = 20_000   # new pieces tokenized at a time
JOINED = 500                # of them in one string
KNOWN_PIECES = 500_000      # remembered by a worker before it starts afresh
FREQUENT_PAIRS = 500_000    # at most so many of the most frequent pairs are broadcast with their counts

_FACTS = ["n_a", "n_b", "n_groups", "n_overlaps", "inexact"]  # kept of each piece
_ODD_SPACE = re.compile(r" (?=\s|$)|\s(?= )")
_CUT = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Rows:
    """A sparse matrix in compressed rows; within a row the columns ascend."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, height: int, width: int, value: np.ndarray | None = None) -> Rows:
        """Entries in any order; those at the same place are added."""
        place = row * width + column
        order = np.argsort(place, kind="stable")
        place, value = place[order], (np.ones(len(row), np.int64) if value is None else value)[order]
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        value = np.add.reduceat(value, first) if len(first) else value
        place = place[first]
        return cls(np.searchsorted(place, np.arange(height + 1) * width), place % width, value, width)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row, self.width, len(self.starts) - 1, self.values)

    def above(self, other: Rows) -> Rows:
        """The rows of this matrix and below them those of the other."""
        return Rows(np.append(self.starts, other.starts[1:] + self.starts[-1]), np.append(self.columns, other.columns),
                    np.append(self.values, other.values), self.width)

    def times(self, other: Rows) -> Rows:
        """The product: each entry of a row adds that many times the other's row of its column."""
        sizes = np.diff(other.starts)[self.columns]
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes)
        return Rows.of(np.repeat(self.row, sizes), other.columns[at], len(self.starts) - 1, other.width,
                       np.repeat(self.values, sizes) * other.values[at])


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, which writes bytes as printable characters."""
    import json

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    tokens = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    out = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        out[i] = bytes(letters[c] for c in token)
    return out


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each piece; the sign U+2581 stands for a space and <0xHH> for one byte."""
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]


def pieces(text: str) -> list[str]:
    """A text cut at the single spaces between other characters, which go with what follows."""
    return _CUT.split(text) if _ODD_SPACE.search(text) or text[:1].isspace() else text.split(" ")


class Aligner:
    """Aligns texts under a byte-level vocabulary (a) and a sentence-piece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a, self.bytes_b = byte_tokens(path_a), piece_tokens(self.b)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in each]) for each in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[str] = []
        self.facts = np.zeros((0, len(_FACTS)), np.int64)
        self.links = Rows(np.zeros(1, np.int64), *np.zeros((2, 0), np.int64), len(self.bytes_a) * len(self.bytes_b))

    def _encode_joined(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (a) of all pieces, one after the other, and where the ids of each piece end.

        Pieces are joined again by single spaces wherever that keeps them apart.
        """
        odd = [p[0].isspace() or p[-1].isspace() for p in distinct]
        cuts = [i for i in range(len(distinct)) if i % JOINED == 0 or odd[i] or odd[i - 1]]
        joined = [" " + " ".join(distinct[i:j]) for i, j in zip(cuts, [*cuts[1:], len(distinct)])]
        ids = np.concatenate([np.array(e.ids, np.int64) for e in self.a.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.cumsum([len(p.encode()) + 1 for p in distinct])
        return ids, np.searchsorted(np.cumsum(self.sizes_a[ids]), ends) + 1

    def _encode(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their number per piece, for both tokenizers, and which pieces both give back exactly.

        The others have no tokens.
        """
        text = b"".join([b" " + p.encode() for p in distinct])
        a, ends_a = self._encode_joined(distinct)
        encoded = self.b.encode(distinct, num_threads=1)
        n_a, n_b = np.diff(ends_a, prepend=0), np.fromiter(map(len, encoded), np.int64, len(distinct))
        b = np.fromiter(chain.from_iterable(encoded), np.int64, n_b.sum())
        exact = np.ones(len(distinct), bool)
        for known, ids, n in ((self.bytes_a, a.tolist(), n_a), (self.bytes_b, b.tolist(), n_b)):
            if b"".join([known[i] for i in ids]) != text:
                ends = np.cumsum(n).tolist()
                exact &= [b"".join([known[i] for i in ids[x:y]]) == b" " + p.encode() for p, x, y in zip(distinct, [0, *ends], ends)]
        return a[np.repeat(exact, n_a)], n_a * exact, b[np.repeat(exact, n_b)], n_b * exact, exact

    def _learn(self, distinct: list[str]) -> None:
        """Align new pieces and remember what came out."""
        a, n_a, b, n_b, exact = self._encode(distinct)
        overlaps = _covered(np.cumsum(self.sizes_a[a])).times(_covered(np.cumsum(self.sizes_b[b])).transposed())
        group_a, group_b = _groups(overlaps)
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0

        # The a ids of each piece by group, times the b ids of each group, links all tokens that share one.
        piece_a = np.repeat(np.arange(len(distinct)), n_a)
        key, held = np.unique(piece_a * len(self.bytes_a) + a, return_inverse=True)
        width = len(self.bytes_b)
        shared = (Rows.of(held, group_a, len(key), n_groups)
                  .times(Rows.of(group_b, b, n_groups, width)))
        pair = key[shared.row] % len(self.bytes_a) * width + shared.columns
        links = Rows.of(key[shared.row] // len(self.bytes_a), pair, len(distinct), self.links.width, shared.values)

        first = np.flatnonzero(np.append(True, np.diff(group_a) > 0)[:len(a)])
        groups = np.bincount(piece_a[first], minlength=len(distinct))
        crossing = np.bincount(piece_a[overlaps.row], minlength=len(distinct))
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, groups, crossing, ~exact], axis=1)])
        self.links = self.links.above(links)
        self.shown += _shown(a, b, group_a, group_b, first, groups)

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Counts, a digest of the groups and the linked id pairs of each text."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        known, split = self.known, [pieces(t) if t else [] for t in texts]
        before = len(known)
        code = np.array([known.setdefault(p, len(known)) for s in split for p in s], np.int64)
        for new in batched(islice(known, before, None), LEARNED_TOGETHER):
            self._learn(list(new))
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        lost = np.zeros(len(texts), bool)
        lost[owner[self.facts[code, -1] > 0]] = True
        code, owner = code[~lost[owner]], owner[~lost[owner]]

        found = Rows.of(owner, code, len(texts), len(known)).times(self.links)
        total = np.append(0, np.cumsum(found.values))
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        digests = [hashlib.sha256(";".join([self.shown[c] for c in code[x:y].tolist()]).encode()).hexdigest() if y > x else ""
                   for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())]
        pairs = pa.StructArray.from_arrays([pa.array(found.columns, pa.int32()), pa.array(found.values, pa.int64())], ["pair", "links"])
        return pa.RecordBatch.from_pydict({
            **{name: np.bincount(owner, self.facts[code, i], len(texts)).astype(np.int64) for i, name in enumerate(_FACTS[:-1])},
            "n_links": total[found.starts[1:]] - total[found.starts[:-1]], "groups_sha256": digests,
            "pairs": pa.ListArray.from_arrays(pa.array(found.starts, pa.int32()), pairs)})


def _covered(ends: np.ndarray) -> Rows:
    """Which bytes each token covers, for tokens that end at ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.append(0, ends), np.arange(size), np.ones(size, np.int64), size)


def _groups(overlaps: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token on both sides: one ends where no token crosses to the next."""
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    group_a = np.cumsum(np.append(False, first[1:] != last[:-1])[:len(first)])
    group_b = np.zeros(overlaps.width, np.int64)
    group_b[overlaps.columns] = group_a[overlaps.row]
    return group_a, group_b


def _shown(a, b, group_a, group_b, first, groups_of: np.ndarray) -> list[str]:
    """Each piece's groups as text: ids of a, a bar, ids of b; semicolons between groups."""
    shown_a, shown_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    cut_a = np.append(first, len(a)).tolist()
    cut_b = np.searchsorted(group_b, np.arange(len(first) + 1)).tolist()
    groups = [f"{','.join(shown_a[i:j])}|{','.join(shown_b[k:m])}" for i, j, k, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])]
    ends = np.cumsum(groups_of).tolist()
    return [";".join(groups[x:y]) for x, y in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of each document under two tokenizers.

    Takes ``doc_id`` and ``text``, a byte-level vocabulary (``path_a``) and a
    sentence-piece model (``path_b``).  Returns per row its numbers of tokens,
    groups, overlapping tokens and links, a digest of its groups, and ``pairs``:
    which ids are linked (``a * pieces + b``) and how often.  Null and empty texts,
    and those that a tokenizer does not give back exactly, have no tokens.
    """
    def align(batches):
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            group = np.cumsum([len(t or "") for t in texts]) // TEXT_TOGETHER
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                if len(part):
                    found = aligner.align(texts[part[0]:part[-1] + 1])
                    yield found.add_column(0, "doc_id", batch.column("doc_id").slice(part[0], len(part)))

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, "
              "pairs array<struct<pair:int,links:long>>")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def alignment_report(docs: DataFrame, path_a: str, path_b: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """:func:`align_tokens`, with how common each document's links are in the corpus.

    A pair's count is the number of rows that hold it linked.  ``count_sum`` adds
    the counts of all links of a document, and ``n_best`` counts the links to the
    partner, or one of those, with which their first id is linked most often.

    The counts of pairs that fill a large share of all rows are broadcast, at most
    ``frequent`` of them; only rows of rarer pairs are shuffled.
    """
    from sentencepiece import SentencePieceProcessor

    width = SentencePieceProcessor(model_file=path_b).get_piece_size()
    aligned = staged(align_tokens(docs, path_a, path_b).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("pairs"))
    counts = staged(links.groupBy("pair").agg(F.count("*").alias("count")), "pairs")
    first = F.floor(F.col("pair") / width).cast("int").alias("a")
    most = counts.groupBy(first).agg(F.max("count").alias("most"))  # one row per id of the vocabulary at most
    counts = staged(counts.withColumn("a", first).join(F.broadcast(most), "a")
                    .select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("count") * frequent > total))
    rare = counts.where(F.col("count") * frequent <= total)
    known = links.join(common, "pair").unionByName(links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
                                    F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    return (aligned.drop("pairs").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256", "n_overlaps"))

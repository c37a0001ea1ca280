"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Texts with the same set of word shingles are one node.  Nodes that agree on a
band of their signatures share a bucket.  In each bucket every node is first
compared with two of them, the same two in most buckets of a group.  What is then
still in different components is compared across them, block by block: a node is
sent once to each block of its bucket, not once per partner.  Two nodes that share
several buckets are compared in that of their first common band, and only links
leave a block as pairs.  No link between components is lost.

A comparison reads two signatures in batches and stops as soon as the posterior
probability of the wanted similarity falls below ``MISSED``.  The survivors are
confirmed on the full shingle sets of their texts.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewaylens.llm.components import connected_components
from gatewaylens.llm.staging import staged
from gatewaylens.llm.workers import lean

WORDS = 5
PERCENT = 75            # least similarity: 100 * intersection >= PERCENT * union
BANDS, ROWS = 32, 4     # a pair at 75 % shares no band with a chance of 5 in a million
BATCH = 16              # signature values compared at a time
MISSED = 1e-4           # chance of pruning a pair that is similar enough
HASHED_TOGETHER = 2048
BLOCK_NODES = 1024      # expected size of a block, and of its texts in shingles
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles; A-Z count as lower case.

    A text of fewer than five words is one shingle, and one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * _MIX + hashed[i:i + len(total)]
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash signature of a shingle set: 16-bit minima under fixed random functions."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(found), HASHED_TOGETHER):
        part = found[at:at + HASHED_TOGETHER]
        least = np.minimum(least, (part[:, None] * _FACTORS + _OFFSETS).min(axis=0))
    return least >> np.uint64(48)


def _bands(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(31))) * _MIX + row
    return ((keys ^ (keys >> np.uint64(32))) * _MIX).astype(np.int64)


@lean
def _fingerprints(batches):
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingles(text)
            values = signature(found)
            rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         values.astype("<u2").tobytes(), _bands(values) if len(found) else []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature", "bands"])


@cache
def least_matches(percent: int = PERCENT, missed: float = MISSED) -> list[int]:
    """After each batch of signature values, the fewest matches with which a pair may still be similar enough."""
    share = (np.arange(20_000) + 0.5) / 20_000
    wanted, out = share >= percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(n + 1):
            weight = matches * np.log(share) + (n - matches) * np.log1p(-share)
            weight = np.exp(weight - weight.max())
            if weight[wanted].sum() >= missed * weight.sum():
                break
        out.append(matches)
    return out


@lean
def _prune(batches):
    least = least_matches()
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(len(batch), -1) for c in ("signature_a", "signature_b"))
        left, matches = np.arange(len(batch)), np.zeros(len(batch), int)
        for i, needed in enumerate(least):
            part = slice(i * BATCH, (i + 1) * BATCH)
            matches = matches + (a[left, part] == b[left, part]).sum(axis=1)
            left, matches = left[matches >= needed], matches[matches >= needed]
        yield batch.iloc[left][["a", "b"]]


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[at] == a).sum())
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


@lean
def _confirm(batches):
    for batch in batches:
        alike = [_alike(shingles(a), shingles(b)) for a, b in zip(batch["text_a"], batch["text_b"])]
        yield batch.loc[np.array(alike, bool), ["a", "b"]]


def _compare_block(members: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block that may have links to other components, each with its possible partners.

    A pair is listed at one of its two nodes, in the block of its first common band.
    """
    node, component, part = (members[c].to_numpy() for c in ("node", "component", "part"))
    values = np.frombuffer(b"".join(members["signature"]), "<u2").reshape(len(members), -1)
    bands, band = values.reshape(len(members), BANDS, ROWS), members["band"].iat[0]
    one_part = members["low"].iat[0] == members["high"].iat[0]
    least, partners = least_matches(), [node[:0]] * len(members)
    involved = np.zeros(len(members), bool)
    for i in range(1, len(members)):
        wanted = component[:i] != component[i]
        left = np.flatnonzero(wanted if one_part else wanted & (part[:i] != part[i]))
        matches = np.zeros(len(left), int)
        for at, needed in enumerate(least):
            if not len(left):
                break
            batch = slice(at * BATCH, (at + 1) * BATCH)
            matches = matches + (values[left, batch] == values[i, batch]).sum(axis=1)
            left, matches = left[matches >= needed], matches[matches >= needed]
        if len(left):
            left = left[(bands[left] == bands[i]).all(axis=2).argmax(axis=1) == band]
            partners[i] = node[left]
            involved[left] = True
            involved[i] |= len(left) > 0
    return members[["bucket", "low", "high", "node"]].assign(partners=partners)[involved]


def _confirm_block(members: pd.DataFrame) -> pd.DataFrame:
    sets = {node: shingles(text) for node, text in zip(members["node"], members["text"])}
    found = [(a, b) for a, partners in zip(members["node"], members["partners"]) for b in partners if _alike(sets[a], sets[b])]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _both_ends(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a similarity of 75 % or more on word shingles.

    Takes ``doc_id`` and ``text``.  Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (true for that one).  Texts without words are linked with
    nothing.  Rows that repeat an id count as one document, and rows without an
    id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    prints = staged(docs.mapInPandas(_fingerprints, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"), "prints")
    same = prints.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = staged(prints.join(same.withColumnRenamed("set_id", "same_id"), (F.col("doc_id") == F.col("node")) & (F.col("set_id") == F.col("same_id")))
                   .select("node", "n_shingles", "signature", "bands").dropDuplicates(["node"]), "nodes")
    banded = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    drawn = F.struct(F.xxhash64("node"), "node")
    centers = banded.groupBy("bucket").agg(
        F.min(drawn)["node"].alias("center"), F.max(drawn)["node"].alias("second"),
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"),
    ).where("center != second")
    shared = staged(banded.drop("n_shingles").join(centers, "bucket"), "buckets")

    stars = shared.select("node", F.explode(F.array("center", "second")).alias("other")).where("node != other")
    stars = stars.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()
    close = staged(_both_ends(stars, nodes, "signature").mapInPandas(_prune, "a long, b long"), "pairs")
    # One confirmed partner is enough to place most nodes; only pairs that this leaves apart are confirmed too.
    links = _confirmed(close.groupBy("a").agg(F.min(F.struct(F.xxhash64("b"), "b"))["b"].alias("b")), docs)
    links = links.unionAll(_confirmed(_apart(close, connected_components(links)), docs))
    across = _links_across(shared, connected_components(links), nodes, docs)
    groups = connected_components(links.unionAll(across))

    own = same.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    found = prints.select("doc_id", "n_shingles", "set_id").join(own, "set_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are links on the full shingle sets of their texts."""
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    return staged(_both_ends(pairs, texts, "text").mapInPandas(_confirm, "a long, b long"), "links")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    for end in "ab":
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
        pairs = pairs.join(own, end, "left").withColumn(f"component_{end}", F.coalesce(f"component_{end}", end))
    return staged(pairs.where("component_a != component_b").select("a", "b"), "apart")


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of each of some nodes.

    The nodes are stored first: then their size is known, and where they are few
    they go to the texts, so that no other text leaves its place.
    """
    wanted = staged(nodes.distinct(), "compared")
    return docs.withColumnRenamed("doc_id", "node").join(wanted, "node", "left_semi").dropDuplicates(["node"])


def _links_across(shared: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between nodes that share a bucket but are in different components.

    A bucket's nodes are dealt over its parts by a hash, and each two parts make
    one block.  The two nodes that all others were compared with stay out.
    """
    placed = (shared.where("node not in (center, second)").join(groups, "node", "left")
              .select("bucket", "band", "node", "parts", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    dealt = (placed.join(mixed, "bucket", "left_semi").join(nodes.select("node", "signature"), "node")
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "band", "part", "node", "component", "signature"))
    block = ["bucket", "low", "high"]
    close = staged(dealt.groupBy(*block).applyInPandas(_compare_block, "bucket long, low long, high long, node long, partners array<long>"), "close")
    return staged(close.join(_texts_of(docs, close.select("node")), "node").groupBy(*block).applyInPandas(_confirm_block, "a long, b long"), "links")

"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids are fitted on a bounded sample; each vector is put in the list of its
closest centroid and, near a boundary, in those of the next ones too.  A query
finds close centroids by walking a neighbour graph in memory.  It reads the lists
that surely hold enough candidates, closest first, and those whose distance is
within a ratio of the last of these.  Lists are dealt in blocks of bounded size,
so one that many vectors share is searched by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged

MOST_SAMPLED = 50_000   # vectors the centroids are fitted on at most
LIST_SIZE = 200         # wanted vectors per list
MOST_LISTS = 4_096
COPIES = 4              # lists a vector may be in
COPIED_WITHIN = 1.10    # distance to a further centroid, relative to the closest
READ_LISTS = 24         # lists a query reads at most, unless they hold too few candidates
READ_WITHIN = 1.35
GRAPH_LINKS = 24
BLOCK = 2_000           # vectors of one list that are searched by one task


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Stored vectors with one more component that makes all equally long."""
    rest = np.sqrt(np.maximum(0.0, longest ** 2 - (vectors ** 2).sum(axis=1)))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def _sought(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries as long as the stored vectors, with 0 in the added component: closest then means largest inner product."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1, keepdims=True))
    return np.hstack([vectors * (longest / length), np.zeros((len(vectors), 1))]).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means that moves the centroids of small lists next to large ones, to keep lists balanced."""
    random = np.random.default_rng(7)
    centers = sample[random.choice(len(sample), lists, replace=False)].copy()
    for step in range(rounds):
        nearest = np.concatenate([_distances(part, centers).argmin(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(nearest, minlength=lists)
        total = np.zeros_like(centers)
        np.add.at(total, nearest, sample)
        centers = np.where(sizes[:, None] > 0, total / np.maximum(1, sizes)[:, None], centers).astype(np.float32)
        if step < rounds - 2:
            mean = len(sample) / lists
            small, large = np.flatnonzero(sizes < mean / 4), np.argsort(-sizes)
            for a, b in zip(small, large[sizes[large] > 2 * mean]):
                centers[a] = sample[random.choice(np.flatnonzero(nearest == b))]
    return centers


class CentroidGraph:
    """Centroids linked to their neighbours, searched best first for many vectors at once."""

    def __init__(self, centers: np.ndarray, longest: float):
        self.centers, self.longest = centers, longest
        links = min(GRAPH_LINKS, len(centers) - 1)
        near = np.argsort(_distances(centers, centers), axis=1)[:, 1:links + 1]
        far = np.random.default_rng(3).integers(0, len(centers), (len(centers), 4))  # long links keep the graph connected
        self.links = np.hstack([near, far])
        self.entries = np.arange(0, len(centers), max(1, len(centers) // 32))

    def search(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` closest centroids found for each vector, and their distances."""
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(self.centers)), bool)
        beam = np.tile(self.entries, (len(vectors), 1))
        seen[rows, beam] = True
        dist = _distances(vectors, self.centers[self.entries])
        done = np.zeros(beam.shape, bool)
        width = max(most, 32)
        while not done.all():
            best = np.where(done, np.inf, dist).argmin(axis=1)[:, None]
            fresh = ~done[rows, best]
            done[rows, best] = True
            step = np.sort(self.links[beam[rows, best][:, 0]], axis=1)
            new = ~seen[rows, step] & fresh
            new[:, 1:] &= step[:, 1:] != step[:, :-1]
            seen[rows, step] |= new
            gap = ((vectors[:, None, :] - self.centers[step]) ** 2).sum(axis=2)
            beam, dist = np.hstack([beam, step]), np.hstack([dist, np.where(new, gap, np.inf)])
            done = np.hstack([done, ~new])
            order = np.argsort(dist, axis=1, kind="stable")[:, :width]
            beam, dist, done = beam[rows, order], dist[rows, order], done[rows, order]
        return beam[:, :most], np.sqrt(dist[:, :most])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float32) for v in vectors])


def _posted(graph):
    """Place vectors in the closest list, their own, and in those whose centroid is hardly further."""
    def place(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                lists, dist = graph.value.search(_lifted(_matrix(part["vector"]), graph.value.longest), COPIES)
                row, column = np.nonzero(np.isfinite(dist) & (dist <= dist[:, :1] * COPIED_WITHIN + 1e-6))
                yield pd.DataFrame({"list": lists[row, column], "vec_id": part["vec_id"].to_numpy()[row],
                                    "vector": part["vector"].to_numpy()[row], "own": column == 0})

    return place


def _to_read(dist: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which lists queries read, given each list's distance, closest first, and how many vectors have it as their own."""
    needed = np.isfinite(dist) & (np.cumsum(own, axis=1) - own <= k)  # one of the vectors may be the query
    reach = np.where(needed, dist, 0.0).max(axis=1, keepdims=True)
    near = np.isfinite(dist) & (dist <= reach * READ_WITHIN + 1e-6)
    near[:, READ_LISTS:] = False
    return needed | near


def _asked(graph, own: np.ndarray, k: int):
    """Send queries to the lists they read."""
    def ask(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                vectors = _sought(_matrix(part["vector"]), graph.value.longest)
                lists, dist = graph.value.search(vectors, READ_LISTS)
                held = np.where(np.isfinite(dist), own[lists], 0)
                few = held.sum(axis=1) <= k
                found = [(np.flatnonzero(~few), lists[~few], dist[~few], held[~few])]
                if few.any():  # look at all lists, those that are no vector's own last
                    dist = np.where(own > 0, np.sqrt(_distances(vectors[few], graph.value.centers)), np.inf)
                    lists = np.argsort(dist, axis=1, kind="stable")
                    found.append((np.flatnonzero(few), lists, np.take_along_axis(dist, lists, axis=1), own[lists]))
                for rows, lists, dist, held in found:
                    row, column = np.nonzero(_to_read(dist, held, k))
                    yield pd.DataFrame({"list": lists[row, column], "query_id": part["query_id"].to_numpy()[rows[row]],
                                        "vector": part["vector"].to_numpy()[rows[row]]})

    return ask


def _best(k: int):
    def best(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The block's ``k`` nearest vectors of each query."""
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, out = _matrix(rows["vector"]).astype(float), rows["vec_id"].to_numpy(), []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at:at + 512]
            asked = part["query_id"].to_numpy()
            scores = np.where(asked[:, None] == ids, -np.inf, _matrix(part["vector"]).astype(float) @ vectors.T)
            order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
            found = np.take_along_axis(scores, order, axis=1)
            row, column = np.nonzero(np.isfinite(found))
            out.append(pd.DataFrame({"query_id": asked[row], "vec_id": ids[order[row, column]], "score": found[row, column]}))
        return pd.concat(out)

    return best


def nearest_neighbors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    Takes ``vec_id`` and ``embedding``.  Queries are the rows whose id is
    divisible by ``every``; all rows but the query's own are candidates.  Rows
    that are null, all zero, of another length than most, or hold null or
    non-finite components take no part, nor do rows without an id; of rows that
    repeat an id one takes part.  Equal scores go to the smaller id.
    """
    spark = vectors.sparkSession
    numbers = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"), F.size("embedding").alias("width"))
    sound = numbers.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                          & F.exists("vector", lambda x: x != 0))
    sound = staged(sound.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("width").alias("width")), "vectors")
    widths = sound.groupBy("width").agg(F.count("*").alias("rows"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))).alias("longest")).orderBy(F.desc("rows"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    sound = sound.where(F.col("width") == widths.width).select("vec_id", "vector")

    chosen = sound.orderBy(F.xxhash64("vec_id")).limit(MOST_SAMPLED) if widths.rows > MOST_SAMPLED else sound
    sample = _lifted(_matrix(chosen.select("vector").toPandas()["vector"]), widths.longest)
    lists = int(np.clip(widths.rows // LIST_SIZE, 1, min(MOST_LISTS, len(sample))))
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(sample, lists), widths.longest))

    posted = staged(sound.mapInPandas(_posted(graph), "list long, vec_id long, vector array<float>, own boolean"), "postings")
    counts = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count_if("own").alias("own")).collect()  # one row per list
    sizes = spark.createDataFrame([(r.list, r.blocks) for r in counts], "list long, blocks long")
    own = np.zeros(lists, np.int64)
    own[[r.list for r in counts]] = [r.own for r in counts]
    dealt = posted.drop("own").join(F.broadcast(sizes), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    asked = sound.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    asked = asked.mapInPandas(_asked(graph, own, k), "list long, query_id long, vector array<float>")
    asked = asked.join(F.broadcast(sizes), "list").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    found = asked.groupBy("list", "block").cogroup(dealt.groupBy("list", "block")).applyInPandas(_best(k), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

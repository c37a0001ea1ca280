"""Finding benchmark passages in training texts, edited copies included.

Word trigrams of the test items that are unlikely to occur by chance, given how
often their words occur in the corpus, are the seeds: a table of (trigram, item,
place).  The texts' own trigrams are joined to it.  Where they meet, the words
around are aligned with the item (Smith-Waterman), and the share of the item that
the alignment recovers is the score.

Words are 64-bit hashes throughout.  A bitmap of fixed size tells tasks which
words and trigrams the test items can hold, so that few others are shuffled;
however many items there are, neither they nor their seeds pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.llm.licenses import text_words
from gatewaylens.llm.staging import staged
from gatewaylens.llm.workers import lean, remembers

SEED = 3                # words; all words of a shorter item
CHANCE = 1e-7           # of a trigram at any one place, for it to be a seed
LEAST_SEEDS = 12        # the rarest trigrams of an item are seeds in any case
LEAST_SCORE = 0.5
GAP, MISMATCH = 1.0, 0.5
ALIGNED_TOGETHER = 512
ALIGNED_CELLS = 4_000_000   # of all tables that are filled together, unless one alone has more
KNOWN_WORDS = 500_000
FILTER_BITS = 20            # the bitmap has 2 to this power bytes
HITS = "doc_id long, item_id long, score double, first_word long, last_word long"

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words by word; each is computed once by a worker while it is kept."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        out = self[word] = xxh3_64_intdigest(word)
        return out


_known = _WordHashes()
remembers("decontamination", _known.clear)


def word_hashes(text: bytes | None) -> np.ndarray:
    """The 64-bit hashes of a text's words."""
    if len(_known) > KNOWN_WORDS:
        _known.clear()
    words = text_words(text)
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words)).view(np.int64)


def grams(words: np.ndarray, width: int = SEED) -> np.ndarray:
    """A hash for every ``width`` consecutive words."""
    words = words.view(np.uint64)
    total = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(31))) * _MIX + words[i:i + len(total)]
    return total.view(np.int64)


def _bitmap(values: DataFrame, column: str) -> np.ndarray:
    """A bit for each value's hash: at most one row per byte is collected."""
    bit = F.pmod(F.col(column), F.lit(8 << FILTER_BITS))
    held = values.groupBy(F.floor(bit / 8).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1, int(pmod({column}, 8)))")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS, np.uint8)
    for row in held.collect():
        out[row["at"]] = row["bits"]
    return out


def _may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & ((8 << FILTER_BITS) - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its text: (score, end in the text), for all pairs at once."""
    tall, wide = max(map(len, items)), max(map(len, texts))
    a, b = np.full((len(items), tall), -1), np.zeros((len(items), wide), np.int64)
    for i, (item, text) in enumerate(zip(items, texts)):
        a[i, :len(item)], b[i, :len(text)] = item, text
    slope = GAP * np.arange(wide + 1)
    above = np.zeros((len(items), wide + 1))
    best, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    for row in range(tall):
        here = np.zeros_like(above)
        same = a[:, row, None] == b
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(same, 1.0, -MISMATCH), above[:, 1:] - GAP)
        np.maximum(here, 0.0, out=here)
        here = np.maximum.accumulate(here + slope, axis=1) - slope  # gaps in the item
        top = here.max(axis=1)
        end = np.where(top > best, here.argmax(axis=1), end)
        best, above = np.maximum(best, top), here
    return best, end


def _item_words(batches):
    for batch in batches:
        found = [word_hashes(t) for t in batch["text"]]
        yield pd.DataFrame({"item_id": batch["item_id"], "n": [len(w) for w in found], "words": [w.tobytes() for w in found],
                            "each": found, "grams": [grams(w, min(SEED, max(1, len(w)))) for w in found]})


def _word_counts(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """How often each word occurs that the test items may hold; the word null stands for all words."""
    def count(batches):
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.int64), *(word_hashes(t) for t in batch["text"])])
            words, n = np.unique(every[_may_hold(bitmap, every)], return_counts=True)
            yield pd.DataFrame({"word": pd.array([*words.tolist(), None], "Int64"), "n": [*n.tolist(), len(every)]})

    return texts.mapInPandas(lean(count, "decontamination"), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _seeds(items: DataFrame, counts: DataFrame) -> DataFrame:
    """The trigrams to look for, as (gram, item_id, place, width)."""
    total = counts.where("word is null").agg(F.coalesce(F.max("n"), F.lit(1))).first()[0] or 1
    chance = F.log(F.greatest(F.coalesce("n", F.lit(0)), F.lit(0.5)) / F.lit(float(total)))
    words = (items.select("item_id", F.posexplode("each").alias("place", "word")).join(counts.where("word is not null"), "word", "left")
             .select("item_id", "place", chance.alias("chance")))
    ahead = Window.partitionBy("item_id").orderBy("place").rowsBetween(0, SEED - 1)
    likely = words.select("item_id", "place", F.sum("chance").over(ahead).alias("chance"))
    placed = items.select("item_id", "n", F.posexplode("grams").alias("place", "gram")).join(likely, ["item_id", "place"])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("chance", "place"))
    return (placed.withColumn("rank", rank).where((F.col("rank") <= LEAST_SEEDS) | (F.col("chance") < float(np.log(CHANCE))))
            .select("gram", "item_id", "place", "n", F.least("n", F.lit(SEED)).alias("width")))


def _held_grams(bitmap: np.ndarray, widths: list[int]) -> Callable:
    def find(batches):
        for batch in batches:
            doc, gram, place = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                for width in widths:
                    found = grams(words, width)
                    at = np.flatnonzero(_may_hold(bitmap, found))
                    if len(at):
                        doc += [doc_id] * len(at)
                        gram.append(found[at])
                        place.append(at)
            yield pd.DataFrame({"doc_id": np.array(doc, np.int64), "gram": np.concatenate(gram), "at": np.concatenate(place)})

    return find


def _stretches(batches):
    """Where to align each item with each text: around every place where seeds put it."""
    for batch in batches:
        rows = []
        for doc_id, item, n, starts in zip(*(batch[c] for c in ("doc_id", "item_id", "n", "starts"))):
            starts = np.unique(starts)
            first = last = int(starts[0])
            for start in [*starts[1:].tolist(), None]:
                if start is None or start - last > n // 2 or start - first > 2 * n:
                    rows.append((doc_id, item, max(0, first - n // 3), last + n + n // 3))
                    first = start
                last = start
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first", "stop"])


def _cut(batches):
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
            words = word_hashes(text)
            rows += [(doc_id, p["item_id"], p["first"], words[p["first"]:p["stop"]].tobytes()) for p in places]
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first", "part"])


def _score(batches):
    for batch in batches:
        items, parts = ([np.frombuffer(w, np.int64) for w in batch[c]] for c in ("words", "part"))
        # Pairs of like size are aligned together, so that little is padded.
        order = sorted((i for i in range(len(items)) if len(parts[i])), key=lambda i: (len(items[i]), len(parts[i])))
        rows, at = [], 0
        while at < len(order):
            some = [order[at]]
            while (len(some) < ALIGNED_TOGETHER and at + len(some) < len(order)
                   and (len(some) + 1) * max(len(parts[i]) for i in (some[0], order[at + len(some)])) < ALIGNED_CELLS):
                some.append(order[at + len(some)])
            at += len(some)
            scores, ends = align([items[i] for i in some], [parts[i] for i in some])
            for i, score, end in zip(some, scores, ends):
                share, stop = float(score) / len(items[i]), int(batch["first"].iat[i]) + int(end)
                if share >= LEAST_SCORE:
                    rows.append((batch["doc_id"].iat[i], batch["item_id"].iat[i], share, max(int(batch["first"].iat[i]), stop - len(items[i])), stop - 1))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in HITS.split(", ")])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, test item) pair where at least half of the item stands in the document.

    ``docs`` holds ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  ``score`` is the share of the item recovered, ``first_word`` and
    ``last_word`` tell about where, and ``item_words`` is the item's length: one of
    a few words stands in many texts by chance, and one of fewer than three must
    stand there whole.  Null and empty texts match nothing, and documents or items without an id are left out.  Rows that repeat
    an id count as one document or item.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    tests = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropDuplicates(["item_id"]))
    items = staged(tests.mapInPandas(lean(_item_words, "decontamination"), "item_id long, n int, words binary, each array<long>, grams array<long>").where("n > 0"), "items")
    counts = staged(_word_counts(texts.select("text"), _bitmap(items.select(F.explode("each").alias("word")), "word")), "words")
    seeds = staged(_seeds(items, counts), "seeds")
    widths = sorted(r[0] for r in seeds.select("width").distinct().collect())  # three at most
    held = staged(texts.mapInPandas(lean(_held_grams(_bitmap(seeds, "gram"), widths), "decontamination"), "doc_id long, gram long, at int"), "grams")

    starts = held.join(seeds, "gram").groupBy("doc_id", "item_id", "n").agg(F.collect_set(F.col("at") - F.col("place")).alias("starts"))
    stretches = starts.mapInPandas(_stretches, "doc_id long, item_id long, first int, stop int")
    places = staged(stretches.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first", "stop")).alias("places")), "places")
    # Stored, as two Python steps in one task need two workers, and each worker has its own memory of words.
    parts = staged(texts.join(places, "doc_id").mapInPandas(lean(_cut, "decontamination"), "doc_id long, item_id long, first int, part binary"), "parts")
    scored = parts.join(items.select("item_id", "words"), "item_id").mapInPandas(lean(_score, "decontamination"), HITS)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("best"))
    return (best.join(items.select("item_id", F.col("n").cast("long").alias("item_words")), "item_id")
            .select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"), "best.last_word", "item_words"))

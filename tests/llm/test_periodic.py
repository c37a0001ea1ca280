"""Periodic runs against a plain search, on small made-up rows with odd ones among them."""

import hashlib
import random

import numpy as np

from gatewaylens.llm import periodic

DOCS = "doc_id long, text string, runs string, best int"  # the last two clash with names used inside


def plain_runs(words):
    """All runs, by looking at every lag in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def expected(doc_id, text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    rest = b" ".join(w for i, w in enumerate(words) if i not in gone)
    return (doc_id, len(runs), *best, best[1] * 1000 // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(rest).hexdigest())


def test_runs_of_random_sequences():
    draw = random.Random(1)
    for _ in range(600):
        n, kinds = draw.randrange(90), draw.randrange(1, 9)
        words = [draw.randrange(kinds) for _ in range(n)]
        for _ in range(draw.randrange(4)):  # repeat a piece
            a = draw.randrange(n + 1)
            piece = words[a:a + draw.randrange(1, 20)]
            words[a:a] = piece * draw.randrange(1, 6)
        assert [tuple(r) for r in periodic.periodic_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_segments_are_stable():
    words = np.array([9, 1, 2, 3, 4, 5, 6] * 3 + [7] + [1, 2, 3, 4, 5, 6, 8] * 2)
    for a, b in periodic.surviving_segments(words).tolist():
        assert b - a >= 12 and min(np.unique(words[a:b], return_counts=True)[1]) > 1


def test_long_repetitive_text():
    one, chain = np.zeros(300_000, np.int64), np.repeat(np.arange(100_001), 2)[1:-1].reshape(-1, 2)[:, ::-1].ravel()
    assert periodic.periodic_runs(one).tolist() == [[0, 300_000, 1]]
    assert periodic.periodic_runs(chain).tolist() == []


def test_report(spark):
    draw = random.Random(2)
    texts = [(i, " ".join(f"w{draw.randrange(30)}" for _ in range(60)) + f" {i}" + " é b\tc\n" * (i % 9)) for i in range(60)]
    texts += [(100, None), (101, ""), (102, " \n\t"), (103, "x " * 12), (103, "x " * 12), (None, "a b " * 7), (104, "a\x0bb\x1cc d " * 9)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    got = [tuple(r) for r in periodic.run_report(docs).collect()]
    assert sorted(got, key=str) == sorted((expected(i, t) for i, t in texts), key=str)
    assert periodic.run_report(spark.createDataFrame([], DOCS)).collect() == []

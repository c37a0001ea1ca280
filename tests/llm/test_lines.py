"""Shared lines against brute force, on small made-up rows with odd ones among them."""

import hashlib
import re
from collections import defaultdict

import pytest

from gatewaylens.llm import lines

LONG = "this line is shared by many documents, word for word"
DOCS = "doc_id long, text string, mark string, runs int"  # the last two clash with names used inside


def expected(texts, least_length=40, least_documents=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= least_length:
                holders[key(line)].add(i)
    out = []
    for i, text in texts:
        every = (text or "").split("\n")
        kept = [x for x in every if i is None or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == i]
        out.append((i, len(every), len(every) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up():
    texts = [(i, f"own {i}\n{LONG}\n\t {LONG.upper()} \n\nend{i}\n") for i in range(7)]
    texts += [(10 + i, f"{LONG} é\n" * (i + 1)) for i in range(5)]              # nothing else; repeated inside
    texts += [(20 + i, f"{'x' * 39}\n{'é' * 40}\n{LONG}, in four only" if i < 4 else "é" * 40) for i in range(6)]
    texts += [(30, None), (31, ""), (32, "\n\n"), (33, f"first\n{LONG}"), (33, f"{LONG}\nsecond"), (33, f"{LONG}\nsecond"),
              (None, LONG), (34, "\n".join([LONG, "a", "b"] * 4000)), (35, f"{LONG} \r\n{LONG}\r")]
    return texts


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_lines(spark, partitions):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS).repartition(partitions)
    got = [tuple(r)[:4] for r in lines.line_report(docs).collect()]
    assert sorted(got, key=str) == expected(texts)


def test_one_line_in_every_document(spark):
    texts = [(i, f"{LONG}\n{i}") for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    assert sorted((tuple(r)[:4] for r in lines.line_report(docs).collect()), key=str) == expected(texts)


def test_runs(spark):
    texts = [(i, f"a\n{LONG}\n{LONG}\nb\n{LONG}\nc") for i in range(5)]
    found = lines.repeated_lines(spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)).collect()
    assert {r.doc_id: r.runs for r in found} == {i: [1, 2, 1, 1] for i in range(4)}


def test_no_documents(spark):
    assert lines.line_report(spark.createDataFrame([], DOCS)).collect() == []

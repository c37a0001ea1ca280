"""Token alignment against whole texts tokenized and compared byte by byte, on small made-up rows."""

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from gatewaylens.llm import alignment
from gatewaylens.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, row string, pair int"  # the last two clash with names used inside
PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Groups of a text as [(a ids, b ids)], from both tokenizers' tokens of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_tokens(PATHS[0]), alignment.piece_tokens(b)

    def groups(text):
        if not text:
            return []
        wanted = (" " + text).encode()
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if any(b"".join(known[i] for i in each) != wanted for each, known in zip(ids, (bytes_a, bytes_b))):
            return []
        ends = [np.cumsum([len(known[i]) for i in each]).tolist() for each, known in zip(ids, (bytes_a, bytes_b))]
        out, cuts = [([], []) for _ in set(ends[0]) & set(ends[1])], sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                out[int(np.searchsorted(cuts, end))][side].append(i)
        return out

    return groups


def expected(texts, groups):
    every = [groups(t) for _, t in texts]
    links = [[p for g in each for p in product(*g)] for each in every]
    counts = Counter(p for each in links for p in set(each))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for (doc_id, _), each, pairs in zip(texts, every, links):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in each)
        out.append((doc_id, sum(len(a) for a, _ in each), sum(len(b) for _, b in each), len(each), len(pairs),
                    sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
                    hashlib.sha256(shown.encode()).hexdigest() if each else ""))
    return sorted(out, key=str)


TEXTS = [(1, "The tokenization of unusually long words, and of café menus"), (2, "the the the The"), (3, "two  spaces, three   and\n\nlines \n x"),
         (4, " leading"), (5, "trailing "), (6, "  "), (7, "日本語のテキスト 😀👍🏽 naïve"), (8, "plain <|endoftext|> and <s> </s> <0x41>"),
         (9, "a sign ▁ of its own"), (10, "a\tb \x1c c d 　e\x85 f"), (11, None), (12, ""), (13, "it's we'll ' s 12345 1 2"),
         (14, "the the the The"), (14, "the other"), (None, "no id"), (15, "\n"), (16, "x" * 3000 + " " + "é" * 500), (17, "a\x00b")]


def test_report(spark, plain):
    draw = random.Random(3)
    texts = TEXTS + [(100 + i, "".join(draw.choice("aeé st,.\nTh1'") for _ in range(200))) for i in range(60)]
    want = expected(texts, plain)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    for frequent in (1, 50, 500_000):  # all pairs shuffled, some, none
        got = [tuple(r)[:8] for r in alignment.alignment_report(docs, *PATHS, frequent=frequent).collect()]
        assert sorted(got, key=str) == want


def test_products():
    draw = np.random.default_rng(7)
    for _ in range(50):
        a, b = draw.integers(0, 3, draw.integers(1, 9, 2)), None
        b = draw.integers(0, 3, (a.shape[1], draw.integers(1, 9)))
        sparse = [alignment.Rows.of(*np.nonzero(m), *m.shape, m[np.nonzero(m)]) for m in (a, b)]
        found = sparse[0].times(sparse[1])
        dense = np.zeros((len(a), b.shape[1]), int)
        dense[found.row, found.columns] = found.values
        assert (dense == a @ b).all()


def test_overlaps_counted(spark):
    docs = spark.createDataFrame([(1, "ab", "x", 1)], DOCS)
    found = alignment.align_tokens(docs, *PATHS).first()
    assert found.n_overlaps >= max(found.n_a, found.n_b) and sum(p.links for p in found.pairs) == found.n_links


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], DOCS), *PATHS).collect() == []

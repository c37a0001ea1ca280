"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatewaylens.llm import archives, decontamination, licenses, near_duplicates, nearest, packing, repeats, secrets, toxicity
from gatewaylens.llm.token_counts import TokenTotals, count_tokens
from gatewaylens.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, score double, node string"  # the last two clash with names used inside


def words(seed, n, size=300):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(size)}x" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts], DOCS)


ODD = [(900, None), (901, ""), (902, " \n"), (903, "é ß 日本"), (904, "again " * 300), (904, "again " * 300), (None, "no id")]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeats(spark):
    shared = words(1, 130)
    texts = [(1, shared), (2, "left " + shared[:450] + " right"), (3, words(2, 200)), (4, shared[20:430] + "é"), (5, "ab" * 900)] + ODD
    data = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(t[k:k + 400] for _, t in data for k in range(len(t) - 399))
    expected = []
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            gone[k:k + 400] |= counts[t[k:k + 400]] > 1
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    for largest in (1 << 22, 1):
        got = rows(repeats.remove_repeats(documents(spark, texts), largest_group=largest))
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_suffix_ranks():
    draw = np.random.default_rng(5)
    for _ in range(200):
        s = draw.integers(1, 4, draw.integers(0, 40))
        order = sorted(range(len(s)), key=lambda i: s[i:].tolist())
        assert np.argsort(repeats.suffix_ranks(s)).tolist() == order


def test_toxicity(spark):
    texts = [(i, words(i, 60) + (" vile" if i % 3 == 0 else "")) for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (900, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_report(documents(spark, texts), labels).collect()
    tested = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in tested) >= 0.95 * len(tested)


def test_toxicity_fits_whole_texts(spark):
    marks = [f"vile{n}" for n in range(12)]
    texts = [(i, " ".join([words(i, 1500, 9000), *(marks if i % 2 else [])])) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    kept, weights, _ = toxicity.train(documents(spark, texts), labels)
    weight = dict(zip(kept.tolist(), weights))
    assert all(weight.get(int(toxicity.features(m.encode())[0]), 0) > 0 for m in marks)


def test_near_duplicates(spark):
    base = words(3, 200).split()
    texts = [(i, " ".join(w if n not in (i, 3 * i) else f"edit{i}" for n, w in enumerate(base))) for i in range(40)]
    texts += [(100 + i, words(50 + i, 80)) for i in range(10)] + [(200, texts[3][1].upper()), (201, "two words"), (202, "Two  words")] + ODD
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    sets.pop(None)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.similar_documents(documents(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_packing(spark):
    from tokenizers import Tokenizer

    texts = [(i, words(i, 1 + i * i % 700)) for i in range(120)] + [(500, words(9, 3000))] + ODD
    got = packing.pack_documents(documents(spark, texts), tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r.length for r in got) == total
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096 and len(sequences) <= -(-total // 4096) + 1


def test_archives(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n"), (None, "u", "<p>é</p>")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    records = archives.read_archives(spark, f"{scratch}/warc")
    kinds = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archives.resolve_revisits(records).collect()}
    assert kinds == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                     5: (15, "response", None), None: (9, "response", None)}
    assert {r.payload for r in records.collect()} == {"<p>é</p>", "", "x\r\n\r\nWARC/1.1\r\n", None}


def test_secrets(spark):
    # Credentials made up for this test.
    key, noise = "AKIA" + "ABCDEFGH12345678", "q7Zp0LmX4vTb9RsK2wYd"
    texts = [(1, f"é Password: 'hunter22' {key}"), (2, "secret: token: abcdefgh"), (3, f"see {noise} and averyveryverylongordinaryword"),
             (4, "0123456789abcdef" * 2)] + ODD
    found = {r.doc_id: r for r in secrets.secret_report(documents(spark, texts)).collect()}
    assert found[1].spans.startswith("assign:2:21,access:23:43") and found[2].spans == "" and found[3].spans == "entropy:4:24"
    assert (found[4].n_hex, found[900].spans) == (1, "")
    clean = secrets.find_secrets(documents(spark, texts)).selectExpr("doc_id", "text", "secrets")
    text = {r.doc_id: r.t for r in clean.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert text[1] == "é [redacted]' [redacted]" and text[900] is None and text[903] == "é ß 日本"


def test_token_totals(spark, scratch):
    docs = spark.createDataFrame([(1, "a b", "s", "en"), (2, "c", "s", None), (3, None, None, "en")], "doc_id long, text string, source string, lang string")
    totals = TokenTotals(spark, scratch)
    totals.commit(count_tokens(docs, tokenizer_path(), "v1"), 1)
    changes = spark.createDataFrame([(1, "v1", "s", "en", 7, False), (2, "v1", "s", None, 0, True)],
                                    "doc_id long, tokenizer string, source string, lang string, tokens long, deleted boolean")
    for _ in range(2):
        totals.commit(changes, 2)
        assert set(rows(totals.totals())) == {("s", "en", "v1", 1, 7), (None, "en", "v1", 1, 0)}


def test_token_totals_without_ids(spark, scratch):
    docs = spark.createDataFrame([(None, "a", "s", "en"), (None, "a", "s", "en"), (1, "a", "s", "en")], "doc_id long, text string, source string, lang string")
    totals = TokenTotals(spark, scratch)
    counted = count_tokens(docs, tokenizer_path(), "v1").withColumn("tokens", F.lit(5).cast("long"))
    for batch in (1, 2, 2):
        totals.commit(counted if batch == 1 else counted.where("doc_id = 1"), batch)
    assert rows(totals.totals()) == [("s", "en", "v1", 3, 15)]


def test_licenses(spark):
    texts = [(1, "Released under the MIT License. Under the MIT license"), (2, "The MIT campus, under licence"),
             (3, "x licensed under the GNU General Public License, version 3!")] + ODD
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 1, 5, "mit")
    assert found[2].labels == "" and found[3].labels == "gpl-3" and found[900].n_words == 0


def test_licenses_side_by_side(spark):
    notices = [t.words for t in licenses.TEMPLATES]
    texts = [(1, " ".join(notices)), (2, f"{notices[0]} {notices[3]}")] + [(10 + i, words(i, 40)) for i in range(20)]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found[1] == "apache-2,bsd,cc-by-nc,gpl,gpl-3,mit,mpl-2" and found[2] == "gpl-3,mit"


def test_nearest(spark):
    draw = np.random.default_rng(2)
    data = [(i, draw.normal(size=8).astype("f4").tolist()) for i in range(900)] + [(1000 + i, [0.5] * 8) for i in range(40)]
    bad = [(2000, None), (2020, [0.0] * 8), (2040, [None] + [1.0] * 7), (2060, [float("nan")] * 8), (2080, [])]
    got = nearest.nearest_neighbors(spark.createDataFrame(data + bad, "vec_id long, embedding array<float>")).collect()
    ids, matrix = np.array([i for i, _ in data]), np.array([v for _, v in data], float)
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        score = matrix @ matrix[at]
        score[at] = -np.inf
        best = {int(i) for i in ids[np.lexsort((ids, -score))[:20]]}
        hits, total = hits + len(best & {r.vec_id for r in got if r.query_id == ids[at]}), total + 20
    assert hits >= 0.9 * total and len(got) == total


def test_nearest_small_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 10)  # so that most groups get a list of their own
    draw = np.random.default_rng(4)
    data = (np.repeat(np.eye(40), 10, axis=0) + draw.normal(size=(400, 40)) / 1000).astype("f4")
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = Counter(r.query_id for r in nearest.nearest_neighbors(vectors).collect())
    assert found == {i: 20 for i in range(0, 400, 20)}


def test_nearest_uneven_lengths(spark):
    draw = np.random.default_rng(6)
    data = draw.normal(size=(8000, 8)) * np.exp(draw.normal(size=(8000, 1)) / 2)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbors(vectors).collect()}
    scores = data[::20] @ data.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    best = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(got & best) >= 0.95 * len(best)


def test_leaks(spark):
    items = [(1, words(70, 40, 9000)), (2, words(71, 40, 9000)), (3, None), (None, "x")]
    edited = [w if n % 9 else "changed" for n, w in enumerate(items[1][1].split())]
    texts = [(1, f"{words(5, 50)} {items[0][1].upper()} end"), (2, f"{words(6, 50)} {' '.join(edited)}"),
             (3, words(7, 300)), (4, " ".join(items[0][1].split()[:9]))] + ODD
    found = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_leaks_without_ids(spark, scratch):
    item = words(70, 40, 9000)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(None, f"{words(5, 50)} {item}"), (None, words(6, 50)), (1, f"{item} end"), (2, words(7, 50)), (3, None)])
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()} == {words(6, 50), words(7, 50), None}


@pytest.mark.parametrize("operator", [
    repeats.remove_repeats, near_duplicates.similar_documents, secrets.secret_report, licenses.scan_licenses,
    lambda docs: packing.pack_documents(docs, tokenizer_path())])
def test_empty_table(spark, operator):
    assert rows(operator(documents(spark, []))) == []


def plain_score(item, text):
    """The best local alignment of an item with a text, filled in cell by cell."""
    above, best = [0.0] * (len(text) + 1), 0.0
    for a in item:
        here = [0.0]
        for i, b in enumerate(text):
            here.append(max(0.0, above[i] + (1.0 if a == b else -0.5), above[i + 1] - 1, here[i] - 1))
        above, best = here, max(best, *here)
    return best / len(item)


def test_leaks_against_plain_alignment(spark):
    draw = random.Random(12)
    items = [(i, words(300 + i, draw.choice([1, 2, 3, 8, 30, 60]), 5000)) for i in range(24)] + [(90, ""), (91, None)]
    texts = []
    for i in range(60):
        part = items[draw.randrange(24)][1].split()
        for _ in range(draw.randrange(1 + len(part) // 5)):
            part[draw.randrange(len(part))] = "edit"
        texts.append((i, f"{words(500 + i, 40, 5000)} {' '.join(part)} {words(600 + i, 30, 5000)}"))
    found = {(r.doc_id, r.item_id): (r.score, r.item_words) for r in decontamination.find_leaks(
        documents(spark, texts + ODD), spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {(d, i): (plain_score(item.split(), text.split()), len(item.split())) for d, text in texts for i, item in items[:24]}
    assert found == {k: v for k, v in expected.items() if v[0] >= (0.5 if v[1] > 2 else 1)}


def test_repeats_of_planted_passages(spark):
    passages = [words(700 + i, 45 if i % 2 else 110, 9000) for i in range(8)]  # below and above 400 bytes
    assert all((len(p) >= 400) == (i % 2 == 0) for i, p in enumerate(passages))
    texts = [(i, f"{words(800 + i, 40, 9000)} {passages[i % 8]} {words(900 + i, 40, 9000)}") for i in range(48)]
    texts += [(100 + i, words(1000 + i, 150, 9000)) for i in range(20)]
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, _ in texts:
        planted = len(passages[i % 8]) if i < 100 and i % 2 == 0 else 0
        assert planted <= removed[i] <= planted + 8 * (planted > 0)  # a few letters around may agree too

"""Each pipeline stage's decisions, on small made-up rows with odd ones among them."""

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(900, None), (901, ""), (902, " \n"), (None, "no id")]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def plain(i, n=60):
    return " ".join(f"w{(i * 7919 + k * k * 31) % 997}x" for k in range(n))


@pytest.fixture
def labelled(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return write


def test_toxic_documents_go(spark, labelled):
    texts = [(i, plain(i) + (" vile" if i % 3 == 0 else "")) for i in range(400)]
    out = pipeline.drop_toxic(spark, documents(spark, texts + ODD), labelled([(i, 1, int(i % 3 == 0)) for i in range(400)]))
    assert kept(out) == sorted([t for t in texts if t[0] % 3] + ODD, key=str)


def test_empty_texts_stay_where_most_are_toxic(spark, labelled):
    texts = [(i, f"{plain(i)} vile") for i in range(40)]
    out = pipeline.drop_toxic(spark, documents(spark, texts + ODD[:3]), labelled([(i, 1, 1) for i in range(40)]))
    assert kept(out) == sorted(ODD[:3], key=str)


@pytest.mark.parametrize("labels", [[], [(1, 1, None), (None, 1, 1)]])
def test_nothing_goes_without_labels(spark, labelled, labels):
    texts = [(i, plain(i)) for i in range(5)] + ODD
    assert kept(pipeline.drop_toxic(spark, documents(spark, texts), labelled(labels))) == sorted(texts, key=str)


def test_one_of_each_group_stays(spark, scratch):
    long = plain(1, 200)
    texts = [(5, long), (3, f"{long} more"), (4, long.upper()), (4, long.upper()), (7, plain(2)), (7, plain(2)), (8, "two words"), *ODD, ODD[-1]]
    out = kept(pipeline.drop_near_duplicates(spark, documents(spark, texts), scratch))
    assert out == sorted([(3, f"{long} more"), (7, plain(2)), (8, "two words"), *ODD, ODD[-1]], key=str)


def test_secrets_are_redacted(spark, scratch):
    # A credential made up for this test.
    texts = [(1, "key: AKIA" + "ABCDEFGH12345678 end"), (2, plain(3)), *ODD]
    out = pipeline.redact_secrets(spark, documents(spark, texts), scratch)
    assert out.columns == documents(spark, []).columns
    assert kept(out) == sorted([(1, "key: [redacted] end"), *texts[1:]], key=str)


def test_every_document_is_packed(spark, scratch):
    texts = [(i, plain(i)) for i in range(30)] + ODD
    out = pipeline.pack_sequences(spark, documents(spark, texts), scratch).collect()
    assert sorted((r.doc_id for r in out), key=str) == sorted((i for i, _ in texts), key=str)


def test_few_duplicates_leave_other_texts_in_place(spark, scratch, capsys):
    texts = [(i, f"text {i}") for i in range(3000)]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")  # less than all ids take
    try:
        out = pipeline.drop_near_duplicates(spark, documents(spark, [*texts, (3000, "text 5")]), scratch)
        out.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert kept(out) == sorted(texts, key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)

"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order to the table
``documents``.  Each stage takes the rows that the stage before kept and is
stored before the next one starts, so a lost executor costs one stage's work at
most.  All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewaylens.llm import decontamination, near_duplicates, packing, secrets, toxicity
from gatewaylens.llm.staging import staged
from gatewaylens.llm.tokens import tokenizer_path
from gatewaylens.session import apply_settings
from gatewaylens.sources.tables import read_table

TELLING_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds toxic.

    Texts of white space only, empty and null ones stay, and so does everything
    where no document has a label.
    """
    apply_settings(spark)
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out())
    score = toxicity.toxicity_score(spark, toxicity.train(docs, labels))
    written = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return docs.where(~written | (score(F.col("text")) < toxicity.REJECTED_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document.

    Rows without an id can't be told apart and all stay.  The ids that leave or repeat
    are stored first: then their size is known, and where they are few they go to the
    documents, so that no other text leaves its place.
    """
    apply_settings(spark)
    found = staged(near_duplicates.similar_documents(docs).select("doc_id", "kept"), "kept")
    rows = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    changed = staged(rows.where("not kept or rows > 1").select("doc_id", "kept"), "changed")
    repeated = staged(changed.where("kept").select("doc_id"), "repeated")
    once = docs.join(changed, "doc_id", "left_anti")
    one_of_each = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(one_of_each).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item, edited or not.

    Items of fewer than ``TELLING_WORDS`` words stand in clean texts too and drop
    nothing.  Texts are told apart by a hash of their own, so rows without an id are searched too.
    """
    apply_settings(spark)
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(texts, read_table(spark, tables_dir, "benchmark"))
    leaked = leaks.where(F.col("item_words") >= TELLING_WORDS).select(F.col("doc_id").alias("leaked_text")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["leaked_text"], "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; every document stays."""
    clean = secrets.find_secrets(docs).withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 4096 tokens."""
    apply_settings(spark)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs

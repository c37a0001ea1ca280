"""The corpus operators over a folder of tables, as ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewaylens.llm import (
    alignment, archives, decontamination, licenses, lines, near_duplicates, nearest, packing, repeats, secrets, toxicity,
)
from gatewaylens.llm.tokens import tokenizer_path
from gatewaylens.session import run_dir
from gatewaylens.sources.tables import read_table


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document and where they lie."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and references in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def deduplicate_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives with revisit records, and read back."""
    path = run_dir(spark, "warc")
    archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    return archives.resolve_revisits(archives.read_archives(spark, path))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates.similar_documents(read_table(spark, tables_dir, "documents"))


def nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_neighbors(read_table(spark, tables_dir, "embeddings"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the long lines that at least five of them share."""
    return lines.line_report(read_table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a sentence-piece model line up in each document."""
    return alignment.alignment_report(read_table(spark, tables_dir, "documents"),
                                      tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))

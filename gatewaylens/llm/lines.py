"""Dropping lines that many documents share, with Spark's own expressions only.

Long lines are reduced to hashes and range-partitioned by (hash, document,
position), so that the copies of a line are neighbours and a very frequent line
spreads over as many slices as it fills.  Each slice streams through its rows
once, marks the first occurrence in each document and leaves one small row per
line, from which follows which lines are common and which document keeps them.

The result is no text but a bitmap per document, compressed to the lengths of
its runs: so many lines kept, so many dropped, and so on; all lines after the
last run are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 40      # code points of a line without outer white space
LEAST_DOCUMENTS = 5

_LINE = ["hash_a", "hash_b"]
_DOCUMENT = ["doc_id", "mark"]


def line_key(line: Column) -> Column:
    """What is compared of a line: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _marked(docs: DataFrame) -> DataFrame:
    """Rows that share an id are told apart by a hash of their text."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("text").alias("mark"))


def _sorted_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """The hashes of all long lines in sorted slices; ``opens`` marks a line's first place in a document."""
    places = (docs.where("doc_id is not null").select(*_DOCUMENT, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
              .select(*_DOCUMENT, "position", line_key(F.col("line")).alias("line")).where(F.length("line") >= least_length)
              .select(F.xxhash64("line").alias("hash_a"), F.hash("line").alias("hash_b"), *_DOCUMENT, "position"))
    in_document = Window.partitionBy(*_LINE, "doc_id").orderBy("mark", "position")
    return staged(staged(places, "lines").repartitionByRange(*_LINE, "doc_id")
                  .withColumn("opens", F.row_number().over(in_document) == 1)
                  .withColumn("slice", F.spark_partition_id()), "sorted-lines")


def _run_lengths(dropped: DataFrame) -> DataFrame:
    """Dropped positions as the lengths of alternating runs of kept and dropped lines."""
    in_order = Window.partitionBy(*_DOCUMENT).orderBy("position")
    spans = (dropped.withColumn("span", F.col("position") - F.dense_rank().over(in_order))
             .groupBy(*_DOCUMENT, "span").agg(F.min("position").alias("first"), F.max("position").alias("last")))
    end = F.coalesce(F.lag("last").over(Window.partitionBy(*_DOCUMENT).orderBy("first")) + 1, F.lit(0))
    runs = spans.select(*_DOCUMENT, F.struct("first", (F.col("first") - end).alias("kept"),
                                             (F.col("last") - F.col("first") + 1).alias("dropped")).alias("run"))
    return (runs.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_list("run")).alias("runs"))
            .select(*_DOCUMENT, F.flatten(F.transform("runs", lambda r: F.array(r["kept"], r["dropped"]))).alias("runs")))


def repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines to drop so that each common one stays in one document only.

    A line of ``least_length`` code points found in ``least_documents`` documents
    stays where the largest ``doc_id`` holds it.  Returns one row per document
    that loses lines: ``doc_id``, ``mark`` (the text's hash) and ``runs``, the
    lengths of alternating runs of kept and dropped lines.

    Rows that repeat an id count as one document.  Rows without an id count for
    nothing and lose nothing; null, empty and short texts have no such lines.
    """
    lines = _sorted_lines(_marked(docs), least_length)
    common = (lines.groupBy(*_LINE)
              .agg(F.count_if("opens").alias("documents"), F.max("doc_id").alias("keeper"), F.collect_set("slice").alias("slices"))
              .where(F.col("documents") >= least_documents).select(*_LINE, "keeper", F.explode("slices").alias("slice")))
    dropped = lines.join(common, ["slice", *_LINE]).where("doc_id < keeper")
    return _run_lengths(dropped.select(*_DOCUMENT, "position"))


def drop_lines(text: Column, runs: Column) -> Column:
    """The text without the lines that ``runs`` drops; null runs drop nothing."""
    keep = F.flatten(F.transform(runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    lines = F.arrays_zip(_lines(text).alias("line"), keep.alias("keep"))
    kept = F.filter(lines, lambda x: x["line"].isNotNull() & F.coalesce(x["keep"], F.lit(True)))
    return F.when(runs.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))


def line_report(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row: its lines, how many :func:`repeated_lines` drops, the SHA-256 of the rest, and the runs.

    A null or empty text is one empty line.
    """
    runs = repeated_lines(docs, least_length, least_documents)
    dropped = F.aggregate("runs", F.struct(F.lit(0).alias("n"), F.lit(False).alias("odd")),
                          lambda s, n: F.struct((s["n"] + F.when(s["odd"], n).otherwise(0)).alias("n"), (~s["odd"]).alias("odd")),
                          lambda s: s["n"].cast("long"))
    return (_marked(docs).join(runs, _DOCUMENT, "left")
            .select("doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
                    F.coalesce(dropped, F.lit(0)).alias("n_dropped"),
                    F.sha2(drop_lines(F.col("text"), F.col("runs")).cast("binary"), 256).alias("kept_sha256"), "runs"))

"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is turned into signed differences against what was last
known of each document, and only these are added to the totals.  The files of a
batch lie in a folder of their own, so that committing a batch again replaces it
instead of counting it twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewaylens.llm.tokens import word_encoder

KEY = ["doc_id", "tokenizer"]
GROUP = ["source", "lang", "tokenizer"]
STATE = "doc_id long, tokenizer string, source string, lang string, tokens long, deleted boolean, batch_id long"
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch_id long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """The token count of every whole text, as insert changes; null and empty texts have none."""
    def count(batches):
        encode = word_encoder(tokenizer)
        for batch in batches:
            out = batch[["doc_id", "source", "lang"]].copy()
            out["tokens"] = [len(ids) // 4 for ids in encode(batch["text"])]
            yield out

    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInPandas(
        count, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version)).withColumn("deleted", F.lit(False))


class TokenTotals:
    """Totals and the documents behind them, stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, part: str, schema: str) -> DataFrame:
        """All committed batches of a part; none before the first commit."""
        fs_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        there = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}") if there else self.spark.createDataFrame([], schema)

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of inserts, revised counts and deletes (``deleted`` is true).

        Batches are committed in ascending order; the last one may be repeated.
        Of several changes to a document in one batch the last by ``seq`` holds
        (by count where there is no such column).  Changes without a document id
        are new documents each, which nothing revises or deletes later.
        """
        order: list[Column] = [F.desc("seq")] if "seq" in changes.columns else []
        last = Window.partitionBy(*KEY, "unnamed").orderBy(*order, F.desc("deleted"), F.desc("tokens"), "source", "lang")
        unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        new = (changes.withColumn("unnamed", unnamed).withColumn("nth", F.row_number().over(last)).where("nth = 1")
               .select(*KEY, "source", "lang", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), "deleted"))
        self._write(new, "documents", batch_id)
        stored = self._stored("documents", STATE)
        new = stored.where(F.col("batch_id") == batch_id)
        known = (stored.where(F.col("batch_id") < batch_id).join(new.select(*KEY), KEY, "left_semi")
                 .groupBy(*KEY).agg(F.max(F.struct("batch_id", "source", "lang", "tokens", "deleted")).alias("was"))
                 .select(*KEY, "was.*"))
        signed = [rows.where("not deleted").select(*GROUP, F.lit(sign).cast("long").alias("documents"),
                                                   (sign * F.col("tokens")).alias("tokens"))
                  for rows, sign in ((new, 1), (known, -1))]
        deltas = signed[0].unionAll(signed[1]).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        self._write(deltas, "deltas", batch_id)

    def _write(self, rows: DataFrame, part: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{part}/batch_id={batch_id}")

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version."""
        return (self._stored("deltas", DELTAS).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0"))

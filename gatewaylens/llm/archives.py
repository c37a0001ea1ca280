"""Web archives (WARC 1.1) in which equal payloads are stored once.

The headers alone are shuffled by payload digest to pick the record that keeps
each payload; the others become revisit records that refer to it.  Every record
gets fresh headers.  Files are gzip-compressed text, one record after another.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewaylens.llm.staging import staged

END = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, page_id long, record_type string, refers_to string, "
          "payload_digest string, payload_bytes long, url string, payload string")
ROWS_AT_ONCE = 500
RECORDS_PER_FILE = 5_000  # readers take whole files, so their size is bounded


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    def base32(digits: Column) -> Column:
        parts = [F.lpad(F.conv(F.substr(digits, F.lit(5 * i + 1), F.lit(5)), 16, 32), 4, "0") for i in range(8)]
        return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                           "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return F.transform(F.array(F.sha1(payload)), base32)[0]  # as an array element, the hash is computed once


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws(":", page_id, digest))
    cuts = [F.substr(name, F.lit(at), F.lit(n)) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _headers(kind: str, page: str = "page_id") -> list[Column]:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)  # null, and then left out, if the value is

    return [F.lit("WARC/1.1"), line("WARC-Type", F.lit(kind)),
            line("WARC-Record-ID", _record_id(F.col(page), F.col("digest"))),
            line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                            "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            line("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            line("Page-Id", F.col(page).cast("string"))]


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) into the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id keeps the payload and the others revisit it.  A null page is
    an empty payload.  Rows without an id, and rows that repeat the kept one,
    are stored in full.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    heads = staged(pages.where(F.col("page_id").isNotNull() & (F.octet_length("payload") >= least_bytes)).drop("payload"), "heads")
    kept = heads.groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.min("page_id").alias("first_id"))
    revisits = heads.join(kept.where("first_id < kept_id").drop("first_id"), "digest").where("page_id < kept_id")

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload"), F.lit(END + END), F.col("payload"))
    full = (pages.join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
            .withColumn("block", http)
            .select(F.concat_ws(END, *_headers("response"), F.lit("Content-Type: application/http; msgtype=response"),
                                F.concat(F.lit("Content-Length: "), F.octet_length("block")), F.lit(""), "block").alias("value")))
    short = revisits.select(F.concat_ws(
        END, *_headers("revisit"), F.lit(f"WARC-Profile: {IDENTICAL}"),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("kept_id"), F.col("digest"))),
        F.lit("Content-Length: 0"), F.lit(""), F.lit("")).alias("value"))
    (full.unionAll(short).write.option("lineSep", END + END).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an uncompressed archive, in the columns of ``RECORD``."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        digest, size, payload = head["warc-payload-digest"].removeprefix("sha1:"), None, None
        if head["warc-type"] == "response":
            body = block.partition(b"\r\n\r\n")[2]
            size, payload = len(body), body.decode()
            if base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                raise ValueError(f"damaged payload in {head['warc-record-id']}")
        page = head.get("page-id")
        yield (head["warc-record-id"], int(page) if page else None, head["warc-type"],
               head.get("warc-refers-to"), digest, size, head.get("warc-target-uri"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of every archive in a folder, in the columns of ``RECORD``; payloads are checked against their digests."""
    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    rows.append(record)
                    if len(rows) == ROWS_AT_ONCE:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    def frame(rows):
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
        return out.astype({"page_id": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the size and page of the response it refers to."""
    records = records.select("record_id", "page_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    full = records.where("record_type = 'response'")
    targets = (full.groupBy(F.col("record_id").alias("refers_to"))
               .agg(F.max("page_id").alias("original"), F.max("payload_bytes").alias("original_bytes")))
    found = records.where("record_type = 'revisit'").join(targets, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (full.withColumn("refers_to", F.lit(None).cast("long")).select(columns)
            .unionAll(found.withColumn("payload_bytes", F.col("original_bytes"))
                      .withColumn("refers_to", F.col("original")).select(columns)))

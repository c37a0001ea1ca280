"""The gateway's HTTP extract service as a Spark data source.

``spark.read.format("gateway_extract")`` fetches one or more days of spend logs
(JSONL) from the extract service, one input partition per day, so the days are
fetched in parallel by the executors.  Each fetched line becomes a row in the
archive layout (``line_id, file_path, run_id, value``), ready for
:func:`gatewaylens.plans.ingest.load_days`.  Fetch once, archive, then work
from the archive: a second action on this source would fetch again.

Options:

* ``url``: URL template with ``{date}`` (ISO day), e.g.
  ``https://gateway.example/spend/logs?date={date}``.
* ``days``: comma-separated ISO days, or ``start`` and ``end`` (inclusive).
* ``token_env``: name of the executor environment variable holding the bearer
  token (default ``GATEWAY_EXTRACT_TOKEN``); the token is never an option.
* ``timeout``: seconds per request (default 60).
* ``missing``: ``skip`` (default) gives no rows for a day the service does not
  have (HTTP 404 or no file); ``fail`` raises.  Other errors always raise.
* ``run_id``: stored in every row (default null).

:func:`read_extract` also takes the path of a stored copy of the service, on any
file system that Spark reads; see :func:`read_stored_days`.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gatewaylens.schemas import LINE_SCHEMA

LINE_ID_DAY_SHIFT = 32  # line_id = epoch day << 32 | line number within the day


class DayPartition(InputPartition):
    def __init__(self, day: str):
        self.day = day


def _days(options: dict) -> list[str]:
    if options.get("days"):
        return sorted({d.strip() for d in options["days"].split(",") if d.strip()})
    start = dt.date.fromisoformat(options["start"])
    end = dt.date.fromisoformat(options.get("end", options["start"]))
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def _lines_of(stream: Iterable[bytes]) -> Iterator[str]:
    """Decode a byte stream line by line; each line loses its final newline
    only (a carriage return before it is kept)."""
    for raw in stream:
        yield (raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8")


def fetch_day_lines(url: str, token: str | None, timeout: float) -> Iterator[str] | None:
    """The day's lines, streamed without holding the whole day in memory, or
    None when the service has no data for it.  Lines are separated by
    newlines; a final newline ends the last line."""
    request = urllib.request.Request(url)
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as err:
        if err.code == 404:
            return None
        raise

    def remote() -> Iterator[str]:
        with response:
            yield from _lines_of(response)
    return remote()


def split_lines(text: str) -> list[str]:
    """Lines of a whole text, with the same rules as :func:`fetch_day_lines`."""
    return list(_lines_of(io.BytesIO(text.encode("utf-8"))))


class GatewayExtractReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[InputPartition]:
        return [DayPartition(d) for d in _days(self.options)]

    def read(self, partition: DayPartition) -> Iterator[tuple]:
        opts = self.options
        day = dt.date.fromisoformat(partition.day)
        token = os.environ.get(opts.get("token_env", "GATEWAY_EXTRACT_TOKEN"))
        url = opts["url"].replace("{date}", partition.day)
        lines = fetch_day_lines(url, token, float(opts.get("timeout", "60")))
        if lines is None:
            if opts.get("missing", "skip") == "fail":
                raise FileNotFoundError(f"no extract for {partition.day}")
            return
        run_id = int(opts["run_id"]) if opts.get("run_id") else None
        path = f"raw/{day:%Y/%m/%d}/spend_logs_{partition.day}.jsonl"
        base = (day - dt.date(1970, 1, 1)).days << LINE_ID_DAY_SHIFT
        for i, line in enumerate(lines):
            yield (base + i, path, run_id, line)


class GatewayExtractSource(DataSource):
    """``format("gateway_extract")``: days of spend logs from the service."""

    @classmethod
    def name(cls) -> str:
        return "gateway_extract"

    def schema(self) -> str:
        return "line_id BIGINT, file_path STRING, run_id BIGINT, value STRING"

    def reader(self, schema) -> DataSourceReader:
        return GatewayExtractReader(self.options)


def read_extract(spark: SparkSession, url: str, days: Sequence[dt.date | str], **options: str) -> DataFrame:
    """Fetch days of spend logs in the archive layout, from the service or a stored copy of it."""
    wanted = sorted({str(d) for d in days}) or _days(options)
    if urllib.parse.urlparse(url).scheme not in ("http", "https"):
        return read_stored_days(spark, url, wanted, options.get("missing", "skip") == "fail")
    spark.dataSource.register(GatewayExtractSource)
    return spark.read.format("gateway_extract").options(url=url, days=",".join(wanted), **options).load()


def read_stored_days(spark: SparkSession, template: str, days: Sequence[str], fail_on_missing: bool = False) -> DataFrame:
    """Days of spend logs stored as text, one file or folder of files per day.

    ``template`` is a path with ``{date}`` in it, on storage that all executors
    share, and may be gzipped.  Large plain files are split by byte range, so one
    day is read by several tasks.  Lines are numbered within their day, files in
    name order: the lines of each split are counted first, and those before it are
    added to each line's place in its split.  The counts, one row per split, go to
    every task, so the lines themselves are never shuffled.
    """
    before, after = template.split("{date}")
    pattern = re.escape(before.rsplit("/", 1)[-1]) + r"(\d{4}-\d{2}-\d{2})" + re.escape(after.split("/", 1)[0])
    paths = f"{before}{{{','.join(days)}}}{after}"

    def day_of(path: Column) -> Column:
        return F.regexp_extract(path, pattern, 1).cast("date")

    def load(file_format: str) -> DataFrame | None:
        try:
            return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").format(file_format).load(paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    if fail_on_missing:
        files = load("binaryFile")
        held = set() if files is None else {str(r[0]) for r in files.select(day_of(F.col("path"))).distinct().collect()}
        if missing := sorted(set(days) - held):
            raise FileNotFoundError(f"no extract for {', '.join(missing)}")
    text = load("text")
    if text is None:
        return spark.createDataFrame([], LINE_SCHEMA)
    split = ["day", "file", "block"]
    lines = text.select("value", day_of(F.col("_metadata.file_path")).alias("day"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    earlier = Window.partitionBy("day").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy(*split).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(*split, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    base = F.expr(f"shiftleft(cast(datediff(day, date'1970-01-01') as bigint), {LINE_ID_DAY_SHIFT})")
    return lines.join(F.broadcast(starts), split).select(
        (base + F.col("before") + F.col("place") - F.col("first")).alias("line_id"),
        F.date_format("day", "'raw/'yyyy/MM/dd'/spend_logs_'yyyy-MM-dd'.jsonl'").alias("file_path"),
        F.lit(None).cast("bigint").alias("run_id"), "value")

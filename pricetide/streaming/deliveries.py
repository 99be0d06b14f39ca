"""Streams over the catalog of delivered files, with tables that count every batch once.

The loader appends each delivery to the catalog (``feed_files``) and its lines to
``feed_rows``. A stream takes new catalog entries in the order in which they were appended,
and each micro-batch reads the lines of its own files only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clean import drop_invalid_rows, typed_lines
from ..settings import RunSettings
from ..sinks.store import try_read_parquet
from ..sources.feed import file_lines

CATALOG_SCHEMA = "file_id BIGINT, file_name STRING, folder STRING, file_date DATE, byte_size BIGINT, header STRING, landed_at TIMESTAMP"


@dataclass
class BatchTables:
    """Tables that a stream writes batch by batch under ``root``.

    All tables of a batch are written first and then committed together by one marker. A batch
    that is repeated after a failure finds its marker and is left out, or writes anew what its
    unfinished attempt left without one.
    """

    spark: SparkSession
    root: str

    def _commits(self) -> DataFrame | None:
        return try_read_parquet(self.spark, f"{self.root}/commits")

    def last(self) -> Row | None:
        """The newest commit: batch, attempt and note."""
        commits = self._commits()
        return None if commits is None else commits.orderBy(F.col("batch").desc()).first()

    def commit(self, batch: int, tables: dict[str, DataFrame], note: str | None = None) -> None:
        attempt = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)}).write.parquet(f"{self.root}/{name}/{batch}-{attempt}")
        marker = self.spark.createDataFrame([(batch, attempt, note)], "batch BIGINT, attempt STRING, note STRING")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def latest(self, name: str) -> DataFrame | None:
        """The table as the newest committed batch left it."""
        last = self.last()
        return None if last is None else self.spark.read.parquet(f"{self.root}/{name}/{last['batch']}-{last['attempt']}").drop("batch", "attempt")

    def every(self, name: str) -> DataFrame | None:
        """The rows that all committed batches wrote."""
        commits = self._commits()
        if commits is None:
            return None
        rows = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/{name}")
        return rows.join(commits.select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def valid_lines(files: DataFrame, feed_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Typed, valid lines of the files that are large enough, with each file's other columns."""
    usable = files.where(F.col("byte_size") >= settings.min_file_bytes)
    lines = typed_lines(file_lines(feed_rows, usable, unique=False), extra_time_formats=settings.extra_time_formats)
    return drop_invalid_rows(lines).join(usable.drop("file_date", "folder", "file_name", "byte_size", "header"), "file_id")


def start_delivery_stream(
    spark: SparkSession,
    catalog_path: str,
    checkpoint: str,
    tables: BatchTables,
    update: Callable[[DataFrame, int], None],
    entries_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Call ``update(files, batch)`` for each batch of new catalog entries; returns the running query.

    ``entries_per_batch`` limits the catalog's data files in a batch. ``available_now`` stops
    the stream when it has caught up. A restart from ``checkpoint`` goes on after the last batch.
    """

    def run_batch(files: DataFrame, batch: int) -> None:
        last = tables.last()
        if last is None or last["batch"] < batch:
            update(files, batch)

    catalog = spark.readStream.schema(CATALOG_SCHEMA).option("maxFilesPerTrigger", entries_per_batch).parquet(catalog_path)
    writer = catalog.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Enriching price rows as they are appended to the stored table.

A stream-static join: the stored table is read as a stream of parquet files, the plant
dimension is built once and broadcast (behind its size check). The parquet file sink
with a checkpoint commits each micro-batch exactly once, so a restart never redoes rows
already written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import publish_enriched
from ..sinks.store import CLEAN_SCHEMA


def price_table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored price table as a stream; ``path`` may be a directory or a single file."""
    reader = spark.readStream.schema(CLEAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = path.rstrip("/")
    if os.path.splitext(base)[1]:
        parent, name = base.rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(base)


def start_enrich_stream(spark: SparkSession, prices_path: str, dim: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True):
    side = dim
    enriched = publish_enriched(price_table_stream(spark, prices_path), side, display=False)
    writer = enriched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

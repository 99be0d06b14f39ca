"""Running per-day coverage of landed files, kept up to date as files land.

State is one row per delivered copy (folder, file name, landing time, size, lines);
a re-delivered copy of the same folder and file name replaces the earlier copy's
contribution. State and the per-day sink table are versioned tables, so a replayed
batch rewrites the same result.
"""

from __future__ import annotations

from ..functions.materialize import materialize
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.store import VersionedTable
from ..sources.landing import file_identity
from .ingest import landed_file_stream

STATE_SCHEMA = "path STRING, folder STRING, file_name STRING, file_date DATE, byte_size BIGINT, landed_at TIMESTAMP, lines BIGINT"


def delivered_copies(spark: SparkSession, files: list, landing_root: str) -> DataFrame:
    """One row per file of a batch with its data-line count."""
    listing = spark.createDataFrame(
        [(f["path"], f["byte_size"], f["landed_at"]) for f in files], "path STRING, byte_size BIGINT, landed_at TIMESTAMP"
    )
    lines = count_data_lines(spark, [f["path"] for f in files])
    return listing.join(lines, "path", "left").select(
        "path", *file_identity(F.col("path"), landing_root), "byte_size", "landed_at",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def count_data_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Data lines per file: non-empty lines after the header line (no parsing needed)."""
    if not paths:
        return spark.createDataFrame([], "path STRING, lines BIGINT")
    text = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), "value")
    return text.where(F.col("value") != "").groupBy("path").agg((F.count(F.lit(1)) - 1).alias("lines"))


def latest_copies(state: DataFrame) -> DataFrame:
    latest = Window.partitionBy("folder", "file_name").orderBy(F.col("landed_at").desc(), F.col("path").desc())
    return state.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


def coverage_by_day(state: DataFrame, min_bytes: int = 301) -> DataFrame:
    admitted = latest_copies(state).where((F.col("byte_size") >= min_bytes) & (F.col("lines") > 0))
    return admitted.groupBy(F.col("file_date").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines")
    )


def start_coverage_stream(spark: SparkSession, landing_root: str, state_root: str, sink_root: str, checkpoint: str,
                          files_per_batch: int = 1, min_bytes: int = 301):
    state_table = VersionedTable(spark, state_root)
    sink_table = VersionedTable(spark, sink_root)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.collect()
        new = delivered_copies(spark, files, landing_root)
        old = state_table.read()
        merged = new if old is None else old.select(new.columns).unionByName(new)
        merged = materialize(merged.dropDuplicates(["path"]))
        state_table.write(merged.coalesce(1))
        sink_table.write(coverage_by_day(merged, min_bytes).coalesce(1))

    return (
        landed_file_stream(spark, landing_root, files_per_batch)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

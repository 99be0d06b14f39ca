"""Global row positions, and dealing rows by key, without funnelling a table through one task."""

from __future__ import annotations

from .materialize import materialize
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int | None) -> int | None:
    """Tasks for shuffling about ``rows`` rows, or None if the session's number of partitions will do."""
    tasks = -(-(rows or 0) // ROWS_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def deal_by_key(df: DataFrame, key: tuple[str, ...], rows: int | None = None) -> DataFrame:
    """Bring rows of one key together, in as many tasks as a frame of about ``rows`` rows needs.

    Up to the session's number of shuffle partitions that number is used. A larger frame gets
    more, so that what a task sorts stays the same size.
    """
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(tasks, *key) if tasks else df.repartition(*key)


def number_rows(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position following ``order`` over the whole frame.

    The frame is range-partitioned and sorted by ``order`` (a distributed sort), frozen
    with a reliable checkpoint so that positions are computed from one fixed copy, then
    every row gets its partition's offset plus its rank inside the partition. Only the
    per-partition counts (one row per partition) are combined in a single place.
    """
    ordered = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    parts = parts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset", "_first")
    return (
        ordered.join(F.broadcast(parts), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mono", "_offset", "_first")
    )

"""Run metadata: ordered label/value pairs, updated in place by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_text
from .store import VersionedTable

META_SCHEMA = "pos BIGINT, label STRING, value STRING"


def read_ordered_pairs(spark: SparkSession, path: str) -> DataFrame:
    """A label/value table in stored order, numbered ``pos`` 1, 2, ... (file, then row order)."""
    raw = spark.read.parquet(path).select(
        "label", "value", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i")
    )
    return raw.select(
        F.row_number().over(Window.orderBy("_f", "_i")).cast("bigint").alias("pos"), "label", "value"
    )


def upsert_metadata(meta: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """For each new pair, update the first row whose stripped label matches, else append it.

    Other rows, later repeats of a label and blank labels stay as they are. The table is
    a handful of rows; the update is still expressed as joins so it runs where the data is.
    """
    spark = meta.sparkSession
    new = spark.createDataFrame(
        [(i, label, value) for i, (label, value) in enumerate(pairs)], "ord INT, new_label STRING, new_value STRING"
    )
    keyed = meta.withColumn("_key", strip_text("label")).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_key").orderBy("pos"))
    )
    updated = keyed.join(
        F.broadcast(new), (keyed["_key"] == new["new_label"]) & (keyed["_r"] == 1), "left"
    ).select("pos", "label", F.coalesce("new_value", "value").alias("value"))
    unmatched = new.join(keyed.select("_key").distinct(), new["new_label"] == F.col("_key"), "left_anti")
    top = meta.agg(F.coalesce(F.max("pos"), F.lit(0)).alias("_top")).first()["_top"]
    appended = unmatched.select(
        (F.lit(top) + F.row_number().over(Window.orderBy("ord"))).cast("bigint").alias("pos"),
        F.col("new_label").alias("label"),
        F.col("new_value").alias("value"),
    )
    return updated.unionByName(appended)


class MetadataTable:
    """The run metadata as a versioned table, seeded from an existing label/value table."""

    def __init__(self, spark: SparkSession, root: str, seed_path: str | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.seed_path = seed_path

    def read(self) -> DataFrame:
        current = self.table.read()
        if current is not None:
            return current.select("pos", "label", "value")
        if self.seed_path:
            return read_ordered_pairs(self.spark, self.seed_path)
        return self.spark.createDataFrame([], META_SCHEMA)

    def upsert(self, pairs: list[tuple[str, str]]) -> DataFrame:
        """Apply the pairs and make the result the current version."""
        result = upsert_metadata(self.read(), pairs)
        self.table.write(result.coalesce(1))
        return self.table.read()

"""Inputs, and intermediate tables that every executor can read again."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(column: str = "text") -> F.Column:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def fresh_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` is called that."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


# Whether Spark deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run.

    A written table cuts the lineage: when an executor is lost, its tasks reread the files.
    ``drop`` deletes a table that this workspace wrote once nothing needs it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        root = spark.conf.get("spark.checkpoint.dir", None) or spark._jsc.sc().getCheckpointDir().get()
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self.tables: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back.

        The shuffle files behind it are deleted at once, not whenever memory is next cleaned up.
        """
        if name in self.tables:
            raise ValueError(f"table {name} is already written")
        self.tables.add(name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables written here earlier in this run."""
        for name in names:
            self.tables.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

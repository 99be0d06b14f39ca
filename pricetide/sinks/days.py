"""A table whose days are replaced one by one.

Each update writes only the days it changes, into a folder of its own. A small catalog names
the folder of every day, and becomes current as a whole when its commit marker is written. So
readers see the table before an update or after it, and days without changes stay where they are.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import VersionedTable

CATALOG_SCHEMA = "day DATE, version STRING, rows BIGINT, mark BIGINT"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredDay:
    """Where a day's rows are, how many there are, and the mark its writer left."""

    version: str
    rows: int
    mark: int | None


@dataclass
class DayTable:
    """Rows with a ``day`` column (null allowed), replaced by day under ``root``."""

    spark: SparkSession
    root: str
    catalog: VersionedTable = field(init=False, repr=False)

    def __post_init__(self):
        self.catalog = VersionedTable(self.spark, f"{self.root}/catalog")

    def days(self) -> dict[date | None, StoredDay]:
        """The stored days; one small entry each, however many rows they have."""
        current = self.catalog.read()
        return {} if current is None else {r["day"]: StoredDay(r["version"], r["rows"], r["mark"]) for r in current.collect()}

    def read(self) -> DataFrame | None:
        """All rows of the current version, or null while the table is empty."""
        folders = [f"{self.root}/data/version={kept.version}/day={day or NULL_FOLDER}" for day, kept in self.days().items()]
        if not folders:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/data").parquet(*folders)
        return rows.withColumn("day", F.col("day").cast("date")).drop("version")

    def replace(self, rows: DataFrame, marks: dict[date | None, int | None]) -> None:
        """Put ``rows`` in place of the days in ``marks``; a day without rows leaves the table.

        The rows of a large day are written by several tasks, small days share one.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/version={version}"
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
        kept = {day: entry for day, entry in self.days().items() if day not in marks}
        written = self.spark.read.schema(rows.schema).parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("rows")).collect()
        for entry in written:
            if entry["day"] not in marks:
                raise ValueError(f"rows of {entry['day']} are not among the replaced days")
            kept[entry["day"]] = StoredDay(version, entry["rows"], marks[entry["day"]])
        catalog = [(day, entry.version, entry.rows, entry.mark) for day, entry in kept.items()]
        self.catalog.write(self.spark.createDataFrame(catalog, CATALOG_SCHEMA).coalesce(1))

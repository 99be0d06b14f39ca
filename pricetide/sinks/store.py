"""Where the jobs keep their tables.

* ``PriceStore``: the append-only price table. It may start from a read-only snapshot
  (the table as earlier runs left it); every append writes a new ``batch=/attempt=``
  folder, partitioned by interval date, and never rewrites or deletes files. Callers
  anti-join against everything stored, earlier attempts of the same batch included, so
  a rerun or a replayed batch adds only what is missing and never duplicates a key.
* ``VersionedTable``: a derived table replaced as a whole (published prices, reports,
  metadata). Each write goes to a new version directory; a commit marker written after
  the data makes it current, so readers keep seeing the old version until the new one
  is complete, and a version may be derived from the current one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.materialize import shared_folder
from ..functions.ordering import tasks_for
from ..functions.time import ntz_literal

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("time_interval", T.TimestampNTZType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("commodity_type", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("marginal_price", T.DoubleType()),
        T.StructField("is_battery", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("ingested_at_utc", T.StringType()),
    ]
)


def new_workspace(spark: SparkSession, name: str = "runs") -> str:
    """A fresh folder for one run's tables inside the shared checkpoint folder."""
    return f"{shared_folder(spark)}/pricetide/{name}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def try_read_parquet(spark: SparkSession, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def conform_clean(df: DataFrame) -> DataFrame:
    """Project onto the clean schema, casting each column to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


@dataclass
class PriceStore:
    """The stored price table: an optional snapshot plus appended batches under ``root``."""

    spark: SparkSession
    root: str
    snapshot: str | None = None
    last_attempt: tuple[str, str] | None = field(default=None, repr=False)

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def read(self, between: tuple[datetime, datetime] | None = None) -> DataFrame:
        """All stored rows, or those from the first to the second time, both inclusive.

        A time range prunes the date folders of appended rows and the snapshot's row groups.
        """
        within = F.lit(True)
        if between is not None:
            within = F.col("time_interval").between(*map(ntz_literal, between))
        parts = []
        if self.snapshot:
            parts.append(conform_clean(self.spark.read.parquet(self.snapshot).where(within)))
        appended = try_read_parquet(self.spark, self.batches_path, basePath=self.batches_path)
        if appended is not None:
            if between is not None:
                within = within & F.col("interval_date").between(*(F.lit(t.date()) for t in between))
            parts.append(conform_clean(appended.where(within)))
        if not parts:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_batches(self) -> DataFrame:
        appended = try_read_parquet(self.spark, self.batches_path, basePath=self.batches_path)
        if appended is None:
            schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])
            return self.spark.createDataFrame([], schema)
        return appended.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields],
            F.col("batch").cast("string"),
            F.col("attempt").cast("string"),
        )

    def append(self, rows: DataFrame, batch: str, expected: int | None = None) -> int:
        """Append ``rows`` as a new attempt of batch ``batch``; returns the rows written.

        Rows are range-partitioned by interval so each task writes few date folders; many rows,
        at most ``expected``, are spread over more tasks, which sort them by day. The
        count comes from the written files' footers. No rows means no data file.
        """
        attempt = f"a{time.strftime('%Y%m%dT%H%M%S')}{uuid.uuid4().hex[:6]}"
        self.last_attempt = (batch, attempt)
        out = (
            conform_clean(rows)
            .withColumn("batch", F.lit(batch))
            .withColumn("attempt", F.lit(attempt))
            .withColumn("interval_date", F.to_date("time_interval"))
        )
        tasks = tasks_for(self.spark, expected)
        out = out.repartitionByRange(*([tasks] if tasks else []), "time_interval")
        out.write.mode("append").partitionBy("batch", "attempt", "interval_date").parquet(self.batches_path)
        written = try_read_parquet(self.spark, self.attempt_path(batch, attempt))
        return 0 if written is None else written.count()

    def attempt_path(self, batch: str, attempt: str) -> str:
        return f"{self.batches_path}/batch={batch}/attempt={attempt}"

    def read_attempt(self, batch: str, attempt: str) -> DataFrame:
        rows = try_read_parquet(self.spark, self.attempt_path(batch, attempt))
        return self.spark.createDataFrame([], CLEAN_SCHEMA) if rows is None else conform_clean(rows)


@dataclass
class VersionedTable:
    """A table replaced as a whole; the newest committed version is the current one."""

    spark: SparkSession
    root: str
    _last: str | None = field(default=None, repr=False)

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self) -> str | None:
        commits = try_read_parquet(self.spark, self.commits_path)
        if commits is None:
            return None
        row = commits.agg(F.max(F.col("version").cast("string")).alias("v")).first()
        return row["v"] if row else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def write(self, df: DataFrame, sort_within: list | None = None) -> str:
        """Write a new version, then commit it. The old version stays readable meanwhile."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        marker = self.spark.createDataFrame([(time.time_ns(),)], "committed_ns BIGINT")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/version={version}")
        self._last = version
        return version


"""The publish stage: re-enrich the whole price history and write it with its reports."""

from __future__ import annotations

from ..functions.materialize import materialize
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.export import sanitize_for_export
from ..operators.enrich import internal_names, publish_columns, publish_enriched, unmatched_resources, unmatched_top
from ..operators.reference import load_dimension
from ..settings import PUBLISHED_COLUMNS, RunSettings
from ..sinks.metadata import MetadataTable
from ..sinks.store import PriceStore, VersionedTable


@dataclass
class PublishResult:
    published: DataFrame
    unmatched: DataFrame
    dimension: DataFrame
    counts: dict = field(default_factory=dict)
    top_unmatched: list = field(default_factory=list)


class Outputs:
    """Locations of the derived tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.published = VersionedTable(spark, f"{root}/published")
        self.unmatched = VersionedTable(spark, f"{root}/unmatched")
        self.exports = f"{root}/exports"


def publish_run(
    spark: SparkSession,
    store: PriceStore,
    sheet_rows: DataFrame,
    metadata: MetadataTable | None,
    outputs: Outputs,
    settings: RunSettings,
) -> PublishResult:
    """Enrich every stored row, overwrite the published table, write the unmatched report,
    stamp the metadata. The published table is written as a new version, so the job never
    overwrites what it reads.
    """
    dim = materialize(load_dimension(sheet_rows, settings))
    dim_rows = dim.count()
    prices = store.read()
    loaded = prices.count()
    published = publish_enriched(prices, dim, display=True)
    outputs.published.write(published)
    current = internal_names(outputs.published.read())
    prepared = current.count()
    unmatched = unmatched_resources(current)
    outputs.unmatched.write(unmatched.orderBy("resource_name"))
    report = outputs.unmatched.read()
    unmatched_count = report.count()
    top = [r["resource_name"] for r in unmatched_top(report, settings.unmatched_log_limit).collect()]
    if metadata is not None:
        metadata.upsert(
            [
                ("data_prep_last_updated_utc", settings.ingested_at_text),
                ("data_prep_last_updated_pht", settings.market_time_text),
                ("data_prep_rows", str(prepared)),
                ("data_prep_unmatched_resources", str(unmatched_count)),
                ("reference_gsheet_id", settings.reference_id),
            ]
        )
    counts = {"loaded": loaded, "dimension": dim_rows, "prepared": prepared, "unmatched": unmatched_count}
    return PublishResult(current, report, dim, counts, top)


# A file with quoted line breaks is read by one task, so the export starts a new file after so many rows.
EXPORT_ROWS_PER_FILE = 500_000


def export_csv(published: DataFrame, path: str) -> bool:
    """Write the published table as a folder of CSV files, each with a header line.

    Text is written as is (no trimming); quotes are doubled so commas, quotes and line
    breaks survive. Returns False (and writes nothing) for an empty table.
    """
    if published.isEmpty():
        return False
    snake = internal_names(published).select(*PUBLISHED_COLUMNS)
    out = publish_columns(sanitize_for_export(snake), display=True)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", EXPORT_ROWS_PER_FILE)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    return True


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with every field as text; empty fields are empty text."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return internal_names(raw).select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in PUBLISHED_COLUMNS])

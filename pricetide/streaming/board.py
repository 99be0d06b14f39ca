"""A live board of the latest price of every resource and commodity.

The board is its own state: a new line replaces a board row if its interval is later, or if
it is the same and its file landed later. How files are batched makes no difference, as the
first line in that order wins whichever batch it comes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.materialize import materialize
from ..settings import RunSettings
from .deliveries import BatchTables, start_delivery_stream, valid_lines

BOARD_KEY = ("resource_name", "commodity_type")
BOARD_COLUMNS = ("time_interval", "landed_at", "file_id", "region_name", "line_no", "marginal_price")


def latest_prices(lines: DataFrame) -> DataFrame:
    """The winning line per resource and commodity.

    Latest interval first, then the file that landed last; within a file the smallest region
    (null last) and the earliest line, as in cleaning.
    """
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time_interval"))
    order = [age.alias("a"), (-F.unix_micros("landed_at")).alias("b"), (-F.col("file_id")).alias("c"), F.isnull("region_name").alias("d"), F.col("region_name").alias("e"), F.col("line_no").alias("f")]
    first = F.min(F.struct(*order, F.struct(*BOARD_COLUMNS).alias("row"))).alias("first")
    return lines.groupBy(*BOARD_KEY).agg(first).select(*BOARD_KEY, "first.row.*")


def start_board_stream(spark: SparkSession, catalog_path: str, feed_rows: DataFrame, tables: BatchTables, checkpoint: str,
                       settings: RunSettings, entries_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the table ``board`` of ``tables`` up to date as files land."""

    def update(files: DataFrame, batch: int) -> None:
        lines = valid_lines(materialize(files), feed_rows, settings).select(*BOARD_KEY, *BOARD_COLUMNS)
        board = tables.latest("board")
        tables.commit(batch, {"board": latest_prices(lines if board is None else lines.unionByName(board))})

    return start_delivery_stream(spark, catalog_path, checkpoint, tables, update, entries_per_batch, available_now)


def read_board(tables: BatchTables) -> DataFrame | None:
    """The current board, or null before the first batch."""
    board = tables.latest("board")
    return None if board is None else board.select(*BOARD_KEY, "time_interval", "region_name", "marginal_price", "file_id")

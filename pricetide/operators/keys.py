"""Price keys of the stored table and the insert-only comparison with new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import deal_by_key, tasks_for
from ..functions.text import is_blank, strip_text
from ..functions.time import truncate_to_second
from ..settings import PRICE_KEY


def drop_blank_keys(stored: DataFrame) -> DataFrame:
    """Stored rows with a time and a non-blank resource and commodity; values unchanged."""
    return stored.where(
        F.col("time_interval").isNotNull() & ~is_blank("resource_name") & ~is_blank("commodity_type")
    )


def blank_keys(stored: DataFrame) -> DataFrame:
    """The stored rows that ``drop_blank_keys`` leaves out."""
    return stored.where(F.col("time_interval").isNull() | is_blank("resource_name") | is_blank("commodity_type"))


def stored_key_columns(stored: DataFrame, strip_commodity: bool = True) -> DataFrame:
    """Key of each complete stored row: time cut to the second, name stripped.

    The key report strips the commodity too; the insert-only comparison keeps the stored
    commodity as written, so a row appended with an unusual commodity spelling matches
    itself on the next run and is never appended twice.
    """
    commodity = strip_text("commodity_type") if strip_commodity else F.col("commodity_type")
    return drop_blank_keys(stored).select(
        truncate_to_second("time_interval").alias("time_interval"),
        strip_text("resource_name").alias("resource_name"),
        commodity.alias("commodity_type"),
        "marginal_price",
    )


def existing_keys(stored: DataFrame) -> DataFrame:
    return stored_key_columns(stored).select(*PRICE_KEY).distinct()


def latest_interval(stored: DataFrame) -> DataFrame:
    """Greatest stored interval among complete keys (null when there are none)."""
    return drop_blank_keys(stored).agg(F.max("time_interval").alias("latest"))


def new_rows_anti_join(new: DataFrame, stored: DataFrame, expected: int | None = None) -> DataFrame:
    """New rows whose key is not stored (case-sensitive, insert-only).

    No ``distinct`` on the stored keys: the anti-join only probes for existence. Many new rows,
    ``expected`` of them, are compared in more tasks, so that each sorts no more than it can hold.
    """
    if tasks_for(new.sparkSession, expected):
        new = deal_by_key(new, PRICE_KEY, expected)
    keys = stored_key_columns(stored, strip_commodity=False).select(*PRICE_KEY)
    return new.join(keys, list(PRICE_KEY), "left_anti").select(*new.columns)


def price_revisions(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Per key and distinct stored price: the feed price where it differs from the stored one.

    Only the differing prices are made distinct, as there are far fewer of them than stored rows.
    """
    old = stored_key_columns(stored).select(*PRICE_KEY, F.col("marginal_price").alias("stored_price"))
    new = clean.select(*PRICE_KEY, F.col("marginal_price").alias("new_price"))
    return old.join(new, list(PRICE_KEY)).where(~F.col("stored_price").eqNullSafe(F.col("new_price"))).distinct()

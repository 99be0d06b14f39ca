"""Attaching plant attributes to price rows and shaping the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, resource_key, strip_text
from ..functions.time import parse_interval
from ..settings import ATTRIBUTES, DISPLAY_NAMES, PUBLISHED_COLUMNS


def enrich_left_join(prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Every price row with the attributes of its resource, or nulls without a match.

    The match key is computed from the price row's own name, whose spelling stays.
    """
    side = dim.select("resource_key", *ATTRIBUTES)
    keyed = prices.withColumn("resource_key", resource_key("resource_name"))
    return keyed.join(side, "resource_key", "left")


def fill_blank_attributes(df: DataFrame) -> DataFrame:
    return df.fillna("", subset=[c for c in ATTRIBUTES if c in df.columns])


STALE_BEFORE_JOIN = ATTRIBUTES
STALE_AFTER_JOIN = ("resource_type", "is_battery", "resource_key")


def drop_stale_columns(df: DataFrame, names=STALE_BEFORE_JOIN + STALE_AFTER_JOIN) -> DataFrame:
    """Drop old attribute and helper columns that are present; absent names are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in names if c in present])


def publish_columns(df: DataFrame, display: bool = True) -> DataFrame:
    """Published columns first (display headers if asked), then the rest in input order."""
    first = [c for c in PUBLISHED_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in PUBLISHED_COLUMNS]
    out = [F.col(c).alias(DISPLAY_NAMES.get(c, c) if display else c) for c in first]
    return df.select(*out, *rest)


def internal_names(df: DataFrame) -> DataFrame:
    """Rename display headers back to their internal snake-case names."""
    back = {v: k for k, v in DISPLAY_NAMES.items()}
    return df.select([F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])


def publish_enriched(prices: DataFrame, dim: DataFrame, display: bool = False) -> DataFrame:
    """Re-enrich price rows: stripped name, dimension attributes or empty text, published layout."""
    stripped = drop_stale_columns(prices, STALE_BEFORE_JOIN).withColumn("resource_name", strip_text("resource_name"))
    joined = fill_blank_attributes(enrich_left_join(stripped, dim))
    return publish_columns(drop_stale_columns(joined, STALE_AFTER_JOIN), display=display)


def incomplete(attrs=ATTRIBUTES) -> Column:
    """True when any plant attribute is empty after stripping."""
    flag = F.lit(False)
    for c in attrs:
        flag = flag | is_blank(c)
    return flag


def incomplete_rows(published: DataFrame) -> DataFrame:
    return published.where(incomplete())


def unmatched_resources(published: DataFrame) -> DataFrame:
    """Distinct names of published rows missing any attribute (matched but incomplete included)."""
    return incomplete_rows(published).select("resource_name").distinct()


def unmatched_top(unmatched: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` unmatched names in code-point order, ranked 1..limit."""
    top = unmatched.orderBy("resource_name").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("resource_name")).cast("int").alias("rank"), "resource_name"
    )


def published_order(time_text: str = "time_interval") -> list[Column]:
    """Order of published rows: parsed time (unreadable last), region, commodity, resource."""
    return [
        parse_interval(time_text).asc_nulls_last(),
        F.col("region_name").asc_nulls_last(),
        F.col("commodity_type").asc_nulls_last(),
        F.col("resource_name").asc_nulls_last(),
    ]



def unpriced_resources(dim: DataFrame, prices: DataFrame) -> DataFrame:
    """Reference resources whose key matches no stored price row."""
    keys = prices.select(resource_key("resource_name").alias("resource_key"))
    return dim.join(keys, "resource_key", "left_anti").select("resource_key", "resource_name")

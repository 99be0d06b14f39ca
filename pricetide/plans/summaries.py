"""Trailing market figures from stored day summaries.

A day, region and commodity is summed up once: its number of prices, a sketch of its distinct
resources and a sketch of its prices. Sketches merge, so the figures of a month come from
thirty summaries a group, without reading a price again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.analytics import day_of
from ..sinks.days import DayTable

GROUP = ("region_name", "commodity_type")
# About 1.6% standard error for resources and 0.3% of the ranks for prices.
RESOURCE_SKETCH_BITS = 12
PRICE_SKETCH_SIZE = 1000


def day_summaries(prices: DataFrame) -> DataFrame:
    """One summary per day, region and commodity of the prices; those without a region are left out."""
    return prices.where(F.col("region_name").isNotNull()).groupBy(day_of().alias("day"), *GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("resource_name", RESOURCE_SKETCH_BITS).alias("resources"),
        F.kll_sketch_agg_double("marginal_price", PRICE_SKETCH_SIZE).alias("prices"),
    )


def renew_summaries(table: DayTable, prices: DataFrame, days: list[date] | None = None) -> None:
    """Sum up the given days again after late or revised prices; without days, all days of ``prices``."""
    if days is None:
        days = [row["day"] for row in prices.select(day_of().alias("day")).distinct().collect()]
    table.replace(day_summaries(prices.where(day_of().isin(days))), dict.fromkeys(days))


def trailing_summary(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Figures of the ``days`` days up to each day on which a group has prices."""
    present = summaries.select("day", *GROUP)
    reached = F.sequence("day", F.date_add("day", days - 1))
    merged = (
        summaries.withColumn("day", F.explode(reached))
        .join(present, ["day", *GROUP], "left_semi")
        .groupBy(*GROUP, "day")
        .agg(F.sum("rows").alias("rows"), F.hll_union_agg("resources").alias("resources"), F.kll_merge_agg_double("prices").alias("prices"))
    )
    quantile = lambda rank: F.kll_sketch_get_quantile_double("prices", F.lit(rank))
    return merged.select(*GROUP, "day", "rows", F.hll_sketch_estimate("resources").alias("resources"), quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))

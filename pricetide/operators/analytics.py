"""Dashboard aggregates over cleaned prices.

All of them aggregate with map-side combining first, so a resource or group holding a
large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..functions.text import resource_key
from ..functions.time import hour_start


def day_of(c: str = "time_interval") -> Column:
    """Market day of an interval."""
    return F.to_date(c)


def daily_price_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy(day_of().alias("day"), "region_name", "commodity_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("marginal_price").alias("min_price"),
        F.max("marginal_price").alias("max_price"),
        F.avg("marginal_price").alias("mean_price"),
    )


def hourly_price_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region_name", "commodity_type", F.hour("time_interval").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("marginal_price").alias("mean_price")
    )


def battery_share(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(day_of().alias("day"), "region_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_battery").cast("long")).alias("battery_rows"))
        .withColumn("share", F.col("battery_rows") / F.col("rows"))
    )


def approx_distinct_resources(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct resources per day from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return clean.groupBy(day_of().alias("day")).agg(F.approx_count_distinct("resource_name", rsd).alias("resources"))


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily p50/p90/p99 per region and commodity from mergeable quantile sketches."""
    q = F.percentile_approx("marginal_price", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(day_of().alias("day"), "region_name", "commodity_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("day", "region_name", "commodity_type", "rows",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def resource_activity(clean: DataFrame) -> DataFrame:
    return clean.groupBy("resource_name").agg(
        F.min("time_interval").alias("first_interval"),
        F.max("time_interval").alias("last_interval"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("commodity_type").alias("commodities"),
        F.max("is_battery").alias("is_battery"),
    )


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, ranked 1..k.

    Two phases: the top ``k`` of each (group, salt) bucket first, then the top ``k``
    among those ``k * salt_buckets`` candidates, so a huge group is cut down in many tasks
    before one task ranks it. Exact: every global top-k row is in its bucket's top k.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_price_intervals(clean: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("marginal_price").desc(), F.col("time_interval").asc(), F.col("resource_name").asc()]
    priced = clean.where(F.col("region_name").isNotNull()).select("region_name", "commodity_type", "time_interval", "resource_name", "marginal_price")
    return top_per_group(priced, ["region_name", "commodity_type"], order, k).select(
        "region_name", "commodity_type", "rank", "time_interval", "resource_name", "marginal_price"
    )


def exact_group_median(df: DataFrame, group: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    A quantile sketch brackets the middle ranks in [lo, hi]; only the distinct values
    inside the bracket (with their counts) are ranked exactly, so a group is never
    collected whole. The bracket width in ranks is about ``4 n / accuracy``.
    """
    eps = 4.0 / accuracy
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(*group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    stats = materialize(stats)
    with_b = df.select(*group, value).join(stats, group)
    # One pass: values below the bracket collapse into one counted row per group, values
    # inside it are counted per distinct value, values above it are dropped.
    below_flag = F.col(value) < F.col("_lo")
    buckets = (
        with_b.where(F.col(value) <= F.col("_hi"))
        .groupBy(*group, below_flag.alias("_is_below"), F.when(~below_flag, F.col(value)).alias(value))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    below = buckets.where("_is_below").select(*group, F.col("_c").alias("_below"))
    band = (
        buckets.where(~F.col("_is_below")).drop("_is_below")
        .join(stats.select(*group, "_n"), group)
        .join(below, group, "left")
        .fillna(0, subset=["_below"])
    )
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.withColumn("_upto", F.col("_below") + F.sum("_c").over(w)).withColumn(
        "_from", F.col("_upto") - F.col("_c") + 1
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    picks = ranked.select(
        *group,
        F.when((F.col("_from") <= k1) & (k1 <= F.col("_upto")), F.col(value)).alias("_v1"),
        F.when((F.col("_from") <= k2) & (k2 <= F.col("_upto")), F.col(value)).alias("_v2"),
    )
    return picks.groupBy(*group).agg(((F.max("_v1") + F.max("_v2")) / 2).alias("median"))


def price_spikes(clean: DataFrame, k: float = 3.0) -> DataFrame:
    """Prices above ``k`` times the day's median for their region and commodity."""
    priced = clean.where(F.col("region_name").isNotNull()).withColumn("day", day_of())
    group = ["day", "region_name", "commodity_type"]
    # Written first, a few medians are known to be few, and the prices need no shuffle to meet them.
    medians = materialize(exact_group_median(priced, group, "marginal_price").withColumnRenamed("median", "day_median"))
    return (
        priced.join(medians, group)
        .where((F.col("day_median") > 0) & (F.col("marginal_price") > F.lit(k) * F.col("day_median")))
        .select(
            "time_interval", "resource_name", "commodity_type", "region_name", "marginal_price", "day_median",
            (F.col("marginal_price") / F.col("day_median")).alias("ratio"),
        )
    )


def plant_price_drilldown(published: DataFrame) -> DataFrame:
    """Monthly prices at four levels: all, by fuel, by operator within it, by plant within that.

    Attributes that a level does not use are null. Each resource's month is summed up before
    it is repeated for the levels. Prices that are not finite numbers count as rows only.
    """
    price = F.col("marginal_price")
    finite = F.when(~F.isnan(price) & (F.abs(price) != float("inf")), price)
    month = F.trunc(F.to_date("time_interval"), "month").alias("month")
    used_from = {"fuel": 1, "operator_owner": 2, "plant_name": 3}
    resources = published.groupBy(month, "commodity_type", *used_from, resource_key("resource_name").alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(finite).alias("total"), F.count(finite).alias("priced"), F.max(finite).alias("top")
    )
    levels = resources.withColumn("level", F.explode(F.array(*map(F.lit, range(4)))))
    levels = levels.withColumns({name: F.when(F.col("level") >= first, F.col(name)) for name, first in used_from.items()})
    return levels.groupBy("month", "commodity_type", "level", *used_from).agg(
        F.sum("n").alias("rows"),
        F.count_distinct(F.when(F.col("key") != "", F.col("key"))).alias("resources"),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("mean_price"),
        F.max("top").alias("max_price"),
    )


def price_gaps(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """Longest runs of intervals without a price, between each resource's first and last one.

    Intervals start at multiples of ``minutes`` from midnight. Each resource and commodity
    contributes its distinct intervals only, however many prices it has.
    """
    t = F.col("time_interval")
    mark = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t) - F.minute(t) % minutes, F.lit(0))
    pair = ["resource_name", "commodity_type"]
    following = F.lead("mark").over(Window.partitionBy(*pair).orderBy("mark"))
    marks = clean.select(*pair, mark.alias("mark")).distinct().withColumn("following", following)
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    missing = (F.timestamp_diff("MINUTE", "mark", "following") / minutes - 1).cast("bigint")
    return marks.withColumn("missing", missing).where("missing > 0").select(
        *pair, (F.col("mark") + step).alias("gap_start"), (F.col("following") - step).alias("gap_end"), "missing"
    )


def hourly_series(clean: DataFrame) -> DataFrame:
    """The price in force at every full hour from a resource's first to its last price.

    The latest price at or before an hour counts, however old. Prices are first cut to the last
    one before each hour; each of these then fills the hours up to the next.
    """
    pair, hour = ["resource_name", "commodity_type"], F.expr("INTERVAL 1 HOUR")
    t = F.col("time_interval")
    start = hour_start(t)
    due = F.when(t == start, start).otherwise(start + hour)
    last = clean.groupBy(*pair, due.alias("due")).agg(F.max(F.struct(t, "marginal_price")).alias("last"))
    following = F.lead("due").over(Window.partitionBy(*pair).orderBy("due"))
    until = F.coalesce(following - hour, hour_start("last.time_interval"))
    filled = last.withColumn("until", until).where("due <= until").withColumn("hour_start", F.explode(F.sequence("due", "until", hour)))
    return filled.select(*pair, "hour_start", "last.marginal_price", F.col("last.time_interval").alias("priced_at"))

"""Price forecasting and anomaly scoring, built from grouped aggregates.

Both models are small tables of per-group statistics learnt with map-side combining
aggregates; applying them is a join, so they scale with the price history.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import hour_start, ntz_literal
from ..settings import COMMODITY_NAMES, REGION_NAMES


def hourly_means(clean: DataFrame) -> DataFrame:
    """Mean price per (region, commodity, hour start)."""
    return clean.groupBy(
        "region_name", "commodity_type", hour_start("time_interval").alias("hour_start")
    ).agg(F.avg("marginal_price").alias("mean_price"), F.count(F.lit(1)).alias("rows"))


def forecast_grid(spark: SparkSession, start: datetime, hours: int,
                  regions=tuple(REGION_NAMES.values()), commodities=tuple(COMMODITY_NAMES.values())) -> DataFrame:
    """Every (region, commodity, hour) of the forecast horizon."""
    groups = spark.createDataFrame([(r, c) for r in regions for c in commodities], "region_name STRING, commodity_type STRING")
    steps = F.sequence(F.lit(0), F.lit(hours - 1))
    return groups.select(
        "region_name", "commodity_type",
        F.explode(steps).alias("_h"),
    ).select("region_name", "commodity_type", F.timestamp_add("HOUR", F.col("_h"), ntz_literal(start)).alias("hour_start"))


def fit_hour_profile(train: DataFrame, recent_days: int | None = None, cutoff: datetime | None = None) -> DataFrame:
    """Per (region, commodity, hour of day): the average of hourly means over the history.

    Averaging every day's hourly mean smooths the noise a single lagged hour carries.
    """
    hourly = hourly_means(train)
    if recent_days is not None and cutoff is not None:
        hourly = hourly.where(F.col("hour_start") >= ntz_literal(cutoff - timedelta(days=recent_days)))
    return hourly.groupBy("region_name", "commodity_type", F.hour("hour_start").alias("hod")).agg(
        F.avg("mean_price").alias("profile")
    )


def price_forecast(spark: SparkSession, clean: DataFrame, cutoff: datetime, horizon_hours: int = 14 * 24) -> DataFrame:
    """Hourly mean price forecasts per region and commodity for the horizon after ``cutoff``.

    Trained only on rows before ``cutoff``: a blend of the all-history and the last-four-
    weeks hour-of-day profiles, falling back to the group's training mean.
    """
    train = clean.where(F.col("time_interval") < ntz_literal(cutoff))
    full = fit_hour_profile(train).withColumnRenamed("profile", "_all")
    recent = fit_hour_profile(train, 28, cutoff).withColumnRenamed("profile", "_recent")
    level = train.groupBy("region_name", "commodity_type").agg(F.avg("marginal_price").alias("_level"))
    grid = forecast_grid(spark, cutoff, horizon_hours).withColumn("hod", F.hour("hour_start"))
    keys = ["region_name", "commodity_type", "hod"]
    joined = grid.join(full, keys, "left").join(recent, keys, "left").join(level, ["region_name", "commodity_type"], "left")
    blend = F.coalesce(0.5 * F.col("_all") + 0.5 * F.col("_recent"), F.col("_all"), F.col("_recent"), F.col("_level"))
    return joined.select("region_name", "commodity_type", "hour_start", blend.alias("forecast"))


def fit_anomaly_model(train: DataFrame) -> DataFrame:
    """Robust location and scale of each resource's prices per commodity.

    Location is the median; scale is 1.4826 times the median absolute deviation, with the
    standard deviation as fallback when the deviation is 0.
    """
    group = ["resource_name", "commodity_type"]
    # Equal prices count once with their number, so a busy resource costs its distinct prices.
    prices = train.groupBy(*group, "marginal_price").agg(F.count(F.lit(1)).alias("_n"))
    middle = prices.groupBy(*group).agg(F.expr("percentile(marginal_price, 0.5D, _n)").alias("expected_price"))
    centre = train.groupBy(*group).agg(
        F.stddev_pop("marginal_price").alias("_sd"),
        F.count(F.lit(1)).alias("train_rows"),
    )
    spread = (
        prices.join(middle, group)
        .withColumn("_off", F.abs(F.col("marginal_price") - F.col("expected_price")))
        .groupBy(*group)
        .agg(F.expr("percentile(_off, 0.5D, _n)").alias("_mad"))
    )
    scale = F.when(F.col("_mad") > 0, 1.4826 * F.col("_mad")).when(F.col("_sd") > 0, F.col("_sd"))
    return centre.join(middle, group).join(spread, group).select(*group, "expected_price", scale.alias("scale"), "train_rows")


def score_anomalies(model: DataFrame, rows: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of every row against its resource's model; ``is_anomaly`` beyond the threshold.

    Rows of resources the model has not seen get a null score and are not flagged.
    """
    group = ["resource_name", "commodity_type"]
    scored = rows.join(model, group, "left").withColumn(
        "score", (F.col("marginal_price") - F.col("expected_price")) / F.col("scale")
    )
    return scored.select(
        "time_interval", "resource_name", "commodity_type", "region_name", "marginal_price",
        "expected_price", "scale", "score",
        F.coalesce(F.abs("score") > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )

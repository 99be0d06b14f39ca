"""Days on which a usual price moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import COMMODITY_NAMES, REGION_NAMES
from .analytics import day_of, exact_group_median

# What each further level must save in summed squared differences of log prices.
SHIFT_COST = 4.0
SHIFT_SCHEMA = "region_name string, commodity_type string, shift_day date, level_before double, level_after double"


def level_starts(values: np.ndarray, cost: float = SHIFT_COST) -> list[int]:
    """Where the runs of equal level start, so that the squared differences from each run's mean,
    plus ``cost`` for every run after the first, sum up to the least."""
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -cost
    for end in range(1, len(values) + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = best[:end] + np.maximum(spread, 0) + cost
        start[end] = int(total.argmin())
        best[end] = total[start[end]]
    starts, end = [], len(values)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def _shifts_of_series(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    values = np.log(table["median"].to_numpy())
    starts = level_starts(values)
    levels = [float(np.exp(part.mean())) for part in np.split(values, starts[1:])]
    n = len(starts) - 1
    names = [pa.array([table[c][0].as_py()] * n, pa.string()) for c in ("region_name", "commodity_type")]
    days = table["day"].take(pa.array(starts[1:], pa.int64())).combine_chunks()
    return pa.table([*names, days, pa.array(levels[:-1], pa.float64()), pa.array(levels[1:], pa.float64())], ["region_name", "commodity_type", "shift_day", "level_before", "level_after"])


def price_level_shifts(prices: DataFrame) -> DataFrame:
    """Shifts of the daily median price per known region and reserve commodity.

    Days without a positive median are skipped. A series has one value a day, so its search is
    a small task however many prices the days have.
    """
    known = F.col("region_name").isin(*REGION_NAMES.values()) & F.col("commodity_type").isin(*COMMODITY_NAMES.values())
    group = ["region_name", "commodity_type", "day"]
    medians = exact_group_median(prices.where(known).withColumn("day", day_of()), group, "marginal_price")
    return medians.where("median > 0").groupBy("region_name", "commodity_type").applyInArrow(_shifts_of_series, SHIFT_SCHEMA)

"""Suggesting reference resources for names that have none.

Two keys at most ``MOST_EDITS`` edits apart become equal when as many characters are removed
from each. So every key is listed under all texts that such removals leave, and only keys
that meet under one are compared. The removals are confined to a key's beginning, which is
enough: the beginnings of two close keys are as close. Long keys thus cost no more than
short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import resource_key

MOST_EDITS = 2
COMPARED_BEGINNING = 24


def shortened(key: Column | str, removals: int = MOST_EDITS) -> Column:
    """All texts that removing up to ``removals`` characters leaves of the key's beginning."""
    level = F.array(F.substring(key, 1, COMPARED_BEGINNING))
    levels = [level]
    for _ in range(removals):
        places = lambda text: F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        without = lambda text: F.transform(places(text), lambda at: F.overlay(text, F.lit(""), at, F.lit(1)))
        level = F.array_distinct(F.flatten(F.transform(level, without)))
        levels.append(level)
    return F.array_distinct(F.concat(*levels))


def suggest_matches(names: DataFrame, dim: DataFrame) -> DataFrame:
    """Each name of ``names`` (name_key) with the reference keys one or two edits away.

    An edit inserts, removes or replaces a character. Case and white space are gone from keys
    already. Repeated names count once; null and empty ones have no suggestions.
    """
    keys = names.select("name_key").where("name_key != ''").distinct()
    wanted = keys.withColumn("_meet", F.explode(shortened("name_key")))
    known = dim.select(F.col("resource_key").alias("candidate_key"), "plant_name", F.explode(shortened("resource_key")).alias("_meet"))
    distance = F.levenshtein("name_key", "candidate_key", MOST_EDITS)
    near = F.abs(F.length("name_key") - F.length("candidate_key")) <= MOST_EDITS
    pairs = wanted.join(known, "_meet").where(near).withColumn("distance", distance).where(F.col("distance").between(1, MOST_EDITS))
    return pairs.select("name_key", "candidate_key", "distance", "plant_name").distinct()


def unreferenced_keys(prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct non-empty resource keys of price rows that the plant reference lacks, as name_key."""
    keys = prices.select(resource_key("resource_name").alias("name_key")).where("name_key != ''").distinct()
    return keys.join(dim.select(F.col("resource_key").alias("name_key")), "name_key", "left_anti")

"""How quality filters interact: what each removes at each place of every order.

Documents are counted by the set of filters that they fail, a cell each. A walk through all
sets of active filters in Gray-code order switches one filter at a time. Every cell counts
its active failures, and a running total holds the documents without any. The totals of the
sets are stored; what a filter removes at a step of an order is the difference of two.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import read_table

SPACE = r"\x20\x09-\x0D"
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
COUNTS = ("documents", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: F.Column) -> F.Column:
    """The filters that a text fails by itself, one bit each.

    A: under 200 words; B: fewer distinct words than half of them; C: over 3% capitals A to Z;
    D: any of ``#$%&*|``. Words are runs without white space and case counts.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = (
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by lang (``part``) and failed filters (``mask``).

    Of the documents with one text all but the first by doc_id also fail filter E, a repeated
    row too; null ids come last. A null text or lang is empty. Good and toxic documents are
    those with such a label in any row of ``labels``. Equal texts are counted up before they
    meet, so a text that many documents share takes a few rows only.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scored = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.md5(text.cast("binary")).alias("digest"), failed_filters(text).alias("mask"))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    ).where("good = 1 or toxic = 1")
    marked = scored.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").fillna(0, ["good", "toxic"])
    alike = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    by_id = Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(by_id) == 1, 1).otherwise(0)
    cell = lambda mask, n: F.struct(mask.alias("mask"), n.alias("documents"))
    split = F.array(cell(F.col("mask"), F.col("first")), cell(F.col("mask") + REPEATED, F.col("n") - F.col("first")))
    cells = alike.withColumn("first", first.cast("long")).select("part", "good", "toxic", F.inline(split)).where("documents > 0")
    sums = [F.sum("documents").alias("documents"), *(F.sum(F.col("documents") * F.col(c)).alias(c) for c in COUNTS[1:])]
    return cells.groupBy("part", "mask").agg(*sums)


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For every set of active filters (a bit each), the counts of the cells that fail none of them."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    running, failures, active = counts.sum(0), np.zeros(len(masks), np.int64), 0
    states[0] = running
    for turn in range(1, 1 << filters):
        toggled = turn & -turn
        active ^= toggled
        fails = masks & toggled > 0
        if active & toggled:
            running = running - counts[fails & (failures == 0)].sum(0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            running = running + counts[fails & (failures == 0)].sum(0)
        states[active] = running
    return states


def _steps_of_part(table: pa.Table) -> pa.Table:
    masks = table["mask"].to_numpy().astype(np.int64)
    counts = np.stack([table[c].to_numpy().astype(np.int64) for c in COUNTS], axis=1)
    states = survivors(masks, counts, len(FILTERS))
    everything = (1 << len(FILTERS)) - 1
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        active = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            lost = states[active] - states[active | bit]
            active |= bit
            shares[letter] += int(lost[0])
            failing = int(states[0, 0] - states[bit, 0])
            alone = int(states[everything ^ bit, 0] - states[everything, 0])
            rows.append(["".join(order), step, int(states[active, 0]), int(lost[0]), failing - int(lost[0]), alone, int(lost[1]), int(lost[2]), letter])
    columns = list(zip(*([table["part"][0].as_py(), *row[:-1], shares[row[-1]]] for row in rows)))
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return pa.table([pa.array(column, type) for column, type in zip(columns, types)], [field.split()[0] for field in STEP_SCHEMA.split(", ")])


def filter_steps(cells: DataFrame) -> DataFrame:
    """Every step of every order of the filters, in each part of ``failure_cells``.

    ``kept`` documents are left after the step, which took ``removed``; ``redundant`` ones
    fail its filter too but went earlier, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are labelled ones among the removed. ``shapley`` sums up what the filter
    removes over all orders. A part has at most one cell for each set of filters.
    """
    return cells.groupBy("part").applyInArrow(_steps_of_part, STEP_SCHEMA)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five document filters, by language."""
    return filter_steps(failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))

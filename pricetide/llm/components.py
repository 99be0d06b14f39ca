"""Connected components of a graph given by its edges, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import Workspace

# Edges that a task joins up at a time, which bounds its memory.
LOCAL_EDGES = 1_000_000


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges but the smallest of its component, and that smallest one."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(nodes))
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _joined_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def stars() -> pa.RecordBatch:
        ends = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in local_stars(*ends)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= LOCAL_EDGES:
            yield stars()
            held = []
    if held:
        yield stars()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other node or has nodes hanging on it."""
    ends = edges.select("a", "b", F.lit(0).alias("held")).union(edges.select("b", F.lit(None).cast("long"), F.lit(1)))
    return ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.max("held").alias("held")).filter("low < high or (low is not null and held > 0)").isEmpty()


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); a component's name is its smallest id.

    Every task first turns the edges that it reads into stars, which settles most of a graph
    without a join. What spans tasks is then hung together: each node's neighbours on the
    smallest of them, first the larger neighbours and then the smaller ones. Both repeat
    until all edges form stars. A node with very many neighbours only contributes partial
    minima and rows of a join that Spark can split.
    """
    now = work.write(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}_0")
    step = 0

    def replace(edges: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        written = work.write(edges, f"{name}_{step}")
        work.drop(f"{name}_{step - 1}")
        return written

    def join_up(edges: DataFrame) -> DataFrame:
        # The second pass reads the stars of several tasks of the first one together.
        for _ in range(2):
            edges = replace(edges.mapInArrow(_joined_up, "a long, b long"))
        return edges

    while not _is_settled(now := join_up(now)):
        around = now.union(now.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = around.join(lowest, "a").filter("b > a or b = low").select(F.greatest("a", "b").alias("a"), "low").filter("a != low").distinct()
        lowest = hung.groupBy("a").agg(F.min("low").alias("lowest"))
        moved = hung.join(lowest, "a").select(F.explode(F.array("a", "low")).alias("a"), F.col("lowest").alias("b"))
        now = replace(moved.filter("a != b").distinct())
    now = now.distinct()
    centres = now.select("b").distinct()
    return now.toDF("id", "component").union(centres.select("b", "b"))

"""Stable shards for keyed rows by jump consistent hashing.

The key and the number of shards alone decide the shard, so no ring or assignment table is
kept. With one more shard only the rows that the new shard takes over move.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import Workspace, fresh_name, read_table, text_bytes

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its pseudo-random jumps until one leaves the range."""
    state = keys.astype(np.uint64)
    shard, going = np.zeros(len(state), np.int64), np.arange(len(state))
    at = np.zeros(len(state), np.float64)
    while len(going):
        shard[going] = at[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        at[going] = np.floor((shard[going] + 1) * (2.0**31 / ((state[going] >> np.uint64(33)).astype(np.float64) + 1)))
        going = going[at[going] < n_shards]
    return shard


def assign_shards(rows: DataFrame, key: str, n_shards: int = N_SHARDS) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard if there were one shard more. Equal keys share a
    shard, and so do all null keys. Columns of ``rows`` that bear one of the three names are
    replaced. Shards are never gathered for numbering: each task numbers its own rows of a
    shard, and only the counts per task and shard are summed up.
    """
    rows = rows.drop("shard", "slot", "grown_shard") if key not in ("shard", "slot", "grown_shard") else rows
    hashed, task, within, of_shard, of_task, earlier = (fresh_name(n, rows.columns) for n in ("key_hash", "task", "within", "of_shard", "of_task", "before_task"))
    added = {"shard": T.IntegerType(), "grown_shard": T.IntegerType(), task: T.IntegerType(), within: T.LongType()}
    source = rows.withColumn(hashed, F.xxhash64(key))
    schema = T.StructType([*rows.schema.fields, *(T.StructField(n, t) for n, t in added.items())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        number = TaskContext.get().partitionId()
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            shard, grown = jump_hash(keys, n_shards), jump_hash(keys, n_shards + 1)
            slot, order = np.zeros(len(keys), np.int64), np.argsort(shard, kind="stable")
            values, starts, counts = np.unique(shard[order], return_index=True, return_counts=True)
            for value, start, count in zip(values.tolist(), starts, counts.tolist()):
                slot[order[start : start + count]] = np.arange(seen[value], seen[value] + count)
                seen[value] += count
            new = [shard.astype(np.int32), grown.astype(np.int32), np.full(len(keys), number, np.int32), slot]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, new)], schema.names)

    placed = Workspace(rows.sparkSession, "shards").write(source.mapInArrow(place, schema), "placed")
    counts = placed.groupBy("shard", task).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", task, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    joined = placed.join(offsets.toDF(of_shard, of_task, earlier), (F.col("shard") == F.col(of_shard)) & (F.col(task) == F.col(of_task)))
    return joined.select(*(placed[f"`{c}`"] for c in rows.columns), "shard", (placed[within] + F.col(earlier)).alias("slot"), "grown_shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one folder of files per shard."""
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

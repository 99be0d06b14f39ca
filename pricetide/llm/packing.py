"""Hierarchical best-fit packing of documents into training sequences.

Items (documents, or pieces of overlong ones) are dealt evenly into groups. Each group packs
its items by best fit, longest first, and emits the bins that are nearly full. Each of its
emptiest bins goes on as one item of the next round, where many groups merge into one. Rounds
repeat until a single small group is left, so no task ever holds more than a group.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import Workspace, fresh_name, read_table, text_bytes
from .tokens import tokenizer_file, word_encoder
from .words import blocks

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
GROUP_ITEMS = 100_000
# A group passes on at most so many of its emptiest bins, and none with less space than this.
OPEN_BINS, LEAST_SPACE = 1_000, 4


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room.

    Bins are kept by their free space, and one bit per free space tells which are in use.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, opened = 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room = in_use >> size
        if room:
            space = size + (room & -room).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                in_use ^= 1 << space
        else:
            space, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - space
        if space > size:
            by_space[space - size].append(chosen)
            in_use |= 1 << (space - size)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian 32-bit
    integers). A null or empty text is its end token alone. The id keeps its type.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                rows = []
                for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                table = np.array(rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(table[:, 0] + block.first)), pa.array(table[:, 1].astype(np.int32)), *(pa.array(np.ascontiguousarray(table[:, k])) for k in (2, 3, 4))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col(id_column).alias("doc_id"), text_bytes(text_column).alias("text")).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _pack_group(capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs the items of one group into bins; all of them are final in the last round."""

    def merge(table: pa.Table) -> pa.Table:
        size = table["size"].to_numpy()
        bins, offsets = best_fit(size, capacity)
        space = capacity - np.bincount(bins, size).astype(np.int64)
        goes_on = np.zeros(len(space), bool)
        if not last:
            goes_on[np.argsort(-space, kind="stable")[:OPEN_BINS]] = True
            goes_on &= space >= LEAST_SPACE
        base = ((turn << 24) + table["part"][0].as_py()) << 32
        return pa.table({"item": table["item"], "size": table["size"], "sequence_id": base + bins, "offset": offsets, "goes_on": goes_on[bins]})

    return merge


def _follow(places: DataFrame, moves: DataFrame) -> DataFrame:
    """``places`` after their bins were put into the bins of a later round."""
    moved = moves.select(F.col("item").alias("moved"), F.col("sequence_id").alias("into"), F.col("offset").alias("shift"))
    joined = places.join(moved, F.col("sequence_id") == F.col("moved"), "left")
    return joined.select("item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def pack(items: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity``.

    Lengths must be between 1 and ``capacity``; other rows raise an error, and so do nulls.
    An empty table stays empty. Every row is packed, also one that repeats another; columns
    called sequence_id or offset are replaced, all others stay.
    """
    work = Workspace(items.sparkSession, "packing")
    number, used = (fresh_name(n, items.columns) for n in ("item", "size"))
    size = F.col(length).cast("long")
    checked = F.when(size.between(1, capacity), size).otherwise(F.raise_error(F.lit(f"{length} must lie between 1 and {capacity}")).cast("long"))
    numbered = work.write(items.withColumn(number, F.monotonically_increasing_id()).withColumn(used, checked), "items")
    now = numbered.select(F.col(number).alias("item"), F.col(used).alias("size"))
    groups, rounds = max(1, math.ceil(now.count() / GROUP_ITEMS)), []
    while True:
        turn, last = len(rounds), groups == 1
        parts = now.withColumn("part", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)))
        packed = parts.groupBy("part").applyInArrow(_pack_group(capacity, turn, last), "item long, size long, sequence_id long, offset long, goes_on boolean")
        rounds.append(work.write(packed, f"round_{turn}"))
        if last:
            break
        # A bin goes on as one item, however many it holds.
        now = rounds[-1].filter("goes_on").groupBy(F.col("sequence_id").alias("item")).agg(F.sum("size").alias("size"))
        groups = math.ceil(groups * OPEN_BINS / GROUP_ITEMS)
    # Later rounds are far smaller, so their moves are joined up first.
    placed = rounds.pop().select("item", "sequence_id", "offset")
    while rounds:
        placed = _follow(rounds.pop(), placed)
    placed = placed.withColumnRenamed("item", number)
    return numbered.drop(used, "sequence_id", "offset").join(placed, number).drop(number)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    return pack(token_pieces(read_table(spark, folder, "documents"), tokenizer_file()))

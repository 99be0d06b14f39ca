"""Benchmark items that leaked into documents, with some edits, by the pigeonhole principle.

An item is split into pieces of at least ``PIECE_BYTES``. With fewer edits than pieces, at
least one piece survives unchanged. So exact piece hits find every leak within the budget,
and Myers' bit-parallel edit distance around a hit confirms it. Both sides are compared in lower
case with white space collapsed; distances count UTF-8 bytes. An item shorter than a piece has
no budget: it must stand in the text exactly, and not as part of a longer word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import read_table
from .words import SEPARATOR, Block, blocks, prefix_hash, range_hash

PIECE_BYTES = 16
# Items and their bytes that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS, BYTES_PER_PASS = 20_000, 1 << 25
FILTER_BITS = 20
# Bytes that continue a word: letters and digits, and all that are not ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _lower_bytes(column: str) -> F.Column:
    return F.lower(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast("binary")


def normalised(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes with white space collapsed, each document's range, and where each byte came from."""
    apart = SEPARATOR[block.data]
    keep = ~apart
    keep[1:] |= ~apart[:-1]
    begins = block.offsets[:-1][block.offsets[:-1] < len(block.data)]
    keep[begins] = ~apart[begins]
    source = np.flatnonzero(keep)
    data = np.where(apart, np.uint8(32), block.data)[source]
    return data, np.searchsorted(source, block.offsets), source


def closest_end(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and the first end of one.

    Myers' method: a column of the distance matrix is two bit vectors of the pattern's length.
    """
    masks: dict[int, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, high = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = distance, 0
    for j, c in enumerate(text, 1):
        same = masks.get(c, 0)
        level = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        if more & high:
            distance += 1
        elif less & high:
            distance -= 1
            if distance < best[0]:
                best = distance, j
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(level | more)), more & level
    return best


@dataclass
class Items:
    """Benchmark items with an index of their pieces, and of short items by their length."""

    ids: list
    texts: list[bytes]
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    filter: np.ndarray
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def build(cls, rows: list[tuple]) -> Items:
        """Index (id, normalised text) rows; empty texts match nothing."""
        hashes, items, places = [], [], []
        short: dict[int, dict[int, list[int]]] = {}
        for i, (_, text) in enumerate(rows):
            n = len(text) // PIECE_BYTES
            if not n:
                if text:
                    own = range_hash(prefix_hash(np.frombuffer(text, np.uint8)), np.array([0]), np.array([len(text)]))
                    short.setdefault(len(text), {}).setdefault(int(own[0]), []).append(i)
                continue
            starts = np.arange(n) * len(text) // n
            hashes.append(range_hash(prefix_hash(np.frombuffer(text, np.uint8)), starts, starts + PIECE_BYTES))
            items.append(np.full(n, i))
            places.append(starts)
        hashes, items, places = (np.concatenate([np.zeros(0, t), *x]) for t, x in ((np.uint64, hashes), (np.int64, items), (np.int64, places)))
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls([r[0] for r in rows], [r[1] for r in rows], hashes[order], items[order], places[order], seen, short)

    def confirm(self, data: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Check the surroundings of piece hits at ``at``."""
        low, high = (np.searchsorted(self.hashes, hashes, side=side) for side in ("left", "right"))
        hits = {(int(self.items[k]), int(p) - int(self.places[k])) for p, a, b in zip(at, low, high) for k in range(a, b)}
        groups: list[list[int]] = []
        for item, start in sorted(hits):
            budget = len(self.texts[item]) // PIECE_BYTES - 1
            if groups and groups[-1][0] == item and start - groups[-1][2] <= 2 * budget:
                groups[-1][2] = start
            else:
                groups.append([item, start, start])
        text = data.tobytes() if groups else b""
        for item, first, last in groups:
            wanted = self.texts[item]
            budget = len(wanted) // PIECE_BYTES - 1
            begin = max(0, first - budget)
            around = text[begin : last + len(wanted) + budget]
            exact = around.find(wanted)
            if exact >= 0:
                yield item, begin + exact, begin + exact + len(wanted), 0
                continue
            distance, end = closest_end(wanted, around)
            if distance <= budget:
                _, length = closest_end(wanted[::-1], around[:end][::-1])
                yield item, begin + end - length, begin + end, distance

    def short_hits(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, start, end) of short items that stand whole in ``data``."""
        prefix = prefix_hash(data) if self.short else None
        inside = _IN_WORD[data]
        for length, known in self.short.items():
            at = np.arange(len(data) - length + 1)
            hashes = range_hash(prefix, at, at + length)
            at = at[np.isin(hashes, np.fromiter(known, np.uint64, len(known)))]
            owner = np.searchsorted(bounds, at, side="right") - 1
            first, last = bounds[owner], bounds[owner + 1]
            whole = at + length <= last
            whole &= (at == first) | ~(inside[at] & inside[at - 1])
            whole &= (at + length == last) | ~(inside[at + length - 1] & inside[np.minimum(at + length, len(data) - 1)])
            for i, start in zip(owner[whole].tolist(), at[whole].tolist()):
                for item in known[int(hashes[start])]:
                    yield i, item, start, start + length


def _passes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Items]:
    """The benchmark in blocks of about ``ITEMS_PER_PASS`` items, each small enough to send to all tasks."""
    items = benchmark.select(F.col(id_column).alias("id"), _lower_bytes(text_column).alias("text"))
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    n = max(1, math.ceil(size.n / ITEMS_PER_PASS), math.ceil(size.bytes / BYTES_PER_PASS))
    for turn in range(n):
        rows = []
        for row in items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == turn).collect():
            text = np.frombuffer(bytes(row.text), np.uint8)
            rows.append((row.id, normalised(Block(0, text, np.array([0, len(text)])))[0].tobytes().strip()))
        yield Items.build(rows)


def _search(block: Block, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, item, start, end, distance) with original byte positions."""
    data, bounds, source = normalised(block)
    for i, item, start, end in items.short_hits(data, bounds):
        yield i, item, int(source[start]), int(source[end - 1]) + 1, 0
    if len(data) < PIECE_BYTES:
        return
    at = np.arange(len(data) - PIECE_BYTES + 1)
    hashes = range_hash(prefix_hash(data), at, at + PIECE_BYTES)
    near = np.flatnonzero(items.filter[hashes >> np.uint64(64 - FILTER_BITS)])
    near = near[np.isin(hashes[near], items.hashes)]
    owner = np.searchsorted(bounds, near, side="right") - 1
    near, owner = (x[near + PIECE_BYTES <= bounds[owner + 1]] for x in (near, owner))
    for i in np.unique(owner).tolist():
        own = near[owner == i]
        for item, start, end, distance in items.confirm(data[bounds[i] : bounds[i + 1]], own - bounds[i], hashes[own]):
            yield i, item, int(source[bounds[i] + start]), int(source[bounds[i] + end - 1]) + 1, distance


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """A row per document, item and place: doc_id, item_id, start, end, distance.

    Positions count code points of the lower-cased text, end exclusive.
    An item of n bytes may differ in up to n // 16 - 1 edits; one under 32 bytes in none. Null or empty texts and items
    match nothing. Repeated documents and repeated items each report their own rows.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("item_id", benchmark.schema[item_column].dataType),
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("distance", T.IntegerType()),
    ])
    found = None
    for items in _passes(benchmark, item_column, item_text_column):

        def search(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            kind = pa.array(items.ids).type
            for batch in batches:
                for block in blocks(batch.column(1)):
                    rows = list(_search(block, items))
                    if not rows:
                        continue
                    of, item, start, end, distance = map(np.array, zip(*rows))
                    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                    base = points[block.offsets[of]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of + block.first)), pa.array([items.ids[i] for i in item], kind), pa.array(points[start] - base), pa.array(points[end] - base), pa.array(distance.astype(np.int32))],
                        schema.names,
                    )

        part = docs.select(F.col(id_column).alias("doc_id"), _lower_bytes(text_column)).mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all columns as they are."""
    names, schema = docs.columns, docs.schema
    for items in _passes(benchmark, item_column, item_text_column):

        def keep(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in blocks(batch.column(batch.num_columns - 1)):
                    clean[[block.first + row[0] for row in _search(block, items)]] = False
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names).filter(pa.array(clean))

        docs = docs.select("*", _lower_bytes(text_column).alias("text_as_bytes")).mapInArrow(keep, schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

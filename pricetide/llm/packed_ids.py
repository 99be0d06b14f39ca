"""Packed token-id matrices in binary form, ready for a training loader.

Each row is one sequence: a fixed-width row of token ids, the cumulative lengths of its
segments and position ids that restart with each segment. Documents are packed where they
are read, in chunks of bounded size, so token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packing import END_OF_TEXT, SEQUENCE_TOKENS
from .shared import read_table, text_bytes
from .tokens import tokenizer_file, word_encoder
from .words import blocks

CHUNK_TOKENS = 8 << 20
SCHEMA = "sequence_id long, n_tokens int, doc_ids array<long>, pieces array<int>, cu_seqlens array<int>, input_ids binary, position_ids binary"


class SpaceTree:
    """A segment tree over free spaces that counts the open bins of each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, space: int, n: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, space: int, which: int) -> None:
        self.bins[space].append(which)
        self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of at least ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        space = node - self.leaves
        self._add(space, -1)
        return space, self.bins[space].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each bin: longest first, each into the fullest bin with room for it."""
    tree, filled = SpaceTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            found = capacity, len(filled)
            filled.append([])
        space, which = found
        filled[which].append(i)
        if space > sizes[i]:
            tree.put(space - sizes[i], which)
    return filled


def packed_id_matrix(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows of ``capacity`` token ids (little-endian 16-bit, zero-padded after ``n_tokens``).

    Documents end with an end token. Longer ones are cut into pieces, named in ``pieces``,
    so joining a document's pieces in order gives back all its ids. ``cu_seqlens`` starts at
    0 and ends at ``n_tokens``. A null or empty text is its end token alone; null ids stay
    null in ``doc_ids``; repeated rows are packed as often as they occur.
    """

    def sequences(held: list[tuple], base: int) -> Iterator[tuple]:
        for k, items in enumerate(best_fit_decreasing([len(x[2]) for x in held], capacity)):
            parts = [held[i] for i in items]
            ends = np.cumsum([0, *(len(x[2]) for x in parts)])
            ids, positions = np.zeros((2, capacity), "<u2")
            ids[: ends[-1]] = np.concatenate([x[2] for x in parts])
            positions[: ends[-1]] = np.concatenate([np.arange(len(x[2])) for x in parts])
            yield base + k, int(ends[-1]), [x[0] for x in parts], [x[1] for x in parts], ends.tolist(), ids.tobytes(), positions.tobytes()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids do not fit into 16 bits")
        held, n_tokens, base = [], 0, TaskContext.get().partitionId() << 32

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal held, n_tokens, base
            rows = []
            for row in sequences(held, base):
                rows.append(row)
                if len(rows) == 256:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
            held, n_tokens, base = [], 0, base + len(held)

        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                ids = ids.astype("<u2")
                names = batch.column(0).slice(block.first, block.n).to_pylist()
                for name, a, b in zip(names, bounds.tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], np.uint16(END_OF_TEXT))
                    held += [(name, piece, own[s : s + capacity]) for piece, s in enumerate(range(0, len(own), capacity))]
                    n_tokens += len(own)
                if n_tokens >= CHUNK_TOKENS:
                    yield from emit()
        if held:
            yield from emit()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_bytes(text_column).alias("text")).mapInArrow(pack_chunks, SCHEMA)


def document_id_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed binary token-id rows with segment lengths and positions."""
    return packed_id_matrix(read_table(spark, folder, "documents"), tokenizer_file())

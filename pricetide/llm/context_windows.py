"""Packing documents into training windows of several lengths, without padding.

Each task tokenises its documents and packs them in chunks of bounded size, so token ids are
never shuffled. A chunk's documents are routed to the shortest window that holds them. The
windows are packed from the longest down: what a document leaves free takes the longest
shorter documents that fit, and at last a piece cut to the rest. The windows of a chunk are
then dealt to training steps of equal size.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import read_table

WINDOWS = (1024, 512, 256, 128)
STEP_TOKENS = 64 * 1024
CHUNK_TOKENS = 4 << 20
END_OF_TEXT = 0
# How the byte-level vocabulary splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"

Piece = tuple[int, int, int]


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of this worker process for a file of byte sequences and their ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class PiecesByLength:
    """Pieces (document, start, length), and one bit for each length that is in use."""

    def __init__(self, longest: int):
        self.pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.in_use = 0

    def put(self, piece: Piece) -> None:
        self.pieces[piece[2]].append(piece)
        self.in_use |= 1 << piece[2]

    def take(self, longest: int) -> Piece | None:
        """Remove and return a longest piece of at most ``longest`` tokens."""
        length = (self.in_use & (2 << longest) - 1).bit_length() - 1
        if length < 0:
            return None
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.in_use ^= 1 << length
        return piece


def fill_windows(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> Iterator[list[Piece]]:
    """Windows of pieces for documents of the given lengths; every window is full.

    Documents longer than the longest window fill windows of their own first. The last,
    incomplete window is cut into lengths that are powers of two.
    """
    longest = max(windows)
    waiting = PiecesByLength(longest)
    for document, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield [(document, start, longest)]
        if length > whole:
            waiting.put((document, whole, length - whole))
    while (piece := waiting.take(longest)) is not None:
        room = min(window for window in windows if window >= piece[2]) - piece[2]
        window = [piece]
        while room:
            if (piece := waiting.take(room)) is None:
                if (piece := waiting.take(longest)) is None:
                    yield from cut_at_powers(window)
                    return
                document, start, length = piece
                waiting.put((document, start + room, length - room))
                piece = document, start, room
            window.append(piece)
            room -= piece[2]
        yield window


def cut_at_powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in windows whose lengths are the powers of two that make up their sum."""
    total, left = sum(length for _, _, length in pieces), pieces[::-1]
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        window = []
        while room:
            document, start, length = left.pop()
            if length > room:
                left.append((document, start + room, length - room))
                length = room
            window.append((document, start, length))
            room -= length
        yield window


def deal_to_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: the longest first, each to the step with the fewest tokens."""
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    dealt = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[i], step))
        dealt[i] = step
    return dealt


def packed_windows(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training window.

    ``start`` counts the document's ids before the piece, ``ids`` are little-endian 32-bit
    integers, ``window`` is the length of the whole sequence and ``step`` its training step.
    A document ends with an end token, and a null or empty text is that token alone. Ids of
    documents keep their type and may be null; repeated rows are packed as often as they
    occur. Windows must be powers of two. An empty table gives no rows.
    """
    if any(window & window - 1 for window in windows):
        raise ValueError("window lengths must be powers of two")
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        names, held, tokens = [], [], 0
        sequence = step = TaskContext.get().partitionId() << 32

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal names, held, tokens, sequence, step
            filled = list(fill_windows([len(ids) for ids in held], windows))
            sizes = [sum(length for _, _, length in pieces) for pieces in filled]
            steps = deal_to_steps(sizes)
            rows: list[tuple] = []
            for pieces, size, own_step in zip(filled, sizes, steps):
                offset = 0
                for document, start, length in pieces:
                    ids = held[document]
                    rows.append((names[document], start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset, size, step + own_step))
                    offset += length
                sequence += 1
                if len(rows) >= 4096:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
            names, held, tokens, step = [], [], 0, step + max(steps) + 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", *(field.split()[0] for field in SCHEMA.split(", "))])

        for batch in batches:
            id_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode_ordinary(text.as_py() or "")
                ids.append(END_OF_TEXT)
                names.append(name)
                held.append(np.array(ids, "<u4"))
                tokens += len(ids)
                if tokens >= CHUNK_TOKENS:
                    yield from emit()
        if held:
            yield from emit()

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string")).mapInArrow(pack, f"doc_id {kind}, {SCHEMA}")


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training windows of 128 to 1024 tokens, with a checksum of each piece's ids."""
    packed = packed_windows(read_table(spark, folder, "documents"), vocabulary_file())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

"""Quality rules for documents: text statistics, and a line labeller that finds boilerplate.

A linear-chain conditional random field reads a document's lines in order and marks each as
content or boilerplate (Viterbi decoding). Documents whose words stand mostly in content lines
are kept. The field is fitted on a bounded sample of documents with known quality. Besides runs
of lines from one document it sees runs where a good and a bad document meet, so it learns how
content borders on boilerplate, and not only that neighbouring lines agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labelled import labelled_sample
from .shared import read_table, text_bytes
from .words import Block, blocks, mix, prefix_hash, range_hash

SAMPLE_DOCUMENTS = 4_000
CHAIN_LINES = 32
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_CONTENT_SHARE = 50, 50, 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_FEATURES = 11


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters)] = 1
    return table


_SYMBOL, _STOP, _LOUD = _among(b"#*$%&|<>"), _among(b".,;:?"), _among(b"!")
_UPPER, _LOWER, _DIGIT = _among(bytes(range(65, 91))), _among(bytes(range(97, 123))), _among(bytes(range(48, 58)))
_CHARACTER = 1 - _among(bytes(range(0x80, 0xC0)))


@dataclass
class Lines:
    """Statistics of a block's documents, and features of their lines that have words."""

    statistics: np.ndarray
    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def _sums(flags: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(flags[data], out=total[1:])
    return total[ends] - total[starts]


def read_lines(block: Block) -> Lines:
    """Count what the rules need, for all documents of a block at once."""
    data, offsets = block.data, block.offsets
    begin, end, bounds = block.words()
    prefix = prefix_hash(data, fold_case=False)
    words = range_hash(prefix, begin, end)
    owner = np.repeat(np.arange(block.n), np.diff(bounds))

    # Words in three-word windows that occur at least twice in their document.
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        window = mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(0x100000001B3) + words[2:] * np.uint64(0xC2B2AE3D27D4EB4F))
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        _, which, counts = np.unique(mix(window[inside] + owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
        at = inside[counts[which] > 1]
        for k in range(3):
            repeated[at + k] = True

    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 10)
    first = np.searchsorted(begin, starts)
    n_words = np.diff(np.append(first, len(begin)))
    full = n_words > 0
    starts, ends, first, n_words = starts[full], ends[full], first[full], n_words[full]
    of = owner[first]
    line = mix(range_hash(prefix, starts, ends) + of.astype(np.uint64))
    _, earliest = np.unique(line, return_index=True)
    copy = np.ones(len(line), bool)
    copy[earliest] = False

    def per_document(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.bincount(places[flags], minlength=block.n)

    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHARACTER[data], out=total[1:])
    characters = total[end] - total[begin]
    statistics = np.stack([
        np.diff(bounds),
        np.bincount(owner, characters, minlength=block.n).astype(np.int64),
        _sums(_SYMBOL, data, offsets[:-1], offsets[1:]),
        per_document(copy, of),
        per_document(repeated, owner),
    ])

    again = np.zeros(len(words), np.int64)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    count = lambda flags: _sums(flags, data, starts, ends)
    over = lambda values: np.add.reduceat(values.astype(np.int64), first) if len(first) else np.zeros(0)
    letters = np.maximum(1, count(_UPPER) + count(_LOWER))
    features = np.stack([
        np.ones(len(starts)),
        n_words < 5,
        np.minimum(1, count(_SYMBOL) / n_words),
        np.minimum(1, count(_LOUD) / n_words),
        np.minimum(1, 4 * count(_STOP) / n_words),
        np.minimum(1, 2 * count(_UPPER) / letters),
        np.minimum(1, count(_DIGIT) / n_words),
        over(again) / n_words,
        over(repeated) / n_words,
        np.minimum(2, over(characters) / n_words / 10),
        copy,
    ], axis=1).astype(np.float64) if len(starts) else np.zeros((0, N_FEATURES))
    return Lines(statistics, features, n_words, np.searchsorted(of, np.arange(block.n + 1)))


@dataclass
class LineField:
    """A two-state linear-chain conditional random field; state 1 is content."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest states of each document's lines, all documents one line at a time."""
        scores = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        lengths = np.diff(bounds)
        back = np.zeros((len(features), 2), np.int8)
        best, states = np.zeros((len(lengths), 2)), np.zeros(len(features), np.int8)
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for t, n in enumerate(active.tolist()):
            docs = order[:n]
            at = bounds[docs] + t
            if t:
                reached = best[docs][:, :, None] + self.moves
                back[at] = reached.argmax(axis=1)
                best[docs] = reached.max(axis=1) + scores[at]
            else:
                best[docs] = scores[at]
        last = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            docs = order[: active[t]]
            at = bounds[docs] + t
            states[at] = last[docs]
            last[docs] = back[at, last[docs]]
        return states


def with_borders(chains: list[tuple[int, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Labels and features of each line: all chains, and pairs of chains that differ in label.

    Every chain of the rarer label meets two of the other, one before it and one after it. Each
    side of a border has at most half of ``CHAIN_LINES``.
    """
    marked = [(np.full(len(x), y), x) for y, x in chains]
    good, bad = ([c for c in marked if c[0][0] == y] for y in (1, 0))
    half, joined = CHAIN_LINES // 2, []
    for i in range(2 * min(len(good), len(bad))):
        first, second = good[i % len(good)], bad[i // 2 % len(bad)] if len(bad) <= len(good) else bad[i % len(bad)]
        if i % 2:
            first, second = second, first
        joined.append(tuple(np.concatenate([a[-half:], b[:half]]) for a, b in zip(first, second)))
    return marked + joined


def fit_line_field(chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of chains of lines, given as labels and features, by gradient ascent.

    Without any chains the field marks every line as content.
    """
    field = LineField(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not chains:
        field.weights[0] = 1.0
        return field
    n, width = len(chains), max(len(x) for _, x in chains)
    features, real, label = np.zeros((n, width, N_FEATURES)), np.zeros((n, width)), np.zeros((n, width), np.int64)
    for i, (y, x) in enumerate(chains):
        features[i, : len(x)], real[i, : len(x)], label[i, : len(x)] = x, 1, y
    # All good chains, all bad ones and all with a border weigh the same, however many there are.
    kind = np.array([y[0] if (y == y[0]).all() else 2 for y, _ in chains])
    kinds, kind = np.unique(kind, return_inverse=True)
    weight = 1 / len(kinds) / np.bincount(kind)[kind]
    flat = features.reshape(-1, N_FEATURES)
    moment, second = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        score = np.zeros((n, width, 2))
        score[..., 1] = (flat @ field.weights).reshape(n, width)
        moves = np.exp(field.moves)
        ahead, after = np.ones((width, n, 2)), np.ones((width, n, 2))
        local = np.exp(score - score.max(axis=2, keepdims=True)).transpose(1, 0, 2)
        for t in range(width):
            now = local[t] if not t else (ahead[t - 1] @ moves) * local[t]
            now /= now.sum(axis=1, keepdims=True)
            ahead[t] = np.where(real[:, t, None] > 0, now, ahead[t - 1] if t else now)
        for t in range(width - 2, -1, -1):
            back = (after[t + 1] * local[t + 1]) @ moves.T
            after[t] = np.where(real[:, t + 1, None] > 0, back / back.sum(axis=1, keepdims=True), 1)
        belief = ahead * after
        belief /= belief.sum(axis=2, keepdims=True)
        pairs = ahead[:-1, :, :, None] * moves * (after[1:] * local[1:])[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        wrong = (label - belief[..., 1].T) * real * weight[:, None]
        gradient = wrong.ravel() @ flat
        linked = real[:, 1:].T * weight
        found = np.bincount((2 * label[:, :-1] + label[:, 1:]).ravel(), linked.T.ravel(), 4).reshape(2, 2)
        gradient = np.concatenate([gradient, (found - (pairs * linked[:, :, None, None]).sum(axis=(0, 1))).ravel()])
        gradient -= decay * np.concatenate([field.weights, field.moves.ravel()])
        moment, second = 0.9 * moment + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        field.weights += move[:N_FEATURES]
        field.moves += move[N_FEATURES:].reshape(2, 2)
    return field


def train_line_field(docs: DataFrame, labels: DataFrame, n_documents: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on at most ``n_documents`` labelled documents.

    Of each document the driver gets the features of neighbouring lines from its middle, at
    most ``CHAIN_LINES``.
    """

    def chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                lines = read_lines(block)
                rows = []
                for a, b in zip(lines.bounds, lines.bounds[1:]):
                    start = a + max(0, b - a - CHAIN_LINES) // 2
                    rows.append(lines.features[start : min(b, start + CHAIN_LINES)].ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    sample = labelled_sample(docs, labels, "quality", n_documents).select("label", text_bytes())
    found = sample.mapInArrow(chains, "label int, features array<double>").collect()
    return fit_line_field(with_borders([(row.label, np.array(row.features).reshape(-1, N_FEATURES)) for row in found if row.features]))


def _judge(block: Block, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, content share, whether the plain rules fail, and whether to keep."""
    lines = read_lines(block)
    content = field.decode(lines.features, lines.bounds) == 1
    of = np.repeat(np.arange(block.n), np.diff(lines.bounds))
    n_words, repeated = lines.statistics[0], lines.statistics[4]
    share = np.bincount(of, lines.words * content, minlength=block.n) / np.maximum(1, n_words)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return lines.statistics, share, failed, ~failed & (share >= MIN_CONTENT_SHARE)


def quality_rules(docs: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its statistics, content_share, base_failed and kept.

    Null and empty texts have no words and fail. Repeated rows and null ids are judged like
    any other row; further columns are ignored.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_column].dataType),
        *(T.StructField(name, T.LongType()) for name in STATISTICS),
        T.StructField("content_share", T.DoubleType()), T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
    ])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                statistics, *verdict = _judge(block, field)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), *map(pa.array, statistics), *map(pa.array, verdict)], schema.names)

    return docs.select(F.col(id_column).alias("doc_id"), text_bytes(text_column)).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, field: LineField, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns as they are."""
    names = docs.columns

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_judge(block, field)[3] for block in blocks(batch.column(batch.num_columns - 1))]
            rows = pa.RecordBatch.from_arrays(batch.columns[:-1], names)
            yield rows.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.select("*", text_bytes(text_column).alias("text_as_bytes")).mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality_rules(docs, train_line_field(docs, read_table(spark, folder, "labels")))

"""Text quality by random-indexing word vectors and a small calibrated network.

Every word form has a fixed sparse random index vector; its meaning vector is the sum of the
index vectors of the words around it, over the whole corpus. A document is the mean of its
words' vectors. A two-layer network turns that into a probability, which a temperature
fitted on held-back documents calibrates.

Word forms are keyed by their last bytes and length, so rare words share statistics and the
vocabulary has a fixed size.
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
from .words import Block, blocks, mix

FORMS, DIMENSIONS, WINDOW = 2048, 64, 2
HIDDEN = 32
SAMPLE_DOCUMENTS = 12_000
THRESHOLD = 0.7
# A word next to its own copy meets this form instead, as repetition tells about quality.
REPEATED = FORMS


def index_vectors() -> np.ndarray:
    """Sparse ternary vectors, eight entries each, the same in every process."""
    draw = np.random.default_rng(5)
    out = np.zeros((FORMS + 1, DIMENSIONS))
    for row in out:
        row[draw.choice(DIMENSIONS, 8, replace=False)] = draw.choice([-1.0, 1.0], 8)
    return out


def word_forms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The form of each word, and each document's range of words."""
    begin, end, bounds = block.words()
    last = [block.data[np.maximum(end - k, begin)].astype(np.uint64) for k in (1, 2, 3)]
    key = last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16) | np.minimum(end - begin, 12).astype(np.uint64) // np.uint64(4) << np.uint64(24)
    return (mix(key) % np.uint64(FORMS)).astype(np.int64), bounds


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all forms from every text; each task sends one fixed-size table."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(FORMS * (FORMS + 1), np.float32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                forms, bounds = word_forms(block)
                owner = np.repeat(np.arange(block.n), np.diff(bounds))
                for distance in range(1, WINDOW + 1):
                    a, b = forms[:-distance], forms[distance:]
                    near = owner[:-distance] == owner[distance:]
                    a, b = a[near], b[near]
                    for x, y in ((a, b), (b, a)):
                        np.add.at(met, x * (FORMS + 1) + np.where(x == y, REPEATED, y), np.float32(1))
        sums = met.reshape(FORMS, FORMS + 1) @ index_vectors().astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FORMS)), pa.ListArray.from_arrays(np.arange(FORMS + 1, dtype=np.int32) * DIMENSIONS, sums.ravel())], ["form", "sums"])

    parts = docs.select(text_bytes(text_column)).mapInArrow(gather, "form long, sums array<float>")
    totals = parts.groupBy("form").agg(*(F.sum(F.col("sums")[k]).alias(f"d{k}") for k in range(DIMENSIONS))).collect()
    out = np.zeros((FORMS, DIMENSIONS))
    for row in totals:
        out[row.form] = row[1:]
    return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


def document_vectors(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each document, zero without words."""
    forms, bounds = word_forms(block)
    owner = np.repeat(np.arange(block.n), np.diff(bounds))
    counts = np.bincount(owner * FORMS + forms, minlength=block.n * FORMS).reshape(block.n, FORMS)
    return counts @ vectors / np.maximum(1, np.diff(bounds))[:, None]


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a temperature on the output."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.hstack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))])
        hidden = np.hstack([np.tanh(x @ self.first), np.ones((len(x), 1))])
        return x, hidden, hidden @ self.second

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that the quality label is 1."""
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[2] / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> Network:
    """Fit on four fifths of the rows; set the temperature on the rest.

    With fewer than ten rows every document scores the share of label 1 (a half without rows).
    """
    draw = np.random.default_rng(3)
    if len(x) < 10:
        share = (y.sum() + 0.5) / (len(y) + 1)
        flat = Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN + 1))
        flat.second[-1] = np.log(share / (1 - share))
        return flat
    order = draw.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3, draw.normal(0, DIMENSIONS**-0.5, (DIMENSIONS + 1, HIDDEN)), draw.normal(0, HIDDEN**-0.5, HIDDEN + 1))
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in (net.first, net.second)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(used), max(1, len(used) // 128)):
            step += 1
            inputs, hidden, raw = net._forward(x[rows])
            wrong = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - y[rows]) / len(rows)
            inner = np.outer(wrong, net.second[:-1]) * (1 - hidden[:, :-1] ** 2)
            for weights, gradient, (moment, second) in zip((net.first, net.second), (inputs.T @ inner, hidden.T @ wrong), state):
                gradient = gradient + decay * weights
                moment += 0.1 * (gradient - moment)
                second += 0.01 * (gradient**2 - second)
                weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    raw, truth = net._forward(x[held])[2], y[held]
    losses = {t: np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean() for t in np.geomspace(0.5, 8, 33)}
    net.temperature = float(min(losses, key=losses.get))
    return net


def train_quality_network(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, n_documents: int = SAMPLE_DOCUMENTS) -> Network:
    """Fit the network on at most ``n_documents`` labelled documents; only vectors are collected."""

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                pooled = document_vectors(block, vectors)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), pa.ListArray.from_arrays(np.arange(block.n + 1, dtype=np.int32) * DIMENSIONS, pooled.ravel())], ["label", "vector"])

    rows = labelled_sample(docs, labels, "quality", n_documents).select("label", text_bytes()).mapInArrow(pool, "label int, vector array<double>").collect()
    return fit_network(np.array([r.vector for r in rows]).reshape(-1, DIMENSIONS), np.array([r.label for r in rows]))


def quality_scores(docs: DataFrame, vectors: np.ndarray, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, score and predicted of every row.

    Null and empty texts all score alike, as a document without words. Repeated rows and null
    ids are scored like any other row; further columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = network.score(document_vectors(block, vectors))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], schema.names)

    return docs.select(F.col(id_column).alias("doc_id"), text_bytes(text_column)).mapInArrow(score, schema)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids never takes part in training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    vectors = word_vectors(docs)
    network = train_quality_network(docs, read_table(spark, folder, "labels").filter(~held_out), vectors)
    return quality_scores(docs, vectors, network).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")

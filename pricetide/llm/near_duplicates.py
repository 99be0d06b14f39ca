"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold; documents connected by links form a component, whose smallest id
is kept. The steps:

1. Documents with the same shingle set become one class, so copies cost one row.
2. MinHash samples of a class are cut into bands; classes that share a band value meet in
   a bucket. There are as many bands of five samples as it takes for a pair at the threshold
   to miss them all with a probability below one in a million: 24 at 85%, 35 at 80%.
3. Classes in buckets get an odd sketch: every further MinHash sample flips one bit, so the
   exclusive or of two sketches counts the samples that differ. A second bitmap does the
   same with the whole set: its differing bits never outnumber the shingles that only one
   of the two has. Together they rule out nearly all pairs below the threshold.
4. The exact similarity on whole shingle sets confirms each remaining pair.

A bucket of thousands of similar classes is never expanded into all pairs. In a few rounds
each class is compared with one leader per bucket, drawn anew each time, which joins nearly
all that belong together. Only pairs that are then still in different components are
compared one by one, each in the first bucket that it shares.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shared import Workspace, read_table, text_bytes
from .words import Block, blocks, mix, powers, segment_reduce

SHINGLE_WORDS = 5
ROWS, MISSED = 5, 1e-6
LEADER_ROUNDS = 3
SKETCH_SAMPLES, SKETCH_BITS = 384, 1024
# A factor for each place in a shingle, so that the order of its words matters.
_PLACE = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS + 1)[1:]


def shingle_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's shingles (repeats included) and their ranges.

    A document of one to four words has one shingle, its whole sequence.
    """
    words, bounds = block.word_hashes()
    counts = np.diff(bounds)
    total = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k : k + len(total)] * _PLACE[k]
    own = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ranges = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], own)
    out = np.zeros(len(at), np.uint64)
    whole = np.repeat(counts >= SHINGLE_WORDS, own)
    out[whole] = total[at[whole]]
    short = (counts > 0) & (counts < SHINGLE_WORDS)
    for k in range(SHINGLE_WORDS - 1):
        has = np.flatnonzero(short & (counts > k))
        out[ranges[has]] += words[bounds[has] + k] * _PLACE[k] + np.uint64(1)
    return mix(out), ranges


@functools.cache
def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray, ranges: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` MinHash samples of each document, one row per sample."""
    out = np.empty((n, len(ranges) - 1), np.uint64)
    for k, a in enumerate(_multipliers(n, seed)):
        x = shingles * a
        x ^= x >> np.uint64(32)
        out[k] = segment_reduce(np.minimum, x, ranges, 0)
    return out


def _distinct_sets(shingles: np.ndarray, ranges: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each document's distinct shingles, and an id that equal sets share (0 for none)."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(ranges, ranges[1:])]
    return sets, np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64)


def band_count(threshold: float) -> int:
    """Bands that a pair at ``threshold`` all misses with a probability of at most ``MISSED``."""
    return 1 if threshold >= 1 else math.ceil(math.log(MISSED) / math.log1p(-(threshold**ROWS)))


def _signatures(batches: Iterable[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            shingles, ranges = shingle_hashes(block)
            sets, set_ids = _distinct_sets(shingles, ranges)
            samples = minhashes(shingles, ranges, n_bands * ROWS, 1).reshape(n_bands, ROWS, block.n)
            bands = np.zeros((n_bands, block.n), np.uint64)
            for r in range(ROWS):
                bands = mix(bands * np.uint64(31) + samples[:, r])
            bands = mix(bands + np.arange(1, n_bands + 1, dtype=np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(block.first, block.n) for c in ("doc_id", "row")),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_ids.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(block.n + 1, dtype=np.int32) * n_bands, bands.T.ravel().view(np.int64)),
                ],
                ["doc_id", "row", "n_shingles", "set_id", "bands"],
            )


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            shingles, ranges = shingle_hashes(block)
            sets, set_ids = _distinct_sets(shingles, ranges)
            samples = minhashes(shingles, ranges, SKETCH_SAMPLES, 2)
            bit = mix(samples + np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64)[:, None]) % np.uint64(SKETCH_BITS)
            flips = np.bincount((bit.astype(np.int64) + np.arange(block.n) * SKETCH_BITS).ravel(), minlength=block.n * SKETCH_BITS)
            sketch = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
            parity = np.packbits(np.array([np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for s in sets], np.uint8)).view(np.int64)
            longs = np.arange(block.n + 1, dtype=np.int32) * (SKETCH_BITS // 64)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(set_ids.view(np.int64)),
                    pa.ListArray.from_arrays(longs, sketch),
                    pa.ListArray.from_arrays(longs, parity),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                ],
                ["id", "sketch", "parity", "shingles"],
            )


def sketch_limit(threshold: float) -> int:
    """Most differing sketch bits of a pair at ``threshold``, with five deviations to spare.

    Of k samples about k * (1 - threshold) differ. Each flips up to two of the n bits, and
    flips that meet cancel: d differing samples leave n / 2 * (1 - exp(-4 * d / n)) bits.
    """
    differing = SKETCH_SAMPLES * (1 - threshold) + 5 * math.sqrt(SKETCH_SAMPLES * threshold * (1 - threshold))
    bits = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))
    return math.ceil(bits + 2.5 * math.sqrt(bits / 2))


def _differing_bits(bitmap: str, a: str = "a", b: str = "b") -> F.Column:
    return F.expr(" + ".join(f"bit_count({a}.{bitmap}[{i}] ^ {b}.{bitmap}[{i}])" for i in range(SKETCH_BITS // 64)))


def _may_link(percent: int) -> F.Column:
    """Whether the bitmaps in the structs ``a`` and ``b`` allow the similarity.

    At similarity s at most (1 - s) / (1 + s) of both sets' shingles belong to only one.
    """
    unshared = (100 + percent) * _differing_bits("parity") <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    return unshared & (_differing_bits("sketch") <= sketch_limit(percent / 100))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    sized = sets.select("id", "shingles")
    both = pairs.join(sized.toDF("a", "set_a"), "a").join(sized.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Null and empty texts have no shingles and stay alone. Each row counts as a document of
    its own, also when it repeats an id. A component is named by its smallest id that is
    not null; a row without an id is kept only if its whole component has none. Other
    columns of ``docs`` are ignored. Equal shingle sets share a 64-bit id, so a billion
    different sets meet by accident with a probability of about 3%.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_bytes(text_column).alias("text"))
    texts = texts.withColumn("row", F.coalesce("doc_id", F.xxhash64("text")))
    signatures = functools.partial(_signatures, n_bands=band_count(percent / 100))
    signed = work.write(texts.mapInArrow(signatures, "doc_id long, row long, n_shingles long, set_id long, bands array<long>"), "signatures")

    classes = signed.filter("n_shingles > 0").groupBy(F.col("set_id").alias("id")).agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("row", "bands")).alias("one"))
    members = work.write(classes.select("id", "one.row", F.posexplode("one.bands").alias("band", "bucket")), "banded")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = work.write(members.join(shared, "bucket"), "members")
    work.drop("banded")

    met = members.select("row").distinct()
    sets = work.write(texts.join(met, "row", "left_semi").mapInArrow(_sketches, "id long, sketch array<long>, parity array<long>, shingles array<long>").dropDuplicates(["id"]), "sets")
    bitmaps = sets.select("id", F.struct("id", "sketch", "parity", F.size("shingles").alias("size")).alias("bitmaps"))

    apart, parts = members.select("id", "band", "bucket", F.col("id").alias("part")), None
    for turn in range(LEADER_ROUNDS):
        leaders = apart.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "part")).alias("leader"))
        pairs = apart.join(leaders, "bucket").filter("part != leader.part").select("id", F.col("leader.id").alias("leader")).distinct()
        closest = (
            pairs.join(bitmaps.toDF("id", "a"), "id").join(bitmaps.toDF("leader", "b"), "leader").filter(_may_link(percent))
            .groupBy(F.col("id").alias("a")).agg(F.min(F.struct(_differing_bits("parity"), "leader"))["leader"].alias("b"))
        )
        links = _confirmed(closest, sets, percent)
        parts = connected_components(links if parts is None else links.unionByName(parts.toDF("a", "b")), work, f"parts_{turn}")
        placed = apart.drop("part").join(parts.withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
        mixed = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high").select("bucket")
        apart = work.write(placed.join(mixed, "bucket").select("id", "band", "bucket", "part"), f"apart_{turn}")

    bands = classes.select("id", "one.bands")
    apart = work.write(apart.join(bitmaps, "id").join(bands, "id").select("bucket", "band", F.struct("part", "bands", "bitmaps.*").alias("a")), "apart")
    met_before = F.exists(F.sequence(F.lit(0), F.col("band")), lambda k: (k < F.col("band")) & (F.get("a.bands", k) == F.get("b.bands", k)))
    rest = apart.join(apart.select("bucket", F.col("a").alias("b")), "bucket")
    rest = rest.filter((F.col("a.id") < F.col("b.id")) & (F.col("a.part") != F.col("b.part")) & _may_link(percent) & ~met_before)
    links = _confirmed(rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), sets, percent)
    parts = connected_components(links.unionByName(parts.toDF("a", "b")), work, "parts")

    labels = classes.select("id", "doc_id").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = work.write(labels.join(named, "component").select(F.col("id").alias("set_id"), "component_id"), "labels")
    work.drop("members", "sets", "apart")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(labels, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and which document of it is kept."""
    return near_duplicates(read_table(spark, folder, "documents"))

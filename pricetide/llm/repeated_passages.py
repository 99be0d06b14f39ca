"""Removing passages of 200 bytes or more that occur elsewhere in the corpus.

Sorting all suffixes of a corpus is out of reach, so only text that can repeat is sorted:

1. Of every 200-byte string, the 32-byte part with the lowest hash is its anchor. Equal
   strings have equal anchors, so a string whose anchor occurs once cannot repeat.
2. Around each repeated anchor the surrounding bytes are cut out and lined up on it. Equal
   surroundings become one row, so thousands of copies cost as much as one.
3. The rows of an anchor are sorted column by column: from right to left, each column's
   characters refine the order by one stable sort, so the rows stay sorted by what follows.
   The common prefixes of neighbours follow from the step before. Neighbours that share 200
   bytes mark a repeated interval.
4. An anchor with very many different surroundings is not sorted in one task. There each
   200-byte string is counted by its hash, which spreads evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import Workspace, read_table, text_bytes
from .words import Block, blocks, prefix_hash, range_hash

SPAN, ANCHOR = 200, 32
BEFORE = SPAN - ANCHOR
WIDTH = BEFORE + SPAN
MERGED_ROWS = 20_000
# A task remembers so many rows that it has sent already.
SENT_ROWS = 500_000
# Fills a row where its document ends; UTF-8 never has this byte.
NOTHING = 0xFF
PLACE_BITS = np.uint64(28)


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all 200-byte strings within documents."""
    size = len(block.data)
    if size < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - ANCHOR + 1)
    hashes = range_hash(prefix_hash(block.data, fold_case=False), at, at + ANCHOR)
    # The lowest hash of each window; of equal ones, the rightmost.
    low = (hashes >> PLACE_BITS << PLACE_BITS) | ((np.uint64(1) << PLACE_BITS) - np.uint64(1) - at.astype(np.uint64))
    width, wanted = 1, BEFORE + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    inside = np.zeros(size + 1, np.int64)
    long = np.diff(block.offsets) >= SPAN
    np.add.at(inside, block.offsets[:-1][long], 1)
    np.add.at(inside, block.offsets[1:][long] - SPAN + 1, -1)
    chosen = low[np.cumsum(inside)[: len(low)] > 0]
    places = np.unique((np.uint64(1) << PLACE_BITS) - np.uint64(1) - (chosen & ((np.uint64(1) << PLACE_BITS) - np.uint64(1)))).astype(np.int64)
    return places, hashes[places]


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            places, hashes = anchors(block)
            ends = np.searchsorted(places, block.offsets).astype(np.int32)
            texts = [block.data[a:b] for a, b in zip(block.offsets, block.offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(block.first, block.n) for k in (0, 1)), pa.array(np.diff(block.offsets)), pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.ListArray.from_arrays(ends, hashes.view(np.int64))],
                ["row", "doc_id", "n_bytes", "sha256", "anchors"],
            )


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows around the repeated anchors of each text; equal rows of a task carry their bytes once."""
    sent: set[int] = set()
    for batch in batches:
        for block in blocks(batch.column(1)):
            places, hashes = anchors(block)
            owner = np.searchsorted(block.offsets, places, side="right") - 1
            wanted = batch.column(2).slice(block.first, block.n)
            ends = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy())])
            repeated = wanted.flatten().to_numpy().view(np.uint64)
            keep = np.zeros(len(places), bool)
            for i in range(block.n):
                a, b = np.searchsorted(owner, [i, i + 1])
                keep[a:b] = np.isin(hashes[a:b], repeated[ends[i] : ends[i + 1]])
            places, hashes, owner = places[keep], hashes[keep], owner[keep]
            begin = np.maximum(places - BEFORE, block.offsets[owner])
            end = np.minimum(places + SPAN, block.offsets[owner + 1])
            # The place of the anchor within a row counts, as rows at a document's start are cut.
            same = range_hash(prefix_hash(block.data, fold_case=False), begin, end) + (places - begin).astype(np.uint64)
            distinct, first = np.unique(same, return_index=True)
            text: list[bytes | None] = [None] * len(places)
            if len(sent) > SENT_ROWS:
                sent.clear()
            new = [i for key, i in zip(distinct.tolist(), first.tolist()) if key not in sent]
            sent.update(distinct.tolist())
            for i in new:
                row = np.full(WIDTH, NOTHING, np.uint8)
                row[begin[i] - places[i] + BEFORE : end[i] - places[i] + BEFORE] = block.data[begin[i] : end[i]]
                text[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + block.first)), pa.array(places - BEFORE - block.offsets[owner]), pa.array(hashes.view(np.int64)), pa.array(same.view(np.int64)), pa.array(text, pa.binary())],
                ["row", "at", "anchor", "around", "bytes"],
            )


def repeated_starts(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Whether the 200 bytes from each of the first columns also stand in another row.

    ``rows`` (n, WIDTH) of one group share their anchor's columns; ``groups`` numbers them.
    """
    n = len(rows)
    found = np.zeros((n, BEFORE + 1), bool)
    order = np.argsort(groups, kind="stable")
    joined = np.zeros(n, bool)
    joined[1:] = groups[order][1:] == groups[order][:-1]
    sorted_groups = groups[order]
    common = np.zeros(n, np.int64)
    columns = np.ascontiguousarray(rows.T)
    for j in range(WIDTH - 1, -1, -1):
        if BEFORE <= j < SPAN:
            common[joined] += 1
        else:
            letter = columns[j][order]
            step = np.argsort(letter, kind="stable")
            step = step[np.argsort(sorted_groups[step], kind="stable")]
            letter = letter[step]
            same = np.zeros(n, bool)
            same[1:] = joined[1:] & (letter[1:] == letter[:-1])
            # Neighbours share one byte more than the least that lay between them before.
            b = np.flatnonzero(same)
            low, high = step[b - 1] + 1, step[b] + 1
            shared = common[high - 1].copy()
            apart = np.flatnonzero(high - low > 1)
            if len(apart):
                padded = np.append(common, 0)
                shared[apart] = np.minimum.reduceat(padded, np.stack([low[apart], high[apart]], axis=1).ravel())[::2]
            common = np.zeros(n, np.int64)
            common[b] = shared + 1
            order = order[step]
        if j <= BEFORE:
            long = np.flatnonzero(common >= SPAN)
            found[order[long], j] = True
            found[order[long - 1], j] = True
    return found


def _within(rows: np.ndarray) -> np.ndarray:
    """Which 200-byte strings of each row lie wholly in its document."""
    missing = np.zeros((len(rows), WIDTH + 1), np.int64)
    np.cumsum(rows == NOTHING, axis=1, out=missing[:, 1:])
    return missing[:, SPAN:] == missing[:, : BEFORE + 1]


def _as_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def _merge(table: pa.Table) -> pa.Table:
    """Sort the rows of some anchors together; returns the repeated starts of each row as a bitmap."""
    rows = _as_rows(table["bytes"])
    _, groups = np.unique(table["anchor"].to_numpy(), return_inverse=True)
    found = repeated_starts(rows, groups.astype(np.uint16 if len(rows) < 1 << 16 else np.int64))
    found |= (table["n"].to_numpy() > 1)[:, None]
    bits = np.packbits(found & _within(rows), axis=1)
    return pa.table({"anchor": table["anchor"], "around": table["around"], "starts": pa.array([b.tobytes() for b in bits], pa.binary())})


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 200-byte string of each row by its hash, for anchors with very many rows."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 2000):
            part = batch.slice(lo, 2000)
            rows = _as_rows(part.column(2))
            prefix = prefix_hash(rows.ravel(), fold_case=False)
            i, j = np.nonzero(_within(rows))
            at = i * WIDTH + j
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(i)), part.column(1).take(pa.array(i)), pa.array(j.astype(np.int32)), pa.array(range_hash(prefix, at, at + SPAN).view(np.int64)), part.column(3).take(pa.array(i))], ["anchor", "around", "start", "string", "n"])


def _bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.zeros((batch.num_rows, BEFORE + 1), np.uint8)
        for i, starts in enumerate(batch.column(2).to_pylist()):
            bits[i, starts] = 1
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())], ["anchor", "around", "starts"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the bytes under its repeated strings."""
    for batch in batches:
        out = []
        for row, text, marks in zip(*(batch.column(k).to_pylist() for k in range(3))):
            edge = np.zeros(len(text) + SPAN + WIDTH + 1, np.int64)
            for mark in marks:
                starts = np.flatnonzero(np.unpackbits(np.frombuffer(mark["starts"], np.uint8))[: BEFORE + 1]) + mark["at"]
                edge[starts] += 1
                edge[starts + SPAN] -= 1
            gone = np.cumsum(edge)[: len(text)] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((row, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept))
        if out:
            row, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])], ["row", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``.

    ``kept`` holds the remaining bytes of documents that lose any, else null; leave it out with
    ``with_text=False``. A cut may fall inside a character. Every occurrence of a repeated
    string is removed, the first too. Null and empty texts have no bytes. Each row counts as a
    document of its own, also with a repeated or null id.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), text_bytes(text_column).alias("text"))
    texts = work.write(numbered, "texts")
    kind = docs.schema[id_column].dataType.simpleString()
    survey = work.write(texts.mapInArrow(_survey, f"row long, doc_id {kind}, n_bytes long, sha256 string, anchors array<long>"), "survey")
    placed = survey.select("row", F.explode("anchors").alias("anchor"))
    repeated = placed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    wanted = placed.join(repeated, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("wanted"))
    candidates = work.write(texts.select("row", "text").join(wanted, "row"), "candidates")
    work.drop("texts")
    around = work.write(candidates.mapInArrow(_surroundings, "row long, at long, anchor long, around long, bytes binary"), "around")

    distinct = work.write(around.groupBy("anchor", "around").agg(F.max("bytes").alias("bytes"), F.count("*").alias("n")), "distinct")
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("size"))
    # At most one anchor for every MERGED_ROWS rows, so the rows themselves need not move to be told apart.
    crowded = F.broadcast(sizes.filter(F.col("size") > MERGED_ROWS).select("anchor"))
    n_parts = distinct.count() // MERGED_ROWS + 1
    part = F.pmod(F.xxhash64("anchor"), F.lit(n_parts)).alias("part")
    merged = distinct.join(crowded, "anchor", "left_anti").groupBy(part).applyInArrow(_merge, "anchor long, around long, starts binary")
    strings = distinct.join(crowded, "anchor").select("anchor", "around", "bytes", "n").mapInArrow(_strings, "anchor long, around long, start int, string long, n long")
    twice = strings.groupBy("anchor", "start", "string").agg(F.sum("n").alias("n")).filter("n > 1").drop("n")
    counted = strings.drop("n").join(twice, ["anchor", "start", "string"]).groupBy("anchor", "around").agg(F.collect_list("start").alias("starts"))
    starts = merged.unionByName(counted.mapInArrow(_bitmaps, "anchor long, around long, starts binary")).filter(F.col("starts") != F.lit(bytes((BEFORE + 8) // 8)))
    starts = work.write(starts, "starts")
    work.drop("distinct")
    marks = around.select("row", "at", "anchor", "around").join(starts, ["anchor", "around"]).groupBy("row").agg(F.collect_list(F.struct("at", "starts")).alias("marks"))
    cut = candidates.select("row", "text").join(marks, "row").mapInArrow(_cut, "row long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    cut = work.write(cut if with_text else cut.drop("kept"), "cut")
    work.drop("candidates", "around", "starts")
    return survey.drop("anchors").join(cut, "row", "left").select(
        "doc_id", "n_bytes", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), *(["kept"] if with_text else [])
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    return without_repeats(read_table(spark, folder, "documents"), with_text=False)

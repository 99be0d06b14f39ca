"""Text probabilities from a hashed maximum-entropy model of words in context.

A word's probability has three factors: that of its class, that of its unit (a hash bucket of
words) within the class, and the word's smoothed share of the unit. The first two depend on
the words before it.

* A softmax over hashed features gives the class: the word before, the one before that
  (skipping one), and both together. Its weights have a fixed size. Each round compares how often
  classes came with features to what the weights expect, summed over all tasks, and takes a step.
* Each class and unit that followed a word, or two words, in training has a weight for just that
  context. There are as many of these as the texts have distinct n-grams, so they are never
  gathered: tokens go to parts by the word before them, and each part fits the weights of its
  own contexts and scores its tokens. Steps move what the model expects of an n-gram towards
  how often it was seen, less a discount, as rare sightings overstate what comes next.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import Workspace, read_table, text_bytes
from .words import LOWER, Block, blocks, mix, prefix_hash, range_hash, segment_reduce

CLASSES = 32
UNIT_BITS = 20
TEMPLATES, BUCKETS = 3, 2048
ROUNDS, STEP_TOKENS, CLASS_PRIOR = 6, 8192, 2.0
FIT_STEPS, FIT_RATE, DISCOUNT = 5, 0.7, 0.3
# Tokens are spread over one part for so many; a more frequent word's contexts are split further.
PART_TOKENS = 1 << 20
# Tokens in context are sent in so many turns, as each turn's take several times the room of the texts' files.
TURNS = 2
# Counts of words that make up this share of the training tokens are sent to every task.
FREQUENT = 1 / 65536
# Sums of so many neighbouring documents travel together.
GROUP_ROWS = 1024
COUNTED_TOGETHER = 1 << 22


def read_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and document ranges.

    Each document ends with the end token, id 0. The last five bits of an id are its class,
    which comes from the word's ending, so that unseen words have one too.
    """
    begin, end, bounds = block.words()
    hashes = range_hash(prefix_hash(block.data), begin, end)
    last = [LOWER[block.data[np.maximum(end - k, begin)]].astype(np.uint64) for k in (1, 2)]
    classes = mix(last[0] | last[1] << np.uint64(8)) % np.uint64(CLASSES - 1) + np.uint64(1)
    ranges = bounds + np.arange(block.n + 1)
    ids = np.zeros(ranges[-1], np.uint64)
    ids[np.arange(len(begin)) + np.repeat(np.arange(block.n), np.diff(bounds))] = hashes & ~np.uint64(CLASSES - 1) | classes
    return ids, ranges


def units(ids: np.ndarray) -> np.ndarray:
    """The unit of each token; its last five bits are the class."""
    return ((ids >> np.uint64(69 - UNIT_BITS)) << np.uint64(5) | ids & np.uint64(CLASSES - 1)).astype(np.int64)


def contexts(unit: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each token and the one before that; end tokens stand before a text."""
    one, two = np.zeros_like(unit), np.zeros_like(unit)
    one[1:] = unit[:-1]
    one[ranges[:-1]] = 0
    two[1:] = one[:-1]
    two[ranges[:-1]] = 0
    return one, two


def class_features(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """One row of the class weights per template and token."""
    keys = np.stack([one, two + (1 << UNIT_BITS), (one + 2 << UNIT_BITS) + two]).astype(np.uint64)
    return (mix(keys) % np.uint64(BUCKETS)).astype(np.int64) + np.arange(TEMPLATES)[:, None] * BUCKETS


def class_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes for each token."""
    x = weights[features[0]]
    for row in features[1:]:
        x = x + weights[row]
    x -= x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _compare(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each class came with each feature in a task's texts, then how often the weights expect it."""
    sums = np.zeros((2, CLASSES, len(weights)))
    for batch in batches:
        for block in blocks(batch.column(0)):
            ids, ranges = read_tokens(block)
            unit = units(ids)
            features, classes = class_features(*contexts(unit, ranges)), unit % CLASSES
            sums[0] += np.bincount((classes * len(weights) + features).ravel(), minlength=sums[0].size).reshape(sums[0].shape)
            for a in range(0, len(ids), STEP_TOKENS):
                rows = features[:, a : a + STEP_TOKENS]
                likely = np.exp(class_logits(weights, rows)).T.astype(float, order="C")
                for row in rows:
                    for c in range(CLASSES):
                        sums[1, c] += np.bincount(row, likely[c], len(weights))
    ends = np.arange(len(weights) + 1, dtype=np.int32) * 2 * CLASSES
    if sums.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.ListArray.from_arrays(ends, sums.reshape(2 * CLASSES, -1).T.ravel())], ["feature", "sums"])


def stepped(weights: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """The weights moved towards what was seen; features seen rarely move little."""
    return weights + (np.log((seen + CLASS_PRIOR) / (expected + CLASS_PRIOR)) / TEMPLATES).astype(np.float32)


def train_class_weights(texts: DataFrame) -> np.ndarray:
    """Class weights, a table of fixed size; zeros without texts.

    Each round reads its share of the texts, chosen by their content, and adds up what all tasks
    found before it takes a step. So the weights do not depend on how rows are dealt to tasks.
    """
    weights = np.zeros((TEMPLATES * BUCKETS, CLASSES), np.float32)
    for k in range(ROUNDS):
        parts = texts.filter(F.crc32("text") % ROUNDS == k).select("text").mapInArrow(functools.partial(_compare, weights=weights), "feature long, sums array<double>")
        sums = np.zeros((len(weights), 2 * CLASSES))
        for row in parts.groupBy("feature").agg(*(F.sum(F.col("sums")[c]) for c in range(2 * CLASSES))).collect():
            sums[row.feature] = row[1:]
        weights = stepped(weights, sums[:, :CLASSES], sums[:, CLASSES:])
    return weights


def fit_contexts(seen: np.ndarray, base: np.ndarray, pair: np.ndarray, context: np.ndarray, total: Callable, expected: Callable) -> np.ndarray:
    """Log10 probabilities of outcomes that stand in two-word contexts, in three rows.

    ``seen`` counts each outcome's sightings in its ``context``; ``pair`` numbers it together with
    the last word alone. ``total`` maps the weights of all pairs to each context's sum of
    probabilities before two-word weights, ``expected`` maps a factor per context to each
    pair's sum of base probabilities times it. The second row leaves out the outcome's
    two-word weight, the third both of its weights.
    """
    often, pairs = np.bincount(context, seen), np.bincount(pair, seen)
    short, long = np.ones(len(pairs)), np.ones(len(seen))
    for step in range(FIT_STEPS + 1):
        likely = base * short[pair]
        more = likely * (long - 1)
        sums = np.maximum(total(short) + np.bincount(context, more, len(often)), 1e-30)
        if step == FIT_STEPS:
            break
        share = often / sums
        mean_long = share[context] * likely * long
        mean_short = short * expected(share) + np.bincount(pair, share[context] * more)
        long[seen > 0] *= ((seen - DISCOUNT)[seen > 0] / mean_long[seen > 0]) ** FIT_RATE
        short[pairs > 0] *= ((pairs - DISCOUNT)[pairs > 0] / mean_short[pairs > 0]) ** FIT_RATE
    sums = sums[context]
    without = np.maximum(sums - more, likely)
    return np.log10([likely * long / sums, likely / without, base / np.maximum(without - likely + base, base)])


def context_probabilities(keys: np.ndarray, learn: np.ndarray, docs: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's class and unit in its context.

    ``keys`` packs the unit before a token, the one before that, and its own. A document's own
    n-grams do not count for its score, or texts learned from would all look likely.
    """
    classes = np.bincount(np.arange(len(sizes)) % CLASSES, sizes)
    unit_mask = (1 << UNIT_BITS) - 1
    out = np.zeros(len(keys))
    for words in (False, True):
        # The outcome is a class after one or two words, then a unit after those and its class.
        last, before, unit = keys >> 2 * UNIT_BITS, keys >> UNIT_BITS & unit_mask, keys & unit_mask
        if words:
            rows, place = np.unique(((last << 5 | unit % CLASSES) << UNIT_BITS | before) << UNIT_BITS - 5 | unit >> 5, return_inverse=True)
            group, above = rows >> UNIT_BITS - 5, rows >> 2 * UNIT_BITS - 5
            kind = above % CLASSES
            outcome = (rows & unit_mask >> 5) << 5 | kind
        else:
            rows, place = np.unique((last << UNIT_BITS | before) << 5 | unit % CLASSES, return_inverse=True)
            group, above = rows >> 5, rows >> UNIT_BITS + 5
            kind = outcome = rows % CLASSES
        first, context = numbered(group)
        _, short = numbered(above)
        _, pair_first, pair = np.unique(short << UNIT_BITS | outcome, return_index=True, return_inverse=True)
        up, pair_up = short[first], short[pair_first]
        n_short = short[-1] + 1
        if words:
            base = sizes[outcome] / classes[kind]
            pair_base = base[pair_first]
            total = lambda w: (1 + np.bincount(pair_up, pair_base * (w - 1), n_short))[up]
            expected = lambda x: pair_base * np.bincount(up, x, n_short)[pair_up]
        else:
            features = class_features(above[first], group[first] & unit_mask)
            even = np.empty((CLASSES, len(first)), np.float32)
            for a in range(0, len(first), STEP_TOKENS):
                even[:, a : a + STEP_TOKENS] = np.exp(class_logits(weights, features[:, a : a + STEP_TOKENS])).T
            base, pair_kind = even[kind, context].astype(float), outcome[pair_first]

            def total(w: np.ndarray) -> np.ndarray:
                table = np.ones((CLASSES, n_short), np.float32)
                table[pair_kind, pair_up] = w
                return sum((even[c] * table[c][up] for c in range(CLASSES)), np.zeros(len(up)))

            def expected(x: np.ndarray) -> np.ndarray:
                return np.stack([np.bincount(up, x * even[c], n_short) for c in range(CLASSES)])[pair_kind, pair_up]

        seen = np.bincount(place, learn, len(rows))
        scores = fit_contexts(seen, base, pair, context, total, expected)
        alone = sum(in_one_document(x[learn], docs[learn], len(rows))[x] for x in (place, pair[place]))
        out += scores[alone * learn, place]
    return out


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value of a sorted array begins, and the number of every entry's value."""
    new = np.append(True, values[1:] != values[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def in_one_document(place: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` numbers, 1 if all entries of ``place`` with it belong to one document, else 0."""
    owner = np.zeros(n, np.int64)
    owner[place] = docs
    return (np.bincount(place, owner[place] != docs, n) == 0).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for block in blocks(batch.column(0)):
            held.append(read_tokens(block)[0])
            n += len(held[-1])
            if n >= COUNTED_TOGETHER:
                yield counted()
                held, n = [], 0
    if held:
        yield counted()


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each range of ``values``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, Block]]:
    """Blocks of one group of rows each: the group, the documents' places in it and whether to learn from them."""
    rows, learn = batch.column("row").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(rows // GROUP_ROWS)) + 1).tolist(), len(rows)] if len(rows) else []
    for a, b in zip(edges, edges[1:]):
        for block in blocks(batch.column("text").slice(a, b - a)):
            own = slice(a + block.first, a + block.first + block.n)
            yield int(rows[a] // GROUP_ROWS), rows[own] % GROUP_ROWS, learn[own], block


def _sent(batches: Iterable[pa.RecordBatch], n_parts: int, sizes: np.ndarray, frequent: np.ndarray | None, turn: int = 0, turns: int = 1) -> Iterator[pa.RecordBatch]:
    """Tokens as messages to parts: words by themselves if ``frequent`` ones are given, else in context.

    Each of the ``turns`` serves parts of its own.
    """
    for batch in batches:
        for group, docs, learn, block in _pieces(batch):
            ids, ranges = read_tokens(block)
            owner = np.repeat((docs * 2 + learn).astype(np.int16), np.diff(ranges))
            if frequent is not None:
                rest = ~np.isin(ids, frequent)
                keys, owner = ids[rest], owner[rest]
                parts = mix(keys) % np.uint64(n_parts)
            else:
                unit = units(ids)
                one, two = contexts(unit, ranges)
                keys = ((one << UNIT_BITS | two) << UNIT_BITS | unit).view(np.uint64)
                stretch = mix(np.arange(len(ids), dtype=np.uint64) // np.uint64(4096) + np.uint64(group * GROUP_ROWS + int(docs[0])))
                parts = (mix(one.astype(np.uint64)) + stretch % (sizes[one] // PART_TOKENS + 1).astype(np.uint64)) % np.uint64(n_parts)
            if turns > 1:
                served = parts % np.uint64(turns) == turn
                keys, owner, parts = keys[served], owner[served], parts[served]
            order = np.argsort(parts, kind="stable")
            used, starts = np.unique(parts[order], return_index=True)
            bounds, owner = np.append(starts, len(keys)), owner[order]
            # Steps from token to token are mostly 0, so they take little room on the way.
            steps = np.diff(owner, prepend=owner[:1])
            steps[starts] = owner[starts]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(np.full(len(used), group)), _binaries(keys[order], bounds), _binaries(steps, bounds)], ["part", "group", "keys", "docs"])


def _summed(table: pa.Table, score: Callable) -> pa.Table:
    """Each document's sums over one part's tokens: known words, their log10 counts, and context scores."""
    keys, steps = _joined(table["keys"], np.uint64), _joined(table["docs"], np.int16)
    lengths = pc.binary_length(table["keys"]).to_numpy() // 8
    starts, owner = np.cumsum(lengths) - lengths, np.cumsum(steps, dtype=np.int64)
    owner -= np.repeat(owner[starts] - steps[starts], lengths)
    groups, number = np.unique(table["group"].to_numpy(), return_inverse=True)
    docs = np.repeat(number, lengths) * GROUP_ROWS + owner // 2
    used, place = np.unique(docs, return_inverse=True)
    bounds = np.searchsorted(used, np.arange(len(groups) + 1) * GROUP_ROWS)
    sums = [np.bincount(place, x, len(used)) for x in score(keys, owner % 2 == 1, docs)]
    return pa.table([pa.array(groups), *(_binaries(x, bounds) for x in ((used % GROUP_ROWS).astype(np.int16), *sums))], ["group", "docs", "known", "counts", "context"])


def _added(table: pa.Table) -> pa.Table:
    """The sums of one group's documents over all parts."""
    used, place = np.unique(_joined(table["docs"], np.int16), return_inverse=True)
    sums = (np.bincount(place, _joined(table[x], float), len(used)) for x in ("known", "counts", "context"))
    return pa.table([table["group"].slice(0, 1), *(_binaries(x, np.array([0, len(used)])) for x in (used, *sums))], table.column_names)


def text_probabilities(docs: DataFrame, training: F.Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``training`` selects the documents to learn from. ``base_score`` is the log10 probability
    under smoothed word counts alone, ``score`` that of the model. Null and empty texts are one
    end token. Each row counts on its own, also with a repeated or null id. Without training
    documents all words are unseen and all classes equally likely.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "language-model")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), text_bytes(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    texts = work.write(texts, "texts")
    learn = texts.filter("learn")
    counts = work.write(learn.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    word = F.col("word")
    unit = F.shiftleft(F.shiftrightunsigned(word, 69 - UNIT_BITS), 5).bitwiseOR(word.bitwiseAND(CLASSES - 1))
    by_unit = counts.groupBy(unit.alias("unit")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    sizes = np.ones(1 << UNIT_BITS)
    sizes[by_unit["unit"].to_numpy()] += by_unit["n"].to_numpy()
    top = counts.filter(F.col("n") > min(n_train * FREQUENT, PART_TOKENS)).orderBy("word").toArrow()
    frequent, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((train_class_weights(learn), sizes, frequent[order], times[order]))
    n_parts = n_train // PART_TOKENS + 1
    turns = min(TURNS, n_parts)

    def send_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sent(batches, n_parts, shared.value[1], shared.value[2])

    def send_contexts(batches: Iterable[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        return _sent(batches, n_parts, shared.value[1], None, turn, turns)

    def count_words(table: pa.Table) -> pa.Table:
        def score(keys: np.ndarray, learn: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
            _, place = np.unique(keys, return_inverse=True)
            seen = np.bincount(place, learn)[place]
            return seen > 0, np.log10(seen + 1), np.zeros(len(keys))
        return _summed(table, score)

    def score_contexts(table: pa.Table) -> pa.Table:
        def score(keys: np.ndarray, learn: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
            none = np.zeros(len(keys))
            return none, none, context_probabilities(keys.view(np.int64), learn, docs, *shared.value[:2])
        return _summed(table, score)

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's sums over its frequent words, and its words' shares of their units."""
        _, sizes, frequent, times = shared.value
        for batch in batches:
            ready = []
            for block in blocks(batch.column("text")):
                ids, ranges = read_tokens(block)
                place = np.minimum(np.searchsorted(frequent, ids), max(len(frequent) - 1, 0))
                found = frequent[place] == ids if len(frequent) else np.zeros(len(ids), bool)
                seen = np.where(found, np.log10((times[place] if len(times) else 0) + np.ones(len(ids))), 0)
                ready.append([np.diff(ranges), *(segment_reduce(np.add, x, ranges, 0) for x in (found.astype(np.int64), seen, -np.log10(sizes[units(ids)])))])
            if ready:
                n, known, seen, share = map(np.concatenate, zip(*ready))
                rows = batch.column("row")
                yield pa.RecordBatch.from_arrays([pa.array(rows.to_numpy() // GROUP_ROWS), rows, batch.column("doc_id"), *map(pa.array, (n, known, seen, share))], ["group", "row", "doc_id", "n_tokens", "n_known", "seen", "share"])

    def finish(rows: pa.Table, sums: pa.Table) -> pa.Table:
        place = rows["row"].to_numpy() % GROUP_ROWS
        at = _joined(sums["docs"], np.int16)
        known, seen, context = (np.bincount(at, _joined(sums[x], float), GROUP_ROWS)[place] for x in ("known", "counts", "context"))
        n, seen = rows["n_tokens"].to_numpy(), seen + rows["seen"].to_numpy()
        base = seen - n * np.log10(n_train + n_words + 1)
        columns = n, rows["n_known"].to_numpy() + known.astype(np.int64), np.full(len(n), n_train), base, seen + rows["share"].to_numpy() + context
        return pa.table([rows["doc_id"], *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    doc_id = T.StructField("doc_id", docs.schema[id_column].dataType)
    longs, doubles = (lambda *names: [T.StructField(x, T.LongType()) for x in names]), (lambda *names: [T.StructField(x, T.DoubleType()) for x in names])
    started = texts.mapInArrow(begin, T.StructType([*longs("group", "row"), doc_id, *longs("n_tokens", "n_known"), *doubles("seen", "share")]))
    message, sums = "part long, group long, keys binary, docs binary", "group long, docs binary, known binary, counts binary, context binary"
    tokens = texts.select("row", "text", "learn")
    sent = [(send_words, count_words), *((functools.partial(send_contexts, turn=k), score_contexts) for k in range(turns))]
    # Each table is small, and the tokens sent for one are gone before the next are sent.
    added = [work.write(tokens.mapInArrow(send, message).groupBy("part").applyInArrow(score, sums).groupBy("group").applyInArrow(_added, sums), f"sums-{k}") for k, (send, score) in enumerate(sent)]
    sums = functools.reduce(DataFrame.union, added)
    schema = T.StructType([doc_id, *longs("n_tokens", "n_known", "train_tokens"), *doubles("base_score", "score")])
    return started.groupBy("group").cogroup(sums.groupBy("group")).applyInArrow(finish, schema)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document; a seventh of the ids never takes part in training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = text_probabilities(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.llm import language_model, line_rules, quality_model
from pricetide.llm.words import blocks

WORD = r"[^\x20\x09-\x0D]+"


def test_statistics_equal_brute_force(odd_docs, odd_texts):
    for row in line_rules.quality_rules(odd_docs, line_rules.fit_line_field([])).filter("doc_id is not null").collect():
        text = odd_texts[row.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.kept == (len(words) >= 50 and len(repeated) * 2 <= len(words))


def test_decoding_finds_the_likeliest_states():
    draw = np.random.default_rng(1)
    field = line_rules.LineField(draw.normal(size=line_rules.N_FEATURES), draw.normal(size=(2, 2)))
    features, bounds = draw.normal(size=(12, line_rules.N_FEATURES)), np.array([0, 5, 5, 12])
    states = field.decode(features, bounds)
    for a, b in zip(bounds, bounds[1:]):
        paths = [[n >> k & 1 for k in range(b - a)] for n in range(1 << (b - a))]
        score = lambda p: sum(s * (f @ field.weights) for s, f in zip(p, features[a:b])) + sum(field.moves[x, y] for x, y in zip(p, p[1:]))
        assert states[a:b].tolist() == max(paths, key=score)


def test_field_finds_where_boilerplate_begins(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    field = line_rules.train_line_field(docs, labels.filter("doc_id % 3 != 0"))
    unseen = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id").filter("size(split(text, '\\n')) BETWEEN 4 AND 40").orderBy("doc_id").collect()
    good, bad = ([r.text for r in unseen if r.quality == q] for q in (1, 0))
    right = []
    for first, second in zip(good, bad):
        block = next(blocks(pa.array([f"{first}\n{second}".encode()], pa.binary())))
        lines = line_rules.read_lines(block)
        border = sum(1 for line in first.split("\n") if line.strip())
        right.append(np.mean(field.decode(lines.features, lines.bounds) == (np.arange(len(lines.words)) < border)))
    assert len(right) >= 5 and np.mean(right) > 0.9


def test_quality_models_hold_up_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    seen, truth = F.col("doc_id") % 3 != 0, {r.doc_id: r.quality for r in labels.filter("doc_id % 3 = 0").collect()}
    vectors = quality_model.word_vectors(docs)
    network = quality_model.train_quality_network(docs, labels.filter(seen), vectors)
    predicted = {r.doc_id: r.predicted for r in quality_model.quality_scores(docs, vectors, network).collect()}
    assert np.mean([predicted[i] == q for i, q in truth.items()]) > 0.9
    judged = {r.doc_id: r for r in line_rules.quality_rules(docs, line_rules.train_line_field(docs, labels.filter(seen))).collect()}
    assert np.mean([judged[i].kept == bool(q) for i, q in truth.items() if not judged[i].base_failed]) > 0.9


def test_word_counts_and_scores(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 200)
    tokens = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(odd_texts)}
    counts = Counter(w for i, t in tokens.items() if i % 4 for w in t)
    total = sum(counts.values())
    for row in language_model.text_probabilities(odd_docs, F.col("doc_id") % 4 != 0).filter("doc_id is not null").collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0


def test_every_token_is_sent_in_exactly_one_turn():
    texts = pa.array([b"some words of a text", b"and of one more"], pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1]), texts, pa.array([True, False])], ["row", "text", "learn"])
    sizes = np.ones(1 << language_model.UNIT_BITS)
    sent = lambda *turn: [p for b in language_model._sent([batch], 5, sizes, None, *turn) for p in zip(*(b.column(k).to_pylist() for k in (0, 2, 3)))]
    turns = [sent(k, 2) for k in range(2)]
    assert all(turns) and sorted(turns[0] + turns[1]) == sorted(sent())


def test_context_tells_words_with_equal_endings_apart(spark):
    learned = ["the red winter came", "the bad hunter came"] * 20
    asked = ["the red winter came", "the red hunter came", "the bad hunter came", "the bad winter came"]
    docs = spark.createDataFrame(list(enumerate(asked + learned)), "doc_id long, text string").repartition(3)
    scores = {r.doc_id: r.score for r in language_model.text_probabilities(docs, F.col("doc_id") >= len(asked)).collect()}
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_documents_do_not_vouch_for_themselves(spark):
    docs = spark.createDataFrame([(0, "a text like no other"), (1, "a text like no other"), (2, "much else is here")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.text_probabilities(docs, F.col("doc_id") > 0).collect()}
    assert scores[0] > scores[1] + 1


def test_probabilities_add_up_to_one_in_every_context():
    draw = np.random.default_rng(4)
    bits, weights = language_model.UNIT_BITS, draw.normal(size=(language_model.TEMPLATES * language_model.BUCKETS, language_model.CLASSES)).astype(np.float32)
    words = draw.choice(1 << bits, 60, replace=False)
    sizes = np.zeros(1 << bits)
    sizes[words] = draw.integers(1, 50, 60)
    sizes[:language_model.CLASSES] += 1  # every class has a unit
    every = np.flatnonzero(sizes)
    learned = draw.choice(words[:8], (3, 4000))
    asked = [(words[0], words[1]), (words[2], words[2]), (words[0], words[50]), (words[50], words[51])]
    one, two, unit = np.concatenate([learned, *([np.full(len(every), a), np.full(len(every), b), every] for a, b in asked)], axis=1)
    learn = np.arange(len(unit)) < 4000
    scores = language_model.context_probabilities((one << bits | two) << bits | unit, learn, np.arange(len(unit)) // 40, weights, sizes)
    for likely in np.split(10 ** scores[4000:], len(asked)):
        assert likely.sum() == pytest.approx(1, rel=1e-4)


def test_unseen_texts_are_likelier_in_context_however_rows_are_dealt(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    runs = [{r.doc_id: r for r in language_model.text_probabilities(docs.repartition(n, "doc_id"), F.col("doc_id") % 7 != 2).collect()} for n in (1, 6)]
    unseen = [i for i in runs[0] if i % 7 == 2]
    assert sum(runs[0][i].score for i in unseen) > 0.95 * sum(runs[0][i].base_score for i in unseen)
    assert np.mean([abs(runs[0][i].score - runs[1][i].score) / runs[0][i].n_tokens for i in runs[0]]) < 0.02


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = quality_model.word_vectors(no_docs)
    assert quality_model.quality_scores(no_docs, vectors, quality_model.train_quality_network(no_docs, labels, vectors)).count() == 0
    assert line_rules.keep_good_documents(no_docs, line_rules.train_line_field(no_docs, labels)).count() == 0
    assert language_model.text_probabilities(no_docs, F.lit(True)).count() == 0

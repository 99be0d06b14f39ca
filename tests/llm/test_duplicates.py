import hashlib
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.llm import near_duplicates, repeated_passages
from pricetide.llm.components import connected_components
from pricetide.llm.shared import Workspace


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(odd_docs, odd_texts):
    sets = [shingles(t) for t in odd_texts]
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert got.pop(None) == (1, None, True)
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


@pytest.fixture
def spread_tables(spark):
    """Every file of a written table becomes a task of its own when it is read."""
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "1k"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    table = Workspace(spark, "test").write(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 7


def test_components_that_span_tasks(spark, spread_tables):
    test_components_of_a_path_and_a_star(spark)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"), "parts")
    assert {r.id: r.component for r in found.collect()} == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("merged_rows", [20_000, 2])
def test_repeats_equal_brute_force(odd_docs, odd_texts, monkeypatch, merged_rows):
    monkeypatch.setattr(repeated_passages, "MERGED_ROWS", merged_rows)
    texts = [(t or "").encode() for t in odd_texts]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeated_passages.without_repeats(odd_docs).filter("doc_id is not null").collect():
        text = texts[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and row.kept in (None, kept)


def test_passages_of_shuffled_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    rows = lambda df: sorted((r.doc_id, r.n_removed, r.kept_sha256) for r in repeated_passages.without_repeats(df).collect())
    assert rows(docs.repartition(3).where("doc_id >= 0").repartition(7)) == rows(docs)


def test_empty_tables(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.without_repeats(no_docs).count() == 0

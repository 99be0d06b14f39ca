"""The reports over a folder of tables, against plain Python on the small tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pricetide.llm import language_model, personal_data, quality_model, repeated_passages, sharding

SPAN = repeated_passages.SPAN


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def held_out(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n == 2


def test_shards(spark, sf0001, texts):
    rows = sharding.document_shards(spark, sf0001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law) for r in rows} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "key") for i, t in texts.items()}
    assert all(0 <= r.shard < 40 and r.grown_shard in (r.shard, 40) for r in rows)
    slots = sorted((r.shard, r.slot) for r in rows)
    assert slots == [(s, k) for s, n in sorted(Counter(r.shard for r in rows).items()) for k in range(n)]


def test_personal_data(spark, sf0001, texts):
    emails = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    rows = personal_data.document_personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_ip for r in rows) > 0
    for r in rows:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert r.n_email == len(list(re.finditer(emails, texts[r.doc_id])))
        assert len(spans) >= r.n_email + r.n_ip + r.n_card + r.n_phone
        assert [int(s[1]) for s in spans] == sorted(int(s[1]) for s in spans)
        if len(spans) == r.n_email + r.n_ip + r.n_card + r.n_phone:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_repeated_passages(spark, sf0001, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(t[k : k + SPAN]) for t in data.values() for k in range(len(t) - SPAN + 1))
    rows = repeated_passages.document_repeats(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - SPAN + 1):
            if seen[hash(text[k : k + SPAN])] > 1:
                gone[k : k + SPAN] = b"\1" * SPAN
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())


def test_models_name_what_they_did_not_learn_from(spark, sf0001, texts):
    likely = language_model.document_probabilities(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in likely} == {i: held_out(i, 7) for i in texts}
    assert sum(r.n_tokens for r in likely if not r.held_out) == likely[0].train_tokens
    scores = quality_model.document_quality_scores(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: held_out(i, 4) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scores)


def test_whole_pipeline(spark, sf0001, texts):
    rows = corpus_pipeline.run(spark, sf0001).toPandas()
    assert 0 < rows.doc_id.nunique() < len(texts) and set(rows.doc_id) <= set(texts)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 4096

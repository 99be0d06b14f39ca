import math
import zlib

import numpy as np
import pytest

from pricetide.llm import packing
from pricetide.llm.packed_ids import packed_id_matrix
from pricetide.llm.sharding import assign_shards, jump_hash
from pricetide.llm.tokens import tokenizer_file, word_encoder


@pytest.fixture(scope="module")
def ids(odd_texts):
    encode = word_encoder(tokenizer_file()).tokenizer.encode
    return {i: encode(t or "", add_special_tokens=False).ids + [packing.END_OF_TEXT] for i, t in enumerate(odd_texts)}


@pytest.mark.parametrize("group_items", [100_000, 12])
def test_every_piece_has_its_own_place(odd_docs, ids, monkeypatch, group_items):
    monkeypatch.setattr(packing, "GROUP_ITEMS", group_items)
    monkeypatch.setattr(packing, "OPEN_BINS", 3 if group_items < 100 else 1000)
    rows = packing.pack(packing.token_pieces(odd_docs, tokenizer_file())).toPandas()
    for doc_id, pieces in rows[rows.doc_id.notna()].groupby("doc_id"):
        for r in pieces.itertuples():
            part = ids[int(doc_id)][r.start : r.start + r.length]
            assert r.start == r.piece * 4096 and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert pieces.length.sum() == len(ids[int(doc_id)])
    for _, sequence in rows.groupby("sequence_id"):
        placed = sequence.sort_values("offset")
        assert placed.offset.tolist() == [0, *placed.length.cumsum()[:-1]] and placed.length.sum() <= 4096
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 4096) + 1


def test_equal_short_items_travel_as_bins(spark, monkeypatch):
    """Columns named like those used for packing stay, and a group never gets more than bins."""
    monkeypatch.setattr(packing, "GROUP_ITEMS", 200)
    monkeypatch.setattr(packing, "OPEN_BINS", 20)
    rows = spark.range(3000).selectExpr("id", "40L AS length", "'a' AS item", "'b' AS size", "id AS moved", "'c' AS part")
    packed = packing.pack(rows, capacity=410).toPandas()
    assert packed.columns.tolist() == [*rows.columns, "sequence_id", "offset"] and sorted(packed.id) == list(range(3000))
    assert set(packed["item"]) == {"a"} and set(packed["size"]) == {"b"} and (packed.id == packed.moved).all()
    for _, sequence in packed.groupby("sequence_id"):
        assert sorted(sequence.offset) == list(range(0, 40 * len(sequence), 40)) and len(sequence) <= 10
    assert packed.sequence_id.nunique() <= 300 + 15


def test_lengths_out_of_range_stop_the_packing(spark):
    with pytest.raises(Exception, match="must lie between"):
        packing.pack(spark.createDataFrame([(5000,)], "length long")).count()


def test_id_matrix_gives_back_all_ids(odd_docs, ids):
    found = {}
    for row in packed_id_matrix(odd_docs, tokenizer_file()).collect():
        values, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(values) == 4096 and row.cu_seqlens[-1] == row.n_tokens
        for doc_id, piece, a, b in zip(row.doc_ids, row.pieces, row.cu_seqlens, row.cu_seqlens[1:]):
            found.setdefault(doc_id, {})[piece] = values[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    found.pop(None)
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in found.items()} == ids


def test_jumps_equal_one_key_at_a_time():
    def shard(key, n):
        now, ahead = -1, 0
        while ahead < n:
            now, key = ahead, (key * 2862933555777941757 + 1) % 2**64
            ahead = int((now + 1) * (2**31 / ((key >> 33) + 1)))
        return now

    keys = np.random.default_rng(4).integers(0, 2**64, 2000, dtype=np.uint64)
    for n in (1, 2, 40, 1000):
        assert jump_hash(keys, n).tolist() == [shard(k, n) for k in keys.tolist()]


def test_shards_keep_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(i, i, i, i, i, i) for i in range(50)], "id long, before_task long, of_shard long, of_task long, task long, within long")
    placed = assign_shards(rows, "id", 4)
    assert placed.columns == [*rows.columns, "shard", "slot", "grown_shard"]
    assert sorted(tuple(r)[:6] for r in placed.collect()) == [(i,) * 6 for i in range(50)]


def test_a_new_shard_only_takes_rows(odd_docs):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = jump_hash(keys, 40), jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and np.bincount(before).min() > 400
    rows = assign_shards(odd_docs, "doc_id", 5).toPandas()
    assert rows.columns.tolist() == ["doc_id", "text", "label", "shard", "slot", "grown_shard"] and len(rows) == odd_docs.count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_empty_tables(no_docs):
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_file())).count() == 0
    assert packed_id_matrix(no_docs, tokenizer_file()).count() == 0
    assert assign_shards(no_docs, "doc_id").count() == 0

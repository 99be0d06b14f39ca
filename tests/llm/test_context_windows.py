import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetide.llm import context_windows
from pricetide.llm.context_windows import deal_to_steps, fill_windows, packed_windows, vocabulary_file


def test_windows_are_full_and_hold_every_token_once():
    draw = random.Random(2)
    for lengths in ([], [1], [600] * 50, [1024, 2048, 5], [draw.choice([1, 3, 130, 300, 700, 5000]) + draw.randint(0, 90) for _ in range(3000)]):
        taken = {i: [] for i in range(len(lengths))}
        windows = list(fill_windows(lengths))
        for window in windows:
            size = sum(length for _, _, length in window)
            assert size <= 1024 and size & size - 1 == 0
            for document, start, length in window:
                taken[document].append((start, length))
        for i, pieces in taken.items():
            ends = [0, *(start + length for start, length in sorted(pieces))]
            assert [start for start, _ in sorted(pieces)] == ends[:-1] and ends[-1] == lengths[i]
    # A window is cut into at most once, so there are hardly more pieces than documents and windows.
    assert sum(map(len, windows)) <= len(lengths) + len(windows)


def test_short_documents_keep_to_short_windows():
    windows = list(fill_windows([120, 8] * 20))
    assert all(sum(length for _, _, length in window) == 128 and len(window) == 2 for window in windows)


def test_steps_are_balanced():
    sizes = [1024] * 300 + [512] * 77 + [128] * 501
    tokens = np.bincount(deal_to_steps(sizes), sizes)
    assert len(tokens) == round(sum(sizes) / 65536) and tokens.max() - tokens.min() <= 128


@pytest.mark.parametrize("chunk", [4 << 20, 2000])
def test_pieces_give_back_the_tokenizers_ids(odd_docs, odd_texts, monkeypatch, chunk):
    monkeypatch.setattr(context_windows, "CHUNK_TOKENS", chunk)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed_windows(odd_docs, vocabulary_file()).toPandas()
    found = {}
    for doc_id, pieces in rows[rows.doc_id.notna()].groupby("doc_id"):
        pieces = pieces.sort_values("start")
        found[int(doc_id)] = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert set(pieces.doc_tokens) == {len(found[int(doc_id)])} and pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(odd_texts)}
    for _, window in rows.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and set(window.window) == {window.length.sum()}


def test_no_documents_and_odd_windows(no_docs):
    assert packed_windows(no_docs, vocabulary_file()).count() == 0
    with pytest.raises(ValueError, match="powers of two"):
        packed_windows(no_docs, vocabulary_file(), windows=(1000,))

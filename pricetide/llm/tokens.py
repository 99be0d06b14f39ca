"""Token ids of whole texts from a word-level BPE file, word by word.

The tokenizer never joins text across white space, so a text's ids are those of its words
in turn. Each worker encodes a word once and keeps its ids; a block of documents is then
assembled by array operations.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

from .words import Block, prefix_hash, range_hash

KEPT_WORDS = 1_000_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes blocks of texts; keeps the ids of up to ``KEPT_WORDS`` words between blocks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words)) if coded.ids else np.zeros(len(words), np.int64)
        self.place.update(zip(hashes, range(len(self.starts) - 1, len(self.starts) - 1 + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.array(coded.ids, np.uint32)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block, and each document's range of them."""
        if len(self.place) > KEPT_WORDS:
            self._forget()
        begin, end, bounds = block.words()
        hashes = range_hash(prefix_hash(block.data, fold_case=False), begin, end)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if new := [i for i, key in enumerate(keys) if key not in self.place]:
            text = block.data.tobytes()
            at = first[new]
            self._learn([keys[i] for i in new], [text[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())])
        place = np.array([self.place[key] for key in keys], np.int64)[which] if keys else np.zeros(0, np.int64)
        counts = self.starts[place + 1] - self.starts[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[place] - ends[:-1], counts)
        return self.ids[at], ends[bounds]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return WordEncoder(path)

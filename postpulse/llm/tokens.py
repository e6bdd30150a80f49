"""Token ids of whole texts, made inside Arrow tasks by the ``tokenizers`` library.

A byte-level tokenizer with the usual split pattern never joins text across a
single blank between two other characters. So texts are cut there, each
distinct word is encoded once and remembered, and a text's ids are its words'
ids put together. Other kinds of tokenizer encode each text as a whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

_GAP = re.compile(r"(?<=\S) (?=\S)")
_MAX_WORDS_KNOWN = 700_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    """A tokenizer file's contents, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts without special tokens; ids come as little-endian integers of ``id_type``."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = id_type(spec)
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens") or []
        self._by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(" " in x["content"] or x["lstrip"] or x["rstrip"] for x in added)
        )
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        # the batch call leaves out character positions, which cost a quarter of the time
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.id_type)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts]
        words = [_GAP.split(text) for text in texts]
        if len(self._known) > _MAX_WORDS_KNOWN:
            self._known.clear()
        self._learn(list({w for ws in words for w in ws[1:]}.difference(self._known)))
        find = self._known.__getitem__
        return [self._ids(ws[0]).tobytes() + b"".join(map(find, ws[1:])) for ws in words]

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text; a token that starts with a blank opens the next word."""
        if not words:
            return
        ids = self._ids(" " + " ".join(words))
        size = ids.itemsize
        data = ids.tobytes()
        cuts = np.append(np.flatnonzero(self._opens_word[ids]), len(ids)) * size
        starts = cuts.tolist()
        if len(starts) != len(words) + 1:
            self._known.update((word, self._ids(" " + word).tobytes()) for word in words)
            return
        self._known.update((word, data[a:b]) for word, a, b in zip(words, starts, starts[1:], strict=False))


def id_type(spec: str) -> str:
    """The narrowest numpy type that holds every id."""
    parts = json.loads(spec)
    vocabulary = parts["model"]["vocab"]
    size = max(len(vocabulary), *(x["id"] + 1 for x in parts.get("added_tokens") or [{"id": 0}]))
    return "<u2" if size <= 1 << 16 else "<u4"


@lru_cache(1)
def encoder(spec: str) -> Encoder:
    """The task's encoder; later tasks of the same worker find the words it knows."""
    return Encoder(spec)


def forget() -> None:
    """Free the words that an earlier job's tasks learned in this worker, for tasks that need the memory themselves."""
    encoder.cache_clear()

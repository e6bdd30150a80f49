"""Models that predict the bytes of running text from the bytes before them.

A text is its words with one blank after each. The blank is a byte like others,
so a context reaches into the words before, and the order of words counts;
blanks fill the context where the text starts. An n-gram of at most seven bytes
fits one 64-bit integer, last byte lowest, so the scores of n-grams are two sorted
arrays, and a lookup is a binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLANK = 0x20


def text_grams(texts: Iterable[bytes], order: int, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-gram that ends in each predicted byte, about ``size`` at a time.

    Comes with the numbers of the texts they are from and how many each has; a
    text longer than ``size`` is continued. Empty texts have none.
    """
    pieces: list[bytes] = []
    numbers: list[int] = []
    held = 0

    def closed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        grams = np.zeros(len(flat) - order + 1, np.int64)
        for offset in range(order):
            grams <<= 8
            grams |= flat[offset : offset + len(grams)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.ones(len(flat), bool)
        for offset in range(1, order):  # these would reach into the next piece
            inside[np.cumsum(lengths) - offset] = False
        return np.array(numbers), grams[inside[: len(grams)]], lengths - order + 1

    for number, text in enumerate(texts):
        padded = b" " * (order - 1) + text + b" "
        for start in range(0, len(padded) - order + 1 if text else 0, size):
            pieces.append(padded[start : start + size + order - 1])
            numbers.append(number)
            held += len(pieces[-1])
            if held >= size:
                yield closed()
                pieces, numbers, held = [], [], 0
    if pieces:
        yield closed()


@dataclass(frozen=True)
class GramScores:
    """Sorted n-grams with the log10 probability of their last byte after the others."""

    grams: np.ndarray
    log10_p: np.ndarray
    order: int

    def log10_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score texts, the closing blank included; an empty one has 0.

        Returns each text's sum over the n-grams held here, how many others it has,
        and these others, text after text.
        """
        total, missing, others = np.zeros(len(texts)), np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
        for numbers, grams, lengths in text_grams(texts, self.order):
            distinct, where = np.unique(grams, return_inverse=True)
            at = np.searchsorted(self.grams, distinct)
            held = at < len(self.grams)
            held[held] = self.grams[at[held]] == distinct[held]
            scores = np.zeros(len(distinct))
            scores[held] = self.log10_p[at[held]]
            starts, other = np.cumsum(lengths) - lengths, ~held[where]
            np.add.at(total, numbers, np.add.reduceat(scores[where], starts))
            np.add.at(missing, numbers, np.add.reduceat(other.astype(np.int64), starts))
            others.append(grams[other])
        return total, missing, np.concatenate(others)

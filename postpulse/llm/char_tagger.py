"""A tagger of characters: a bidirectional LSTM whose outputs a CRF turns into the best sequence of tags.

Everything is numpy. A batch is a matrix of symbol numbers, one row a window of
text; rows are filled up with the symbol ``BLANK``, which is tagged like text
outside of any span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Symbols: printable ASCII from the blank to the tilde, other white space, other characters, and the filling.
WHITE, OTHER, BLANK = 95, 96, 97
SYMBOLS = 98


def symbols(text: str) -> np.ndarray:
    """A text's characters as symbol numbers."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    white = ((codes >= 9) & (codes <= 13)) | (codes == 0xA0) | (codes == 0x2028) | (codes == 0x3000)
    return np.where(white, WHITE, np.where((codes >= 32) & (codes < 127), codes - 32, OTHER))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class CharTagger:
    """Weights by name. The first axis of ``read``, ``keep`` and ``bias`` is the reading direction."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, tags: int, size: int, rng: np.random.Generator) -> CharTagger:
        draw = lambda *shape: rng.normal(0, (shape[-2]) ** -0.5, shape).astype(np.float32)
        bias = np.zeros((2, 1, 4 * size), np.float32)
        bias[:, :, size : 2 * size] = 1  # remember at first
        return cls({
            "read": rng.normal(0, 0.3, (2, SYMBOLS, 4 * size)).astype(np.float32), "keep": draw(2, size, 4 * size), "bias": bias,
            "out": draw(2 * size, tags), "out_bias": np.zeros(tags, np.float32), "follow": np.zeros((tags, tags), np.float32),
        })

    def _run(self, batch: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states (rows, places, 2 x size), and each step's values for learning."""
        w, (rows, places) = self.weights, batch.shape
        size = w["keep"].shape[1]
        both = np.stack([batch, batch[:, ::-1]])
        state = np.zeros((2, rows, size), np.float32)
        cell, steps, states = state, [], np.empty((places, 2, rows, size), np.float32)
        for t in range(places):
            gates = np.stack([w["read"][d][both[d, :, t]] for d in (0, 1)]) + state @ w["keep"] + w["bias"]
            take, hold, show = (_sigmoid(gates[..., k * size : (k + 1) * size]) for k in range(3))
            new, old, before = np.tanh(gates[..., 3 * size :]), cell, state
            cell = hold * old + take * new
            seen = np.tanh(cell)
            state = states[t] = show * seen
            steps.append((take, hold, show, new, old, seen, before))
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2), steps

    def tags(self, batch: np.ndarray) -> np.ndarray:
        """Each row's most probable sequence of tags."""
        w = self.weights
        scores = self._run(batch)[0] @ w["out"] + w["out_bias"]
        best, back = scores[:, 0], np.empty(scores.shape, np.int64)
        for t in range(1, batch.shape[1]):
            ways = best[:, :, None] + w["follow"]
            back[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        found = np.empty(batch.shape, np.int64)
        found[:, -1] = best.argmax(axis=1)
        for t in range(batch.shape[1] - 1, 0, -1):
            found[:, t - 1] = back[np.arange(len(batch)), t, found[:, t]]
        return found

    def gradients(self, batch: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log likelihood of the right tags, and its gradient for every weight."""
        w, (rows, places) = self.weights, batch.shape
        hidden, steps = self._run(batch)
        scores = hidden @ w["out"] + w["out_bias"]
        loss, d_scores, d_follow = self._likelihood(scores, gold)
        grads = {
            "follow": d_follow, "out_bias": d_scores.sum(axis=(0, 1)),
            "out": hidden.reshape(rows * places, -1).T @ d_scores.reshape(rows * places, -1),
            "keep": np.zeros_like(w["keep"]), "bias": np.zeros_like(w["bias"]),
        }
        d_hidden = (d_scores @ w["out"].T).transpose(1, 0, 2)
        size = w["keep"].shape[1]
        across, d_read = w["keep"].transpose(0, 2, 1), np.empty((2, places, rows, 4 * size), np.float32)
        d_state = d_cell = np.zeros((2, rows, size), np.float32)
        for t in range(places - 1, -1, -1):
            take, hold, show, new, old, seen, before = steps[t]
            d_state = d_state + np.stack([d_hidden[t, :, :size], d_hidden[places - 1 - t, :, size:]])
            d_cell = d_cell + d_state * show * (1 - seen**2)
            d_gates = np.concatenate([
                d_cell * new * take * (1 - take), d_cell * old * hold * (1 - hold),
                d_state * seen * show * (1 - show), d_cell * take * (1 - new**2),
            ], axis=2)
            d_read[:, t] = d_gates
            grads["keep"] += before.transpose(0, 2, 1) @ d_gates
            grads["bias"] += d_gates.sum(axis=1, keepdims=True)
            d_state, d_cell = d_gates @ across, d_cell * hold
        seen_at = (batch.T.reshape(-1, 1) == np.arange(SYMBOLS)).astype(np.float32).reshape(places, rows, -1)
        both = np.stack([seen_at, seen_at[::-1]]).reshape(2, places * rows, -1)
        grads["read"] = both.transpose(0, 2, 1) @ d_read.reshape(2, places * rows, -1)
        return loss, grads

    def _likelihood(self, scores: np.ndarray, gold: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (rows, places, _), follow = scores.shape, np.exp(self.weights["follow"])
        top = scores.max(axis=2, keepdims=True)
        likely = np.exp(scores - top)
        # sums over all ways to and from each place, brought to 1 at each step
        to, onward, logs = np.empty_like(scores), np.empty_like(scores), top.sum(axis=(1, 2))
        way = likely[:, 0]
        for t in range(places):
            way = way if t == 0 else (way @ follow) * likely[:, t]
            share = way.sum(axis=1, keepdims=True)
            to[:, t] = way = way / share
            logs += np.log(share[:, 0])
        way = onward[:, -1] = np.ones_like(way)
        for t in range(places - 2, -1, -1):
            way = (way * likely[:, t + 1]) @ follow.T
            onward[:, t] = way = way / way.sum(axis=1, keepdims=True)
        single = to * onward
        single /= single.sum(axis=2, keepdims=True)
        before, after = to[:, :-1], (onward * likely)[:, 1:]
        before = before / ((before @ follow) * after).sum(axis=2, keepdims=True)
        pairs = follow * np.tensordot(before, after, ((0, 1), (0, 1)))
        right = np.take_along_axis(scores, gold[..., None], 2).sum(axis=(1, 2)) + self.weights["follow"][gold[:, :-1], gold[:, 1:]].sum(axis=1)
        single[np.arange(rows)[:, None], np.arange(places), gold] -= 1
        np.subtract.at(pairs, (gold[:, :-1], gold[:, 1:]), 1)
        return float((logs - right).mean()), single / rows, pairs / rows


def trained(batches: Iterator[tuple[np.ndarray, np.ndarray]], tags: int, size: int = 24, seed: int = 0, rate: float = 0.01) -> CharTagger:
    """A tagger fitted by Adam to batches of (symbols, right tags), each seen once; the rate falls to zero on the way."""
    tagger = CharTagger.fresh(tags, size, np.random.default_rng(seed))
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    batches = list(batches)
    for step, (batch, gold) in enumerate(batches, 1):
        _, grads = tagger.gradients(batch, gold)
        norm = sum(float((g**2).sum()) for g in grads.values()) ** 0.5
        now = rate * (1 - (step - 1) / len(batches)) / (1 - 0.9**step)
        for k, g in grads.items():
            g = g * min(1.0, 5 / norm)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            tagger.weights[k] -= (now * mean[k] / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return tagger

"""Toxicity scores from a small recurrent network.

A word's input is the sum of an embedding of the word and of embeddings of its
beginnings and ending, so unseen forms of a known stem count too.  A gated
recurrent unit reads each window in both directions, attention pools its
states, and a document scores as its worst window.  Training and scoring are
plain numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.texts import chunks, plain_words

BUCKETS = 1 << 14  # rows of the embedding table; 0 stands for padding
PARTS = 6
WINDOW, STRIDE = 64, 48


def word_parts(word: bytes) -> list[int]:
    """Embedding rows of a word: itself, its first 3 to 6 bytes and its last 3."""
    own = [b"=" + word, *[b"^" + word[:n] for n in (3, 4, 5, 6)], b"$" + word[-3:]]
    return [zlib.crc32(x) % (BUCKETS - 1) + 1 for x in own]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each of ``n`` rows."""
    order = np.argsort(rows, kind="stable")
    used, first = np.unique(rows[order], return_index=True)
    out = np.zeros((n, values.shape[1]), dtype=values.dtype)
    out[used] = np.add.reduceat(values[order], first)
    return out


class Network:
    """Embeddings, one gated recurrent unit for each direction, attention and output."""

    def __init__(self, embed: int = 12, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden = hidden
        self.w = {"e": draw(BUCKETS, embed, scale=0.1)}
        for d in "fb":
            self.w[f"x{d}"] = draw(embed, 3 * hidden, scale=embed ** -0.5)
            self.w[f"h{d}"] = draw(hidden, 3 * hidden, scale=hidden ** -0.5)
            self.w[f"c{d}"] = np.zeros(3 * hidden, dtype=np.float32)
        self.w |= {"a": draw(2 * hidden, scale=0.5), "o": draw(2 * hidden, scale=0.5), "b": np.zeros(1, dtype=np.float32)}
        self.w["e"][0] = 0

    def inputs(self, parts: np.ndarray) -> np.ndarray:
        """Gate inputs of words for both directions, from their embedding rows."""
        x = self.w["e"][parts].sum(axis=1)
        return np.stack([x @ self.w["xf"] + self.w["cf"], x @ self.w["xb"] + self.w["cb"]])

    def read(self, gates: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple:
        """States of both directions (step, unit, window) for windows of word
        numbers (0: padding), and what a gradient needs if ``keep``."""
        n, size, k = *words.shape, self.hidden
        states, steps = np.empty((size, 2 * k, n), dtype=gates.dtype), []
        full = (words > 0).all(axis=0)
        for d, order in enumerate((range(size), range(size - 1, -1, -1))):
            h, u = np.zeros((k, n), dtype=gates.dtype), np.ascontiguousarray(self.w["hf" if d == 0 else "hb"].T)
            for t in order:
                x, g = np.ascontiguousarray(gates[d].take(words[:, t], axis=0).T), u @ h
                zr = _sigmoid(x[:2 * k] + g[:2 * k])
                z, r = zr[:k], zr[k:]
                new = np.tanh(x[2 * k:] + r * g[2 * k:])
                after = new + z * (h - new)
                there = None
                if not full[t]:
                    there = words[:, t] > 0
                    after = np.where(there, after, h)
                if keep:
                    steps.append((d, t, h, z, r, new, g[2 * k:], there))
                states[t, d * k:(d + 1) * k] = h = after
        return states, steps

    def pool(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention and pooled states of windows."""
        e = np.where(words.T > 0, self.w["a"] @ states, np.float32(-1e9))
        weight = np.exp(e - e.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * states).sum(axis=0)
        return self.w["o"] @ pooled + self.w["b"], weight, pooled

    def gradient(self, parts: np.ndarray, words: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for windows ``words`` over the word
        table ``parts``."""
        k, w = self.hidden, self.w
        gates = self.inputs(parts)
        states, steps = self.read(gates, words, keep=True)
        logit, weight, pooled = self.pool(states, words)
        delta = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        out = {"o": pooled @ delta, "b": delta.sum(keepdims=True)}
        to_pooled = w["o"][:, None] * delta
        toward = (states * to_pooled).sum(axis=1)
        to_e = weight * (toward - (weight * toward).sum(axis=0))
        out["a"] = np.einsum("tn,tkn->k", to_e, states)
        to_states = weight[:, None] * to_pooled + to_e[:, None] * w["a"][:, None]
        to_inputs = np.zeros((2, *words.shape, 3 * k), dtype=gates.dtype)
        out |= {"hf": np.zeros_like(w["hf"]), "hb": np.zeros_like(w["hb"])}
        carry, last = None, None
        for d, t, h, z, r, new, g, there in reversed(steps):
            name = "hf" if d == 0 else "hb"
            if d != last:
                carry, last = np.zeros_like(h), d
            dh = carry + to_states[t, d * k:(d + 1) * k]
            own = dh if there is None else dh * there
            dn = own * (1 - z) * (1 - new * new)
            dz = own * (h - new) * z * (1 - z)
            dr = dn * g * r * (1 - r)
            dg = np.concatenate([dz, dr, dn * r])
            out[name] += h @ dg.T
            carry = own * z + (dh - own) + w[name] @ dg
            to_inputs[d, :, t] = np.concatenate([dz, dr, dn]).T
        to_gates = np.stack([_sums(words.ravel(), x.reshape(-1, 3 * k), len(parts)) for x in to_inputs])
        to_gates[:, 0] = 0
        x = w["e"][parts].sum(axis=1)
        to_x = np.zeros_like(x)
        for d, s in enumerate("fb"):
            out[f"x{s}"], out[f"c{s}"] = x.T @ to_gates[d], to_gates[d].sum(axis=0)
            to_x += to_gates[d] @ w[f"x{s}"].T
        out["e"] = _sums(parts.ravel(), np.repeat(to_x, parts.shape[1], axis=0), len(w["e"]))
        out["e"][0] = 0
        return out

    def train(self, texts: list[str], labels: np.ndarray, steps: int = 200, batch: int = 128,
              rate: float = 0.01, decay: float = 1e-2, seed: int = 0) -> Network:
        """Fit by Adam to one window of each text.

        A label holds for a whole text, so the window is the one that scores
        highest so far.  The first third of the epochs uses texts of up to two
        windows only, where a random one is likely to show the label."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        parts, ids = number_words(texts)
        words, count = windows(ids)
        first = np.cumsum(count) - count
        short = np.flatnonzero(count <= 2)
        if len(set(labels[short].tolist())) < 2:
            short = np.arange(len(texts))
        epochs = max(9, -(-steps * batch // len(texts)))
        for epoch in range(epochs):
            if 3 * epoch < epochs:
                rows, chosen = short, first[short] + rng.integers(0, count[short])
            else:
                logit = self.logits(self.inputs(parts), words)
                best = np.lexsort((-logit, np.repeat(np.arange(len(ids)), count)))[first]
                rows, chosen = np.arange(len(ids)), best
            for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
                used, own = np.unique(words[chosen[part]], return_inverse=True)
                if used[0]:  # row 0 is padding
                    used, own = np.append(0, used), own + 1
                step += 1
                for k, g in self.gradient(parts[used], own.reshape(-1, WINDOW), labels[rows[part]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    now = rate * (1 - 0.9 * epoch / epochs)
                    self.w[k] -= now * decay * self.w[k] * (k == "e") + now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def logits(self, gates: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.concatenate([self.pool(self.read(gates, part)[0], part)[0]
                               for part in np.array_split(words, -(-len(words) // 1024))])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Score of each text: that of its highest-scoring window.  Windows of
        ``WINDOW`` words begin every ``STRIDE`` words and reach every word."""
        parts, ids = number_words(texts)
        gates = self.inputs(parts)
        gates[:, 0] = 0
        words, count = windows(ids)
        return _sigmoid(np.maximum.reduceat(self.logits(gates, words), np.cumsum(count) - count)).astype(float)


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and how many each text has (at least one)."""
    count = np.array([1 + max(0, -(-(len(x) - WINDOW) // STRIDE)) for x in ids])
    words = np.zeros((count.sum(), WINDOW), dtype=np.int64)
    for first, n, own in zip(np.cumsum(count) - count, count, ids):
        padded = np.zeros((n - 1) * STRIDE + WINDOW, dtype=np.int64)
        padded[:len(own)] = own
        words[first:first + n] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
    return words, count


def number_words(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Embedding rows of all different words (row 0: padding), and each text as word numbers."""
    number: dict[bytes, int] = {}
    ids = []
    for text in texts:
        words = plain_words(text)
        for w in words:
            if w not in number:
                number[w] = len(number) + 1
        ids.append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
    return np.array([[0] * PARTS, *map(word_parts, number)], dtype=np.int64), ids


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        rows_per_class: int = 1500, seed: int = 0) -> Network | float:
    """Train on at most ``rows_per_class`` labelled documents of each class, chosen
    by a hash of the id, so that they are as long and varied as the class itself.

    Labels other than 0 and 1 are left out.  Without documents of both classes
    the result is a constant score: 1 if all labels are 1, else 0."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label).alias("y"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("t")).where(F.length(F.trim("t")) > 0)
    texts, y = [], []
    for value in (0, 1):
        # Chosen by ids alone, so that no text is shuffled.
        chosen = rows.select("_id").join(known.where(F.col("y") == value), "_id", "left_semi").distinct() \
            .orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
        own = rows.join(F.broadcast(chosen), "_id").orderBy(F.xxhash64("_id"), "_id", "t").limit(rows_per_class).collect()
        texts += [r["t"] for r in own]
        y += [float(value)] * len(own)
    if len(set(y)) < 2:
        return float(bool(y) and y[0] == 1)
    return Network(seed=seed).train(texts, np.array(y, dtype=np.float32), seed=seed)


def score(model: Network | float, docs: DataFrame, text_col: str = "text") -> Column:
    """Score of a text, 0 to 1, higher for toxic ones.  Null and empty texts
    score as a window without words."""
    if isinstance(model, float):
        return F.lit(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *[
                shared.value.scores(x.tolist()) for x in chunks(texts, 2_000_000)]]))

    return scored(F.col(text_col))

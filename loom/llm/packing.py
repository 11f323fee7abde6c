"""Packing of tokenized documents into sequences of a fixed length.

This is the cutting-stock problem: sequences are the stock, pieces of documents
the orders.  A histogram of piece lengths, which has a bounded number of
classes, is all that the driver sees.  It solves the linear program over
patterns (how often each length occurs in a sequence) by generating columns: a
knapsack program finds the best new pattern for the current prices, until none
helps (Gilmore and Gomory, 1961).  The patterns are rounded to whole sequences,
and every piece finds its sequence by its rank within its length class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from loom.llm.texts import staged
from loom.operators.relational import checked_broadcast

# Marks, apostrophes aside, between letters, digits or the ends of a word.
_EDGE = re.compile(rb"(?<=[a-z0-9])[!-&(-/:-@\[-`{-~]+(?=[a-z0-9]|$)")

FINE, COARSE = 4, 16  # steps between length classes, below a quarter of a sequence and above


def length_class(length: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths rounded up to their class, at most ``capacity``."""
    step = np.where(length <= capacity // 4, FINE, COARSE)
    return np.minimum(-(-length // step) * step, capacity)


def best_pattern(size: np.ndarray, price: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size for the highest total price within
    ``capacity`` (an unbounded knapsack, solved for every smaller capacity first)."""
    useful = np.flatnonzero(price > 1e-12)
    s, p = size[useful], price[useful]
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(s, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if fitting[c]:
            value = best[c - s[:fitting[c]]] + p[:fitting[c]]
            i = value.argmax()
            if value[i] > best[c]:
                best[c], choice[c] = value[i], i
    pattern, c = np.zeros(len(size)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[useful[choice[c]]] += 1
            c -= s[choice[c]]
    return pattern


def first_patterns(size: np.ndarray, count: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that fill sequences with the largest pieces left, each used until
    one size is gone.  Column ``i`` is the pattern that used up size ``i``."""
    patterns, uses = np.zeros((len(size), len(size))), np.zeros(len(size))
    left, open_sizes = count.astype(float), np.ones(len(size), dtype=bool)
    while open_sizes.any():
        pattern, room = np.zeros(len(size)), capacity
        for i in np.flatnonzero(open_sizes)[::-1]:
            pattern[i] = min(room // size[i], max(1, int(left[i])))
            room -= int(pattern[i]) * size[i]
        taken = np.flatnonzero(pattern)
        gone = taken[(left[taken] / pattern[taken]).argmin()]
        patterns[:, gone], uses[gone] = pattern, left[gone] / pattern[gone]
        left = np.maximum(left - uses[gone] * pattern, 0)
        open_sizes[gone] = False
    return patterns, uses


def fractional_patterns(size: np.ndarray, count: np.ndarray, capacity: int,
                        gap: float = 0.0005) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one column each) and how many sequences follow each, so that
    every size occurs ``count`` times and sequences are fewest.  ``size`` ascends.

    Stops at the optimum of the linear program or within ``gap`` of a lower
    bound: that of the prices, or the sequences that all pieces fill together."""
    unit = int(np.gcd.reduce(np.append(size, capacity)))
    size, capacity = size // unit, capacity // unit
    patterns, uses = first_patterns(size, count, capacity)
    inverse = np.linalg.inv(patterns)
    full = float(size @ count) / capacity
    while uses.sum() > full * (1 + gap):
        price = inverse.sum(axis=0)
        new = best_pattern(size, price, capacity)
        value = float(price @ new)
        if value <= 1 + gap:
            break
        direction = inverse @ new
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, direction, out=ratio, where=direction > 1e-9)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses = np.maximum(uses - step * direction, 0)
        uses[leaves] = step
        row = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, row)
        inverse[leaves] = row
        patterns[:, leaves] = new
    return patterns, uses


def whole_patterns(size: np.ndarray, count: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole numbers of sequences that use every piece once.

    The linear program's numbers are rounded down.  What is left, at most one
    sequence for each pattern, is dealt out by size, each piece to the fullest
    sequence that has room for it."""
    patterns, uses = fractional_patterns(size, count, capacity)
    times = np.floor(uses + 1e-6).astype(np.int64)
    left = count - (patterns @ times).round().astype(np.int64)
    while (left < 0).any():  # rounding errors of a pattern
        i = int(np.flatnonzero((patterns[np.flatnonzero(left < 0)[0]] > 0) & (times > 0))[0])
        times[i] -= 1
        left += patterns[:, i].round().astype(np.int64)
    out = [(p.round().astype(np.int64), int(t)) for p, t in zip(patterns.T, times) if t]
    room, rest = [], []
    for i in np.argsort(-size):
        for b in sorted(range(len(room)), key=room.__getitem__):
            n = min(int(left[i]), room[b] // int(size[i]))
            rest[b][i] += n
            room[b] -= n * int(size[i])
            left[i] -= n
        while left[i]:
            n = min(int(left[i]), capacity // int(size[i]))
            rest.append(np.zeros(len(size), np.int64))
            rest[-1][i] = n
            room.append(capacity - n * int(size[i]))
            left[i] -= n
    return out + [(p, 1) for p in rest]


class Places:
    """Finds a piece's sequence by its size class and its rank in the class."""

    def __init__(self, size: np.ndarray, patterns: list[tuple[np.ndarray, int]]):
        self.size = size
        runs: list[list[tuple[int, int, int]]] = [[] for _ in size]  # first rank, pieces a sequence, first sequence
        used, sequence = np.zeros(len(size), np.int64), 0
        for pattern, times in patterns:
            for i in np.flatnonzero(pattern):
                runs[i].append((int(used[i]), int(pattern[i]), sequence))
            used += pattern * times
            sequence += times
        self.runs = [np.array(r, dtype=np.int64).reshape(-1, 3) for r in runs]

    def sequence(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.zeros(len(size), dtype=np.int64)
        for s in np.unique(size):
            here = size == s
            runs = self.runs[int(np.searchsorted(self.size, s))]
            first, each, sequence = runs[np.searchsorted(runs[:, 0], rank[here], side="right") - 1].T
            out[here] = sequence + (rank[here] - first) // each
        return out


class WordTokens:
    """Token ids of texts, as bytes of little-endian 32-bit numbers, with a memory
    of words.

    For tokenizers that ignore case and white space and keep letters and marks
    apart: a word is known by its lower-cased parts, so new ones are rare."""

    def __init__(self, definition: str, memory: int = 1_000_000):
        self.tokenizer, self.memory = Tokenizer.from_str(definition), memory
        added = self.tokenizer.get_added_tokens_decoder()
        if not added:
            raise ValueError("the tokenizer has no special token to keep words apart")
        self.special = [t.content.lower().encode() for t in added.values()]
        self.mark, self.between = next((i, t.content) for i, t in added.items())
        self.known: dict[bytes, bytes] = {}
        if self.whole("Ab, cd\n3 e") != b"".join(map(self.whole, ("ab", ",", "cd", "3", "e"))):
            raise ValueError("the tokenizer depends on case or white space; packing needs one that does not")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def learn(self, parts: list[bytes]) -> None:
        for at in range(0, len(parts), 20_000):
            new = parts[at:at + 20_000]
            joined = self.between.join([w.decode() for w in new] + [""])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            raw, end = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark)).tolist()
            self.known.update((w, raw[a:b]) for w, a, b in zip(new, [0, *(e + 4 for e in end)], end))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        lowered = [(t or "").encode().lower() for t in texts]
        special = [any(s in t for s in self.special) for t in lowered]
        words = [[] if own else t.split() for t, own in zip(lowered, special)]
        if len(self.known) > self.memory:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        marked = {w: _EDGE.sub(rb" \g<0> ", w).split() for w in new if not w.isalnum()}
        self.learn(list(new.difference(marked).union(*marked.values()).difference(self.known)))
        get = self.known.__getitem__
        self.known.update([(w, b"".join(map(get, parts))) for w, parts in marked.items() if len(parts) > 1])
        return [self.whole(t) if own else b"".join(map(get, w)) for t, own, w in zip(texts, special, words)]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """Kept by a Python worker from one task to the next."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """Pieces of each document's ids, cut after every ``capacity`` of them, with
    their length class ``size`` and their number ``place`` in it within the task ``part``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    word_tokens(definition)  # fails here if the tokenizer is of another kind
    columns = StructType([StructField("id", docs.schema[id_col].dataType), StructField("start", LongType()),
                          StructField("length", LongType()), StructField("doc_tokens", LongType()),
                          StructField("ids", BinaryType()), StructField("part", IntegerType()),
                          StructField("size", LongType()), StructField("place", LongType())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = word_tokens(definition), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = []
                for d, raw in enumerate(tokens.encode(batch.column("text").slice(at, 100).to_pylist()), start=at):
                    raw += end
                    rows += [(d, i // 4, len(raw) // 4, raw[i:i + 4 * capacity]) for i in range(0, len(raw), 4 * capacity)]
                doc, start, total, raw = zip(*rows)
                length = np.fromiter(map(len, raw), dtype=np.int64) // 4
                size = length_class(length, capacity)
                place = pd.Series(size).groupby(size).cumcount().to_numpy() + seen[size]
                np.add.at(seen, size, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length),
                     pa.array(total, pa.int64()), pa.array(raw, pa.binary()),
                     pa.array(np.full(len(raw), part, np.int32)), pa.array(size), pa.array(place)], columns.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, columns)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Token ids of all documents, dealt to sequences of at most ``capacity``:
    ``(id_col, start, length, ids, doc_tokens, sequence_id, offset)`` of each piece.

    A document is its text's ids and ``end_id``; a null text counts as empty, so
    every row has at least one piece.  Only documents longer than a sequence are
    cut.  ``ids`` holds little-endian 32-bit numbers, ``start`` counts the
    document's ids before the piece and ``offset`` those before it in its
    sequence.  Repeated rows and ids are packed like any others; an empty table
    gives no pieces.  Other columns of ``docs`` are not read.

    Each text is tokenized once.  The pieces are written before they are
    counted, so their ranks hold when a task has to run again."""
    pieces = staged(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "token-pieces")
    counts = staged(pieces.groupBy("size", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = counts.groupBy("size").agg(F.sum("n").alias("n")).orderBy("size").collect()
    size = np.array([r["size"] for r in histogram], dtype=np.int64)
    number = np.array([r["n"] for r in histogram], dtype=np.int64)
    places = Places(size, whole_patterns(size, number, capacity) if len(size) else [])

    @F.pandas_udf("long")
    def sequence(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        return pd.Series(places.sequence(sizes.to_numpy(), ranks.to_numpy()))

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(checked_broadcast(before), ["size", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("sequence_id", sequence("size", "rank")).select(
        F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the ids of each sequence, without padding."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("ids"))

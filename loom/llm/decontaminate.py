"""Benchmark decontamination as a prefix-filtered set join.

An item's text is cut into windows of consecutive words; a document is hit
where a whole window occurs.  A window is a set of short shingles, ordered by
how rare they are in the corpus.  As the whole window must occur, its rarest
shingle must, so only that one (the necessary prefix) is joined.  Each match
fixes where the window would start; windows that would leave the document are
dropped by position and length, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm.texts import chunks, plain_words, row_key, staged

_BITS = 21  # of a word's number in a shingle's key; a block has fewer words than 2 ** 21
RESULT = "n_words long, hits array<struct<first: int, last: int>>, items array<string>"


@dataclass
class ItemBlock:
    """Windows of a bounded part of the benchmark, as arrays.

    ``words`` holds the word numbers of all items one after the other; a window
    is a start in it and a length.  Equal windows are one, with several items."""

    vocabulary: dict
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    shingle: int
    item_of: list[set[str]]
    keys: dict[int, np.ndarray] = field(default_factory=dict)  # by shingle size: sorted keys
    prefix: dict[int, tuple] = field(default_factory=dict)

    @classmethod
    def build(cls, items: list[tuple], window: int, shingle: int) -> ItemBlock:
        vocabulary: dict[bytes, int] = {}
        words: list[int] = []
        found: dict[bytes, int] = {}
        start, length, item_of = [], [], []
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(text)]
            raw = np.array(ids, dtype=np.int32).tobytes()
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                w = found.setdefault(raw[4 * i:4 * (i + size)], len(start))
                if w == len(start):
                    start.append(len(words) + i)
                    length.append(size)
                    item_of.append(set())
                if item is not None:
                    item_of[w].add(item)
            words += ids
        block = cls(vocabulary, np.array(words, dtype=np.int64), np.array(start, dtype=np.int64),
                    np.array(length, dtype=np.int64), shingle, item_of)
        for size in np.unique(np.minimum(block.length, shingle)):
            rows = block.start[np.minimum(block.length, shingle) == size]
            spans = block.length[np.minimum(block.length, shingle) == size] - size + 1
            block.keys[int(size)] = np.unique(np.concatenate(
                [block.shingles(block.words, int(size))[a:a + n] for a, n in zip(rows, spans)]))
        return block

    @staticmethod
    def shingles(ids: np.ndarray, size: int) -> np.ndarray:
        """A key for each run of ``size`` word numbers; 0 if one of them is no benchmark word."""
        n = max(0, len(ids) - size + 1)
        key, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(size):
            part = ids[k:k + n]
            key = (key << _BITS) | part
            known &= part > 0
        return np.where(known, key, 0)

    def places(self, ids: np.ndarray, size: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``ids`` whose shingle is in ``keys``, and its place there."""
        own = self.shingles(ids, size)
        at = np.flatnonzero(own)
        to = np.searchsorted(keys, own[at])
        to[to == len(keys)] = 0
        same = keys[to] == own[at] if len(keys) else np.zeros(0, dtype=bool)
        return at[same], to[same]

    def choose_prefixes(self, frequency: dict[tuple[int, int], int]) -> None:
        """Keep each window's rarest shingle, given how often the corpus has each."""
        for size, keys in self.keys.items():
            count = np.array([frequency.get((size, i), 0) for i in range(len(keys))], dtype=np.int64)
            own = np.searchsorted(keys, self.shingles(self.words, size))
            own[own == len(keys)] = 0
            chosen = []
            for w in np.flatnonzero(np.minimum(self.length, self.shingle) == size):
                span = own[self.start[w]:self.start[w] + self.length[w] - size + 1]
                offset = int(np.argmin(count[span]))
                chosen.append((span[offset], offset, w))
            chosen = np.array(sorted(chosen), dtype=np.int64).reshape(-1, 3)
            used, first = np.unique(chosen[:, 0], return_index=True)
            self.prefix[size] = (keys[used], np.append(first, len(chosen)), chosen[:, 1], chosen[:, 2])

    def numbers(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each followed by a 0, and where each text starts."""
        ids: list[int] = []
        starts, get = [0], self.vocabulary.get
        for text in texts:
            ids += [get(w, 0) for w in plain_words(text)]
            ids.append(0)
            starts.append(len(ids))
        return np.array(ids, dtype=np.int64), np.array(starts, dtype=np.int64)

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts in ``ids`` and numbers of all windows that occur there."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, first, offset, window) in self.prefix.items():
            at, to = self.places(ids, size, keys)
            n = first[to + 1] - first[to]
            row = np.repeat(first[to], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin, w = np.repeat(at, n) - offset[row], window[row]
            inside = (begin >= 0) & (begin + self.length[w] <= len(ids))
            begin, w = begin[inside], w[inside]
            k = 0
            while len(begin) and k < self.length[w].max():
                short = k >= self.length[w]
                same = short | (ids[np.where(short, 0, begin + k)] == self.words[np.where(short, 0, self.start[w] + k)])
                begin, w, k = begin[same], w[same], k + 1
            starts.append(begin)
            windows.append(w)
        return np.concatenate(starts), np.concatenate(windows)


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, chars: int) -> Iterator[list[tuple]]:
    """The items in lists of at most ``chars`` characters (or one item), read one partition at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if block and size + len(text or "") > chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def _scan(docs: DataFrame, text_col: str, items: list[tuple], window: int, shingle: int):
    """A column function finding one block's windows in a text."""
    block = ItemBlock.build(items, window, shingle)
    counted = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = counted.value
        total = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in block.keys.items()}
        for batch in batches:
            for texts in chunks(batch["text"]):
                ids, _ = block.numbers(texts)
                for size, keys in block.keys.items():
                    total[size] += np.bincount(block.places(ids, size, keys)[1], minlength=len(keys))
        for size, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"size": size, "key": at, "n": n[at]})

    # The result has at most one row for each shingle of this bounded block.
    frequency = docs.select(F.col(text_col).alias("text")) \
        .mapInPandas(count, "size int, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n"))
    block.choose_prefixes({(r["size"], r["key"]): r["n"] for r in frequency.collect()})
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        block = shared.value
        for batch in batches:
            rows = []
            for texts in chunks(batch):
                ids, starts = block.numbers(texts)
                begin, window = block.occurrences(ids)
                doc = np.searchsorted(starts, begin, side="right") - 1
                own: dict[int, tuple[set, set]] = {}
                for d, b, w in zip(doc.tolist(), begin.tolist(), window.tolist()):
                    spans, items = own.setdefault(d, (set(), set()))
                    b -= int(starts[d])
                    spans.add((b, b + int(block.length[w]) - 1))
                    items.update(block.item_of[w])
                for d, n in enumerate((np.diff(starts) - 1).tolist()):
                    spans, items = own.get(d, ((), ()))
                    rows.append((n, [{"first": a, "last": b} for a, b in _merged(spans)], sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _merged(spans) -> list[tuple[int, int]]:
    """Overlapping and adjacent spans (both ends included) made one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20,
                       shingle: int = 3, block_chars: int = 2_000_000, id_col: str = "doc_id",
                       text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                       out: str = "contamination") -> DataFrame:
    """Add the struct column ``out`` to every document: ``n_words``, ``hits``
    (merged spans of word positions that occur in benchmark windows), ``items``
    (sorted ids with occurring windows), ``n_hit`` and ``contaminated`` (at
    least one word in ``words_per_hit`` is hit).

    An item shorter than ``window`` words is one window; one without words is
    none.  Rows sharing an item id are one item; a window whose item id is null
    hits words but names no item.  Null and empty texts have no words and are
    clean.  A benchmark of any size works: it is broadcast in blocks of
    ``block_chars`` characters, each needing two passes over the documents."""
    merge = F.udf(lambda a, b: _merged([tuple(x) for x in a + (b or [])]), "array<struct<first: int, last: int>>")
    blocks = _item_blocks(benchmark, item_id, item_text, block_chars)
    found = docs.withColumn(out, _scan(docs, text_col, next(blocks), window, shingle)(F.col(text_col)))
    for items in blocks:
        scan = _scan(docs, text_col, items, window, shingle)
        hits = docs.select(row_key(id_col, text_col).alias("_key"), scan(F.col(text_col)).alias("_more")) \
            .where(F.size("_more.hits") > 0).dropDuplicates(["_key"])
        hits = staged(hits, "benchmark-hits")
        found = found.withColumn("_key", row_key(id_col, text_col)).join(hits, "_key", "left").withColumn(
            out, F.struct(
                F.col(f"{out}.n_words"), merge(f"{out}.hits", "_more.hits").alias("hits"),
                F.array_sort(F.array_union(f"{out}.items", F.coalesce("_more.items", F.array().cast("array<string>"))))
                .alias("items"))).drop("_key", "_more")
    n_hit = F.aggregate(f"{out}.hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumn(out, F.col(out).withField("n_hit", n_hit)).withColumn(
        out, F.col(out).withField("contaminated", (F.col(f"{out}.n_hit") > 0)
                                  & (words_per_hit * F.col(f"{out}.n_hit") >= F.col(f"{out}.n_words"))))

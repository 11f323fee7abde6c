"""Removal of passages that repeat across a corpus, by winnowing.

Text counts as a row of words, whatever its line breaks.  Of the short word runs
in every passage of ``min_words`` words, the one with the smallest hash is the
passage's fingerprint.  Equal passages have equal fingerprints, and neighbouring
passages mostly share theirs, so there are few.  Places of repeated fingerprints
are joined and extended word by word to both sides: each passage around one is
compared with those around the others.  Stretches that agree as a whole are
settled at once.  Of equal passages, all but the earliest are deleted.

Whole lines would be too coarse to hash, as a passage that begins and ends
within lines shares none with its copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from loom.llm.texts import discard, row_key, staged
from loom.operators.relational import checked_broadcast

# Largest tables of fingerprints and of documents with ranges that every task gets
# whole; larger ones are joined by a shuffle.
MARKS, RUNS = 1_000_000, 300_000

_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile(rb"\S+")


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    power = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))
    return power(_BASE), power(pow(_BASE, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words; hashing each anew is quicker than looking known ones up."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=">u8").astype(np.uint64)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[:len(x) - width + span], x[width - span:])


def fingerprints(words: np.ndarray, length: int) -> tuple[np.ndarray, ...] | None:
    """Stretches of neighbouring passages with one fingerprint, from word hashes:
    ``(fingerprint, digest, first passage, number of passages, repeats, passages)``.

    ``digest`` stands for all words of a stretch, ``repeats`` tells whether some
    passage in it occurs twice in the text, and ``passages`` holds a hash of
    every passage in the text, one stretch after the other."""
    n = len(words) - length + 1
    if n <= 0:
        return None
    power, inverse = _powers(1 << len(words).bit_length())
    upto = np.append(np.uint64(0), np.cumsum(words * power[:len(words)], dtype=np.uint64))
    run = lambda a, b: _mix((upto[b] - upto[a]) * inverse[a])
    at, short = np.arange(len(words) + 1), length // 2
    least = _sliding_least(run(at[:-short], at[short:]), length - short + 1)
    passages = (run(at[:n], at[:n] + length) >> np.uint64(32)).astype(np.uint32)
    first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    size = np.diff(np.append(first, n))
    ordered = np.sort(passages)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeats = np.logical_or.reduceat(np.isin(passages, twice), first) if len(twice) else np.zeros(len(first), dtype=bool)
    digest = run(first, first + size - 1 + length) + size.astype(np.uint64)
    return least[first].view(np.int64), digest.view(np.int64), first, size, repeats, passages.view(np.int32)


def _fingerprint_table(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    keyed = docs.select(row_key(id_col, text_col).alias("_key"), F.col(text_col).alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                doc, parts = [], []
                for d, text in enumerate(batch.column("text").slice(at, 200), start=at):
                    words = (text.as_py() or "").encode().split()
                    if len(words) < min_words:
                        continue
                    parts.append(fingerprints(word_hashes(words), min_words))
                    doc += [d] * len(parts[-1][0])
                if parts:
                    mark, digest, first, size, repeats, passages = map(np.concatenate, zip(*parts))
                    ends = np.append(0, np.cumsum(size)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").take(pa.array(doc)), pa.array(mark), pa.array(digest),
                         pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(repeats),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(passages))], schema.names)

    schema = StructType([keyed.schema["_key"], StructField("mark", LongType()), StructField("digest", LongType()),
                         StructField("first", IntegerType()), StructField("size", IntegerType()),
                         StructField("repeats", BooleanType()), StructField("passages", ArrayType(IntegerType()))])
    return keyed.mapInArrow(found, schema)


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_key, runs)``: for each document with passages that occur earlier, the
    ranges of words ``(first, end)`` to delete.  ``_key`` is the document's ``row_key``."""
    marks = staged(_fingerprint_table(docs, min_words, id_col, text_col), "fingerprints")
    again = marks.groupBy("mark").agg(F.count("*").alias("n"), F.max("repeats").alias("own")).where("n > 1 or own").select("mark")
    again = staged(again, "repeated-fingerprints")
    near = staged(marks.join(checked_broadcast(again, MARKS), "mark"), "repeated-stretches")
    discard(marks, again)

    place = F.struct("_key", "first")
    heads = staged(near.groupBy("mark", "digest").agg(
        F.min(place).alias("head"), F.count("*").alias("n"), F.max("repeats").alias("own"),
        F.min_by("passages", place).alias("passages")), "first-stretches")
    after = lambda head: F.when(F.col("_key") == head["_key"], F.greatest("first", head["first"] + min_words)) \
        .otherwise(F.col("first"))  # of a passage that overlaps its own copy, the first one stays whole
    equal = near.select("_key", "mark", "digest", "first", "size") \
        .join(heads.where("n > 1").select("mark", "digest", "head"), ["mark", "digest"]).where(place != F.col("head")) \
        .select("_key", after(F.col("head")).alias("first"), (F.col("first") + F.col("size") - 1 + min_words).alias("end"))

    # Stretches around one fingerprint that differ somewhere are compared passage by passage.
    mixed = heads.groupBy("mark").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 or own").select("mark")
    mixed = staged(mixed, "differing-fingerprints")
    single = heads.join(checked_broadcast(mixed, MARKS), "mark") \
        .select("head", "mark", F.posexplode("passages").alias("i", "passage")) \
        .select("head._key", "mark", "passage", (F.col("head.first") + F.col("i")).alias("first"))
    single = staged(single, "single-passages")
    kept = staged(single.groupBy("mark", "passage").agg(F.min(place).alias("head"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "kept-passages")
    later = single.join(kept, ["mark", "passage"]).where(place != F.col("head")) \
        .select("_key", after(F.col("head")).alias("first"), (F.col("first") + min_words).alias("end"))
    runs = equal.unionByName(later).where("first < end").groupBy("_key").agg(F.collect_set(F.struct("first", "end")).alias("runs"))

    @F.pandas_udf("array<struct<first: int, end: int>>")
    def joined(values: pd.Series) -> pd.Series:
        return values.map(lambda r: merged([(x["first"], x["end"]) for x in r]))

    runs = staged(runs.select("_key", joined("runs").alias("runs")), "repeated-passages")
    discard(near, heads, mixed, single, kept)
    return runs


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same ranges in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def without_words(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without some separate ranges of words, in order, and the white
    space after them, and how many words that were."""
    raw = text.encode()
    starts = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for first, end in runs:
        kept.append(raw[at:starts[first]])
        at = starts[end]
    return b"".join(kept + [raw[at:]]).decode(), sum(end - first for first, end in runs)


def delete_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             removed_col: str | None = "n_removed_words") -> DataFrame:
    """Delete from every document the passages of ``min_words`` words and more
    that occur earlier, in an earlier document (by id) or higher up in the same
    one.  Adds ``removed_col``, the number of deleted words, unless it is None.

    Words are compared exactly and split at ASCII white space.  Every document
    stays, if need be with an empty text; null texts stay null.  Rows equal in
    id and text are one document and keep the same text.  Null ids come first.
    A column of ``docs`` named ``removed_col`` is replaced, all others stay."""
    runs = repeated_passages(docs, min_words, id_col, text_col)

    @F.pandas_udf("text string, removed int")
    def without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if t is None or r is None else without_words(t, [(x["first"], x["end"]) for x in r])
                for t, r in zip(texts, runs)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    rows = docs.select(F.struct("*").alias("_row"), row_key(id_col, text_col).alias("_key"))
    new = rows.join(checked_broadcast(runs, RUNS), "_key", "left") \
        .select("_row", without(F.col(f"_row.{text_col}"), F.col("runs")).alias("_new"))
    out = [F.col("_new.text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != removed_col]
    return new.select(*out, *([F.col("_new.removed").alias(removed_col)] if removed_col else []))

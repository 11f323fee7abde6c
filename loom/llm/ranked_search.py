"""Ranked lexical search of many items in a table of documents.

A document matters to the items only through its words that some item has, their
numbers, and a length factor.  Documents that agree in all of these form a
class, found by a hash and confirmed on the full bags.  Classes are scored once,
and only the best ones of each item are expanded to their documents again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from loom.llm.texts import plain_words, staged
from loom.operators.relational import checked_broadcast

SALTS = 32  # parts of a large class while its first members are sought


def item_bags(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, bag)`` of every document with words: how many it has, and those
    in ``number`` as ``word number * 2**32 + occurrences``, ascending."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for batch in batches:
            n, bag = [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                uses = Counter(map(get, words))
                uses.pop(None, None)
                n.append(len(words))
                bag.append(sorted((term << 32) + tf for term, tf in uses.items()))
            out = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()),
                                              pa.array(bag, pa.list_(pa.int64()))], ["id", "n", "bag"])
            yield out.filter(pa.array(np.array(n, dtype=np.int64) > 0))

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("n", LongType()),
                         StructField("bag", ArrayType(LongType()))])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(bags, schema)


class Scorer:
    """Scores of document classes for a block of items."""

    def __init__(self, items: list[set[int]], weight: np.ndarray):
        if max(map(len, items)) * int(weight.max(initial=0)) * 10**6 >= 2**53:
            raise ValueError("an item has too many different words for exact scores")
        holding: list[list[int]] = [[] for _ in weight]
        for i, terms in enumerate(items):
            for t in terms:
                holding[t].append(i)
        size = np.fromiter(map(len, holding), dtype=np.int64)
        self.first, self.size = np.cumsum(size) - size, size
        self.item = np.array([i for h in holding for i in h], dtype=np.int64)
        self.weight, self.n_items = weight, len(items)

    def scores(self, bags: pa.ListArray, m: np.ndarray) -> np.ndarray:
        """One row for each item, one column for each class."""
        entry = bags.flatten().to_numpy(zero_copy_only=False)
        offsets = bags.offsets.to_numpy()
        row = np.repeat(np.arange(len(bags)), np.diff(offsets))
        term, tf = entry >> 32, entry & (2**32 - 1)
        value = self.weight[term] * (10**9 * tf // (1000 * tf + 20 * m[row]))
        size = self.size[term]
        start = np.cumsum(size) - size
        item = self.item[np.arange(size.sum()) + np.repeat(self.first[term] - start, size)]
        flat = np.bincount(item * len(bags) + np.repeat(row, size), np.repeat(value, size), self.n_items * len(bags))
        return flat.astype(np.int64).reshape(self.n_items, len(bags))


def candidate_classes(classes: DataFrame, scorer: Scorer, top: int) -> DataFrame:
    """``(item, score, class, first_id)`` of the classes that may be among an
    item's ``top`` ones: each task leaves out those below its own ``top`` so far."""
    shared = classes.sparkSession.sparkContext.broadcast(scorer)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, 2_000_000 // shared.value.n_items)
        best = np.zeros((shared.value.n_items, top), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                s = shared.value.scores(part.column("bag"), part.column("m").to_numpy())
                best = np.partition(np.hstack([best, s]), s.shape[1], axis=1)[:, s.shape[1]:]
                item, one = np.nonzero(s >= np.maximum(best.min(axis=1), 1)[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), pa.array(s[item, one]), part.column("class").take(pa.array(one)),
                     part.column("first_id").take(pa.array(one))], ["item", "score", "class", "first_id"])

    schema = StructType([StructField(c, LongType()) for c in ("item", "score", "class")]
                        + [StructField("first_id", classes.schema["first_id"].dataType)])
    return classes.select("class", "first_id", "m", "bag").mapInArrow(scored, schema)


def _search_block(docs: DataFrame, items: list[tuple], top: int, id_col: str, text_col: str) -> DataFrame:
    """``(item, rank, id, score)`` for one block of items, numbered from 0."""
    number: dict[bytes, int] = {}
    terms = [{number.setdefault(w, len(number)) for w in plain_words(text)} for _, text in items]
    bags = staged(item_bags(docs, number, id_col, text_col), "item-bags")
    total = bags.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    frequency = np.zeros(len(number), dtype=np.int64)
    for r in bags.select(F.explode("bag").alias("e")).groupBy(F.shiftright("e", 32).alias("t")).count().toLocalIterator():
        frequency[r["t"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(f) + 1))) for f in frequency],
                      dtype=np.int64)

    m = F.expr(f"50 + (50 * n * {total['docs']}L) div {max(total['words'], 1)}L")
    bags = bags.where((F.size("bag") > 0) & F.col("id").isNotNull()).select("id", m.alias("m"), "bag") \
        .withColumn("hash", F.xxhash64("bag", "m"))
    same = ["hash", "m", "bag"]
    classes = staged(bags.groupBy(*same).agg(F.min("id").alias("first_id"))
                     .withColumn("class", F.monotonically_increasing_id()), "bag-classes")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "class")
    best = candidate_classes(classes, Scorer(terms, weight), top).withColumn("r", F.row_number().over(order)) \
        .where(F.col("r") <= top).select("item", "score", "class")
    best = staged(best, "best-classes")

    # No class has more than its first ``top`` members among an item's results.
    # They are sought in parts first, since a class may hold many documents.
    wanted = checked_broadcast(classes.join(checked_broadcast(best.select("class").distinct()), "class").select("class", *same))
    members = bags.join(wanted, same).select("class", "id", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
    for group in (["class", "salt"], ["class"]):
        members = members.withColumn("r", F.row_number().over(Window.partitionBy(*group).orderBy("id"))) \
            .where(F.col("r") <= top).drop("r")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return best.join(members, "class").withColumn("rank", rank).where(F.col("rank") <= top) \
        .select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 20_000_000) -> DataFrame:
    """``(item_id_col, rank, id_col, score)``: the ``top`` highest-scoring
    documents of each item, equal scores by ascending id.

    An item is the set of its words; rare words weigh more, and a word's
    repeated use in a document counts less and less, the sooner the shorter the
    document.  Only scores above 0 are listed, so null and empty texts give and
    get nothing.  Rows of ``items`` equal in id and text are one item; rows of
    one id with different texts are ranked apart.  Repeated rows of ``docs`` are
    ranked each; documents without an id count in the statistics but are not
    listed.

    Items are read by the driver in blocks of about ``block_chars`` characters;
    each block costs one pass over the texts."""
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // block_chars)
    found = None
    for b in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()]
        block = [(i, t) for i, t in block if plain_words(t)]
        if not block:
            continue
        names = docs.sparkSession.createDataFrame(
            [(n, i) for n, (i, _) in enumerate(block)],
            StructType([StructField("item", LongType()), StructField("item_id", items.schema["id"].dataType)]))
        part = _search_block(docs, block, top, id_col, text_col).join(checked_broadcast(names), "item") \
            .select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], StructType([
            StructField(item_id_col, items.schema["id"].dataType), StructField("rank", LongType()),
            StructField(id_col, docs.schema[id_col].dataType), StructField("score", LongType())])) \
            .withColumn("rank", F.col("rank").cast("int"))
    return found

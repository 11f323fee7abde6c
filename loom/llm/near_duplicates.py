"""Near-duplicate groups by SetSketch registers.

A document is its set of word shingles.  Every register holds the smallest
exponentially distributed hash of the set, rounded to a power of ``BASE``
(Ertl, 2021): registers of parts merge by taking the larger value, and equal
registers are likelier the more two sets share.  Bands of registers bring
candidates together, a joint likelihood of both sketches discards unlikely
pairs, and the rest are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from loom.llm.texts import blank_separated_words, discard, staged
from loom.operators.baskets import connected_components

BASE = 1.09  # a register fits one byte
BANDS, ROWS = 32, 5
_RNG = np.random.default_rng(20)
_FACTOR = (_RNG.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_WORK = np.empty((BANDS * ROWS, 512), dtype=np.uint32)  # reused for every document
_ODD = np.uint64(0x9E3779B97F4A7C15)

WORDS = 8  # 64-bit words of a parity map

SKETCH = "n_shingles long, digest binary, registers binary, parity array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int, known: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter
    text is one run, a text without words none.  ``known`` keeps word hashes."""
    known = {} if known is None else known
    words = blank_separated_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    for w in set(words):
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    h = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = _mix(total + h[k:k + len(total)])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set, each ``floor(1 - log(minimum) / log(BASE))``
    of its smallest hash, truncated to 0..255."""
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(_FACTOR), 1), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(h), _WORK.shape[1]):
        part = _WORK[:, :len(h) - at]
        np.multiply(h[None, at:at + part.shape[1]], _FACTOR, out=part)
        np.add(part, _SHIFT, out=part)
        least = np.minimum(least, part.min(axis=1, keepdims=True))
    exponential = -np.log1p(-(least[:, 0] + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def parity(shingles: np.ndarray) -> list[int]:
    """Bit map that tells, for each remainder of the hashes, whether an odd number
    of shingles has it.  Two sets differ in at least as many shingles as their maps in bits."""
    odd = np.bincount((shingles % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).tolist()


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets with registers ``a`` and
    ``b`` (one row each) and known sizes, over a grid of similarities."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = np.maximum(p(u - (1 - u) * j), 1e-12), np.maximum(p((1 - u) - u * j), 1e-12)
    likelihood = more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-12))
    return j[np.arange(len(j)), likelihood.argmax(axis=1)]


def sketch(shingle: int) -> Column:
    """Column function: size, digest and registers of a text's shingle set."""

    @F.pandas_udf(SKETCH)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known: dict[bytes, int] = {}
            rows = []
            for text in texts:
                s = shingle_set(text, shingle, known)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes(), parity(s))
                            if len(s) else (0, None, None, None))
                if len(known) > 200_000:
                    known.clear()
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "registers", "parity"])

    return of


@F.pandas_udf(ArrayType(LongType()))
def _bands(values: pd.Series) -> pd.Series:
    """One key for each band of registers."""
    return values.map(lambda raw: [xxhash.xxh3_64_intdigest(raw[i * ROWS:(i + 1) * ROWS], seed=i) - 2**63
                                   for i in range(BANDS)])


@F.pandas_udf(ArrayType(LongType()))
def _bits(values: pd.Series) -> pd.Series:
    """A bit of every register, for quick comparison."""
    def of(raw: bytes) -> np.ndarray:
        bits = np.packbits(np.frombuffer(raw, dtype=np.uint8) * np.uint8(157) >> 4 & 1)
        return np.frombuffer(bits.tobytes() + bytes(-len(bits) % 8), dtype=np.int64)

    return values.map(of)


def _likely(threshold: float) -> Column:
    """Column function: whether two sketches may reach the threshold, allowing
    for four standard errors of the estimate."""
    least = threshold - 4 * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5

    @F.pandas_udf("boolean")
    def of(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(a), 2000):
            x, y = (np.frombuffer(b"".join(s[at:at + 2000]), dtype=np.uint8).reshape(-1, BANDS * ROWS) for s in (a, b))
            out.append(estimate(x, y, n_a[at:at + 2000].to_numpy(float), n_b[at:at + 2000].to_numpy(float)) >= least)
        return pd.Series(np.concatenate(out) if out else [], dtype=bool)

    return of


def _similar(shingle: int, percent: int) -> Column:
    """Column function: whether the full shingle sets of two texts are similar."""

    @F.pandas_udf("boolean")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            known: dict[bytes, int] = {}
            out, last, left = [], None, None
            for x, y in zip(a, b):
                if x != last:
                    last, left = x, shingle_set(x, shingle, known)
                right = shingle_set(y, shingle, known)
                common = len(left) + len(right) - len(np.union1d(left, right))
                out.append(100 * common >= percent * (len(left) + len(right) - common))
                if len(known) > 200_000:
                    known.clear()
            yield pd.Series(out, dtype=bool)

    return of


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of classes that are similar: likely by their sketches first,
    then on the full texts."""
    side = lambda s: classes.select(F.col("rep").alias(s), F.col("registers").alias(f"r{s}"),
                                    F.col("n_shingles").alias(f"n{s}"))
    text = lambda s: texts.select(F.col("_id").alias(s), F.col("_text").alias(f"t{s}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(_likely(percent / 100)("ra", "rb", "na", "nb")).select("a", "b")
    likely = staged(likely, "likely-pairs")
    similar = staged(likely.join(text("b"), "b").join(text("a"), "a")
                     .where(_similar(shingle, percent)("ta", "tb")).select("a", "b"), "similar-pairs")
    discard(likely)
    return similar


def _own_shingles(ids: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """``(rep, own, own_parity)``: how many shingles of each text no other of
    these texts has, and their parity map."""

    @F.pandas_udf("array<long>")
    def shingles(values: pd.Series) -> pd.Series:
        known: dict[bytes, int] = {}
        return values.map(lambda t: shingle_set(t, shingle, known).view(np.int64))

    odd = [F.expr(f"bit_xor(if((s >> 6 & {WORDS - 1}) = {i}, shiftleft(1L, int(s & 63)), 0L))") for i in range(WORDS)]
    return ids.join(texts, F.col("rep") == F.col("_id")).select("rep", F.explode(shingles("_text")).alias("s")) \
        .groupBy("s").agg(F.count("*").alias("n"), F.min("rep").alias("rep")).where("n = 1") \
        .groupBy("rep").agg(F.count("*").alias("own"), F.array(*odd).alias("own_parity"))


def _differing(a: str, b: str) -> Column:
    """At least so many shingles are in only one of the sets of rows ``a`` and
    ``b``: those of their own, and what the rest differs in by number or parity."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    bits = sum(F.bit_count(x("shared")[i].bitwiseXOR(y("shared")[i])) for i in range(WORDS))
    own = x("n_shingles") - x("common") + y("n_shingles") - y("common")
    return own + F.greatest(F.abs(x("common") - y("common")), bits)


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after adding links: each group counts as links to its least member."""
    known = groups.select(F.col("vertex").alias("a"), F.col("component").alias("b")).where("a != b")
    return connected_components(known.unionByName(links), "a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents whose shingle sets have ``percent`` of their union in common are
    linked, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has this id itself.  Null and empty texts
    are linked with nothing.  Rows that share an id but not their text are
    grouped by their texts; rows without an id follow their text's group, and
    without one have no component and are kept.

    Equal sets are one class and compared once.  In each bucket, every class is
    first compared with the one that shares most buckets, then with the one
    that has fewest shingles of its own.  Only classes that this leaves in
    another group are compared with all others of their buckets, unless the
    number of shingles in which two sets surely differ rules the pair out.  So a
    large group of copies costs about one comparison for each member."""
    sketched = docs.select(F.col(id_col).alias("_id"), sketch(shingle)(F.col(text_col)).alias("s")).select("_id", "s.*")
    sketched = staged(sketched, "sketches")
    classes = staged(sketched.where("n_shingles > 0 and _id is not null").groupBy("digest").agg(
        F.min("_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        F.first("parity").alias("parity")), "classes")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    # Spark estimates the tables of buckets by the much smaller files they come from,
    # and would send them whole through the driver; the hints keep these joins shuffled.
    members = classes.select("rep", F.explode(_bands("registers")).alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = staged(members.join(sizes.hint("merge"), "key"), "buckets")
    weights = buckets.groupBy("rep").agg(F.sum("n").alias("weight"))
    members = buckets.join(weights.hint("merge"), "rep").select("key", "rep", "weight")
    centres = members.groupBy("key").agg(F.max(F.struct("weight", "rep")).alias("c")).select("key", "c.rep")
    star = members.select("key", F.col("rep").alias("b")).join(centres.withColumnRenamed("rep", "a").hint("merge"), "key") \
        .where("a != b").select("a", "b").distinct()
    links = _confirmed(star, classes, texts, shingle, percent)

    # Buckets whose documents are all in one group by now are done.
    groups = connected_components(links, "a", "b")
    grouped = buckets.join(groups.withColumnRenamed("vertex", "rep"), "rep", "left").select("key", "rep", F.coalesce("component", "rep").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("key")
    open_buckets = staged(grouped.join(mixed, "key"), "open-buckets")
    discard(buckets)
    open_reps = open_buckets.select("rep").distinct()
    facts = staged(open_reps.join(_own_shingles(open_reps, texts, shingle), "rep", "left")
                   .join(classes.select("rep", "n_shingles", "parity", _bits("registers").alias("bits")).hint("merge"), "rep")
                   .select("rep", "bits", "n_shingles", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("common"),
                           F.array(*[F.col("parity")[i].bitwiseXOR(F.coalesce(F.col("own_parity")[i], F.lit(0)))
                                     for i in range(WORDS)]).alias("shared")), "open-documents")
    purity = facts.select("rep", (F.col("common") / F.col("n_shingles")).alias("purity"))
    purest = open_buckets.join(purity, "rep").groupBy("key").agg(F.max(F.struct("purity", "rep", "group")).alias("c")) \
        .select("key", F.col("c.rep").alias("centre"), F.col("c.group").alias("centre_group"))
    centred = staged(open_buckets.join(purest, "key"), "centred-buckets")
    discard(open_buckets)
    star = centred.where("group != centre_group") \
        .select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")).distinct()
    groups = _joined_groups(groups, _confirmed(star, classes, texts, shingle, percent))
    members = centred.select("key", "rep", "centre").join(groups, F.col("rep") == F.col("vertex"), "left") \
        .withColumn("group", F.coalesce("component", "rep")).drop("vertex", "component") \
        .join(groups, F.col("centre") == F.col("vertex"), "left").withColumn("main", F.coalesce("component", "centre"))
    split = members.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("key")
    members = staged(members.join(split, "key").join(facts, "rep").select(
        "key", "rep", "bits", "n_shingles", "common", "shared", "group", "main"), "regrouped-buckets")
    discard(centred, facts)
    one, other = members.where("group != main").alias("one"), members.alias("other")
    apart = sum(F.bit_count(F.col("one.bits")[i].bitwiseXOR(F.col("other.bits")[i])) for i in range(-(-BANDS * ROWS // 64)))
    unequal = BANDS * ROWS * (1 - percent / 100) / 2
    rest = one.join(other.hint("merge"), (F.col("one.key") == F.col("other.key")) & (F.col("one.group") != F.col("other.group"))
                    & ((F.col("other.group") == F.col("other.main")) | (F.col("one.rep") < F.col("other.rep")))
                    & ((100 + percent) * _differing("one", "other")
                       <= (100 - percent) * (F.col("one.n_shingles") + F.col("other.n_shingles")))
                    & (apart <= unequal + 4 * unequal ** 0.5)) \
        .select(F.least("one.rep", "other.rep").alias("a"), F.greatest("one.rep", "other.rep").alias("b")).distinct()
    groups = _joined_groups(groups, _confirmed(rest, classes, texts, shingle, percent))
    discard(members)

    component = classes.select("digest", "rep").join(groups, F.col("rep") == F.col("vertex"), "left") \
        .select("digest", F.coalesce("component", "rep").alias("_component"))
    out = sketched.join(component, "digest", "left").withColumn("component_id", F.coalesce("_component", "_id"))
    return out.select(F.col("_id").alias(id_col), "n_shingles", "component_id",
                      F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept"))

"""Clustering, ranked search and packing against plain versions on small tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loom.llm import centroid_clusters, packing, queries, ranked_search
from oracle import scale_dir


# ---------------------------------------------------------------- clusters


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            mine = [v for (_, v), o in zip(kept, own) if o == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, d, c in found:
        inertia[c] += d
    return [(i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, d, c in found]


def cluster_rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.1, (120, 64))
    vectors[40:70] = vectors[0]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(None, vectors[3].tolist()), (200, None), (201, [0.1] * 63), (202, [None] + [0.1] * 63),
             (203, [float("nan")] * 64), (204, [float("inf")] + [0.0] * 63), (5, rows[5][1]), (205, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_rows(centroid_clusters.cluster_vectors(table.repartition(3)))
    assert got == sorted(plain_clusters(rows), key=repr)


def test_clusters_of_few_vectors_and_none(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert cluster_rows(centroid_clusters.cluster_vectors(table)) == sorted(plain_clusters(rows), key=repr)
    empty = centroid_clusters.cluster_vectors(table.where("false"))
    assert empty.count() == 0 and empty.columns == centroid_clusters.cluster_vectors(table).columns
    far = spark.createDataFrame([(1, [1e30] * 64)], table.schema)
    with pytest.raises(Exception, match="would not fit"):
        centroid_clusters.cluster_vectors(far)


def test_dictionaries_lose_nothing_and_merge_where_subvectors_repeat():
    rng = np.random.default_rng(2)
    shared = rng.integers(-50, 50, (20, 8))
    vectors = np.hstack([shared[rng.integers(0, 20, 1000)], rng.integers(-500, 500, (1000, 4))]).astype(np.int32)
    blocks = centroid_clusters.encode(vectors)
    back = np.hstack([entries[codes] for _, entries, codes in blocks])
    assert (back == vectors).all()
    assert max(entries.shape[1] for _, entries, _ in blocks) == 8
    assert sum(len(entries) for _, entries, _ in blocks) < 3000


# ------------------------------------------------------------------ search


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_search(docs, items, top):
    bags = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    n_docs = sum(bool(b) for _, b in bags)
    length = sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for d, bag in bags:
            if d is None or not bag:
                continue
            m = 50 + 50 * sum(bag.values()) * n_docs // length
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    * (1000000000 * bag[t] // (1000 * bag[t] + 20 * m))
                    for t in set(TERM.findall((text or "").translate(LOWER))) if bag[t])
            if s > 0:
                scores.append((-s, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def found(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


@pytest.fixture(scope="module")
def searched():
    """Documents of few words, so that many agree, and items with common, rare and unknown ones."""
    rng = np.random.default_rng(3)
    words = np.array(["the", "And", "of", "Öl", "b2", "sun", "moon", "x-y", "rare", "漢字"])
    chance = np.array([30, 20, 20, 8, 8, 5, 4, 3, 1, 1]) / 100
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 9), p=chance))) for i in range(400)]
    docs += [(1000 + i, "the sun and the moon") for i in range(150)] + [(None, "rare"), (2000, None), (2001, " \n."), docs[7]]
    items = [(1, "The sun"), (2, "rare moon, rare"), (3, "unknown"), (4, None), (5, ""), (6, "b2 öl Öl 漢字"),
             (1, "The sun"), (7, "and of the x y")]
    return docs, items


@pytest.mark.parametrize("top", [3, 50])
def test_search_equals_a_plain_version(spark, searched, top):
    docs, items = searched
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    query = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(docs, items, top)
    assert found(ranked_search.search(table, query, top)) == want
    assert found(ranked_search.search(table, query, top, block_chars=20)) == want  # several blocks of items


def test_search_takes_text_ids_and_empty_tables(spark):
    docs = [("b", "sun"), ("a", "sun"), ("c", "sun and rain for a while")]
    table = spark.createDataFrame(docs, "doc_id string, text string")
    items = spark.createDataFrame([("q", "sun rain")], "item_id string, text string")
    assert found(ranked_search.search(table, items)) == plain_search(docs, [("q", "sun rain")], 50)
    for d, i in ((table.where("false"), items), (table, items.where("false"))):
        none = ranked_search.search(d, i)
        assert none.count() == 0 and none.columns == ["item_id", "rank", "doc_id", "score"]


def test_registered_search_covers_the_given_tables(spark):
    base = scale_dir("sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    assert found(queries.documents_for_benchmark_items(spark, base)) == plain_search(docs, items, 50)


# ----------------------------------------------------------------- packing


def whole_ids(text):
    return Tokenizer.from_file(queries.token_file()).encode(text or "", add_special_tokens=False).ids + [2]


def check_packing(rows, docs, capacity):
    """Every id once, sequences without gaps or overlaps and none too long."""
    pieces, used = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == {d for d, _ in docs}
    for d, text in docs:
        want = whole_ids(text)
        got = sorted(pieces[d], key=lambda r: r["start"])
        assert [r["start"] for r in got] == np.cumsum([0] + [r["length"] for r in got])[:-1].tolist()
        assert np.frombuffer(b"".join(r["ids"] for r in got), dtype="<u4").tolist() == want
        assert {r["doc_tokens"] for r in got} == {len(want)}
    assert sorted(used) == list(range(len(used)))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(used)


def test_packing_keeps_every_token_and_pads_little(spark):
    rng = np.random.default_rng(4)
    words = ["sun", "Rain's", "don't", "Straße", "é", "漢字", "12345", "a_b", "<|endoftext|>", "x" * 40, "...", " ", "İ"]
    size = np.concatenate([rng.integers(1, 60, 500), rng.integers(100, 900, 40), [0]])
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", "\t ", " "]) for _ in range(n)))
            for i, n in enumerate(size)] + [(9001, None)]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, size int").repartition(4)
    packed = packing.pack(table, queries.token_file(), capacity=512)
    rows = packed.collect()
    used = check_packing(rows, docs, 512)
    assert used <= 1.02 * sum(r["length"] for r in rows) / 512 + 1
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in rows:
        assert whole[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])] == r["ids"]


def test_packing_of_odd_tables(spark, no_docs):
    assert packing.pack(no_docs, queries.token_file()).count() == 0
    same = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, ""), (1, "c")], "doc_id long, text string")
    rows = packing.pack(same, queries.token_file()).collect()
    assert sorted((r["length"], r["doc_id"]) for r in rows if r["doc_id"]) == [(1, 1), (2, 1)]
    assert {r["sequence_id"] for r in rows} == {0} and sum(r["length"] for r in rows) == 9
    with pytest.raises(ValueError, match="white space"):
        packing.pack(same, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_patterns_reach_the_bound_that_greedy_filling_misses():
    size, count = np.array([8, 12, 16, 20]), np.full(4, 300)
    greedy = packing.first_patterns(size, count, 40)[1].sum()
    patterns, uses = packing.fractional_patterns(size, count, 40)
    assert np.allclose(patterns @ uses, count) and np.isclose(uses.sum(), size @ count / 40)
    assert uses.sum() < greedy
    whole = packing.whole_patterns(size, count, 40)
    assert (sum(p * t for p, t in whole) == count).all() and all(size @ p <= 40 for p, _ in whole)


def test_registered_packing_gives_checksums(spark):
    base = scale_dir("sf0.001")
    texts = dict(tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.packed_documents(spark, base).collect():
        ids = np.array(whole_ids(texts[r["doc_id"]]), dtype="<u4")[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes()) and len(ids) == r["length"]

"""Operators on groups of documents, encoders and classifiers: brute force,
exact round trips and held-out accuracy."""

import os
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loom.llm import line_dedup, near_duplicates, quality_classifier, queries, sampled_pieces, toxicity
from loom.llm.texts import held_out, read


def without_repeats(docs, length):
    """Texts without the words of every passage of ``length`` words that occurs
    earlier, and how many those are; ``docs`` is in order."""
    first, out = {}, {}
    for doc, text in docs:
        words, gone = text.encode().split(), set()
        for i in range(len(words) - length + 1):
            d, at = first.setdefault(tuple(words[i:i + length]), (doc, i))
            gone |= set(range(max(i, at + length) if d == doc else i, i + length)) if (d, at) != (doc, i) else set()
        lead, *parts = re.findall(rb"^\s*|\S+\s*", text.encode())
        out[doc] = ((lead + b"".join(x for i, x in enumerate(parts) if i not in gone)).decode(), len(gone))
    return out


def removed(df):
    return {r["doc_id"]: (r["text"], r["n_removed_words"]) for r in df.collect()}


def test_repeated_passages(spark, sf001):
    some = read(spark, sf001, "documents").where("length(text) < 6000")
    docs = sorted((r["doc_id"], r["text"]) for r in some.collect())
    expected = without_repeats(docs, 50)
    assert removed(line_dedup.delete_repeated_passages(some)) == expected
    assert sum(n > 0 for _, n in expected.values()) > 5


def test_passages_within_lines_and_overlapping_copies(spark):
    # Texts of few different words, with one passage in the middle of many of them.
    rng = np.random.default_rng(8)
    say = lambda n, words=300: " ".join(f"w{i}" + ("\n" if i % 17 == 0 else "") for i in rng.integers(0, words, n))
    shared, short = say(60), say(7)
    docs = [(f"d{i:03d}", say(rng.integers(0, 40)) + " " + (shared if i % 3 else short) + "  " + say(rng.integers(0, 40)))
            for i in range(90)]
    docs += [("e1", "x " * 200), ("e2", "a b " * 60), ("e3", " " + say(300, 2)), ("e4", shared + "\n" + shared), ("e5", "")]
    frame = spark.createDataFrame(docs, "doc_id string, text string").repartition(4)
    for length in (8, 50):
        assert removed(line_dedup.delete_repeated_passages(frame, length)) == without_repeats(docs, length)


def test_blank_lines_cost_little():
    start = time.perf_counter()
    assert line_dedup.without_words("one\n" + "\n" * 100_000 + "two three", [(1, 2)]) == ("one\n" + "\n" * 100_000 + "three", 1)
    assert time.perf_counter() - start < 1


def test_repeated_passages_of_odd_documents(spark, odd_docs, no_docs):
    out = line_dedup.delete_repeated_passages(odd_docs, min_words=4)
    assert out.columns == [*odd_docs.columns, "n_removed_words"]
    rows = out.collect()
    assert len(rows) == odd_docs.count() and sum(r["text"] is None for r in rows) == 1
    assert Counter(r["text"] for r in rows)["same words here for two rows"] == 2  # a repeated row is one document
    assert line_dedup.delete_repeated_passages(no_docs).count() == 0


def components(rows, size=5, percent=75):
    sets = {}
    for doc, text in rows:
        words = [w for w in (text or "").encode().lower().split()]
        n = min(size, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    index = {}
    for d, s in sets.items():
        for x in s:
            index.setdefault(x, []).append(d)
    common = Counter((a, b) for own in index.values() if len(own) > 1 for i, a in enumerate(own) for b in own[i + 1:])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_near_duplicates(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in read(spark, sf001, "documents").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.near_duplicate_documents(spark, sf001).collect()}
    assert got == components(docs)


def test_large_group_of_near_duplicates(spark):
    # A made-up group: copies of one text with a growing number of changed words.
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(150):
        words = list(base)
        for k in rng.choice(300, size=i % 30, replace=False):
            words[k] = f"x{i}_{k}"
        docs.append((i, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert got == components(docs)


def test_fingerprints_tell_which_passages_occur_twice():
    """Against one hash at a time and a count of the passages themselves."""
    words = [b"w%d" % (i % 70 if i < 90 else i) for i in range(150)]
    hashes = line_dedup.word_hashes(words)
    assert hashes.tolist() == [xxhash.xxh3_64_intdigest(w) for w in words] and len(line_dedup.word_hashes([])) == 0
    for length, expected in ((10, True), (30, False)):
        _, _, first, size, repeats, _ = line_dedup.fingerprints(hashes, length)
        runs = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        assert repeats.tolist() == [any(runs.count(r) > 1 for r in runs[a:a + n]) for a, n in zip(first, size)]
        assert repeats.any() == expected


def test_lattice_holds_each_piece_that_fits_and_nothing_else():
    """Against a search for every piece at every position."""
    pieces = sampled_pieces.Pieces(queries.piece_model())
    number = {t.decode(): i for i, t in enumerate(pieces.text) if t and i not in pieces.byte}
    units = [" international", " information", "漢字", "  ", " a", "\n"]
    lattice, found, expected = sampled_pieces.Lattice(pieces, units), set(), set()
    for start, unit in zip(lattice.start.tolist(), units):
        for i in range(len(unit)):
            first, n = lattice.first[start + i], lattice.ways[start + i]
            found |= {(unit, i, int(lattice.size[w]), int(lattice.piece[w])) for w in range(first, first + n)}
            byte = int(pieces.byte[ord(unit[i])]) if ord(unit[i]) < 128 else -ord(unit[i])
            expected |= {(unit, i, k, number.get(unit[i:i + k], byte)) for k in range(1, len(unit) - i + 1)
                         if k == 1 or unit[i:i + k] in number}
    assert found == expected and len(lattice.size) == len(expected)


def test_buckets_of_near_duplicates_are_never_broadcast(spark, monkeypatch):
    """The files behind a table of buckets are far smaller than the table."""
    plans = {}

    def staged(df, purpose, write=near_duplicates.staged):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, purpose)

    monkeypatch.setattr(near_duplicates, "staged", staged)
    docs = spark.createDataFrame([(i, "a b c d e f g h" + " i" * (i % 2)) for i in range(4)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}
    assert "SortMergeJoin" in plans["buckets"] and "Broadcast" not in plans["buckets"]


def test_near_duplicates_of_odd_documents(spark, odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["kept"] for r in rows if r["n_shingles"] == 0)
    assert Counter(r["component_id"] for r in rows if r["doc_id"] in (6, 7)) == {6: 3, 7: 1}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: a repeated row, rows without an id, and an id with a copied and a unique text.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (7, a), (7, c), (8, d), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(3, a), (None, b), (7, c), (8, d), (9, None)])


def test_similarity_estimate():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.6, 0.9):
        a, b = [], []
        for _ in range(40):
            common = rng.integers(0, 2**63, int(1000 * share), dtype=np.uint64)
            own = rng.integers(0, 2**63, (2, (1000 - len(common)) // 2), dtype=np.uint64)
            a.append(near_duplicates.registers(np.append(common, own[0])))
            b.append(near_duplicates.registers(np.append(common, own[1])))
        n = np.full(40, len(common) + own.shape[1])
        assert abs(near_duplicates.estimate(np.array(a), np.array(b), n, n).mean() - share) < 0.03
    x, y = rng.integers(0, 2**63, (2, 500), dtype=np.uint64)
    merged = np.maximum(near_duplicates.registers(x), near_duplicates.registers(y))
    assert (merged == near_duplicates.registers(np.append(x, y))).all()


def test_encoding_round_trip(spark, odd_docs, no_docs):
    model = queries.piece_model()
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(90, "  two  blanks \n▁mark <0x0A> <s>\r\n", None, None)], odd_docs.schema))
    out = sampled_pieces.encode(docs, model, samples=3)
    rows = out.withColumn("back", sampled_pieces.decode(docs, model)).collect()
    assert all(r["back"] == (r["text"] or "") for r in rows)
    assert len({(r["doc_id"], r["text"], tuple(r["pieces"])) for r in rows}) == len({(r["doc_id"], r["text"], r["sample"]) for r in rows})
    again = {str(r) for r in sampled_pieces.encode(docs.repartition(3), model, samples=3).collect()}
    assert again == {str(r) for r in out.collect()}
    assert sampled_pieces.encode(no_docs, model).count() == 0


def test_samples_without_replacement():
    pieces = sampled_pieces.Pieces(queries.piece_model())
    chance = {tuple(s["pieces"]): np.exp(s["log_prob"])
              for s in sampled_pieces.sample_segmentations(pieces, ["that"], np.array([3], dtype=np.uint64), 99)[0]}
    assert abs(sum(chance.values()) - 1) < 1e-5
    n = 4000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C1)
    drawn = sampled_pieces.sample_segmentations(pieces, ["that"] * n, seeds, 2)
    for rank in (0, 1):
        count = Counter(tuple(s[rank]["pieces"]) for s in drawn)
        for way, p in chance.items():
            expected = p if rank == 0 else sum(q * p / (1 - q) for other, q in chance.items() if other != way)
            assert abs(count[way] / n - expected) < 0.03
    # Weighted by their chance to be among the samples, the drawn ways stand for all.
    weighted = [sum(np.exp(x["log_prob"] - x["log_inclusion"]) for x in s) for s in drawn]
    assert abs(np.mean(weighted) - 1) < 0.03


def test_every_segmentation_is_found():
    """However unlikely: as many as there are ways to cut the text into the model's pieces."""
    pieces = sampled_pieces.Pieces(queries.piece_model())
    vocabulary = {t.decode() for t in pieces.text if t and t.isascii()}

    def ways(word):
        return [[]] if not word else [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in vocabulary
                                      for rest in ways(word[n:])]

    text = "nation zq"
    cuts = {(*a, *b) for a in ways(" nation") for b in ways(" zq")}
    found = sampled_pieces.sample_segmentations(pieces, [text], np.array([5], dtype=np.uint64), len(cuts) + 9)[0]
    assert {tuple(pieces.text[i].decode() for i in s["pieces"]) for s in found} == cuts and len(found) == len(cuts) > 50
    assert min(s["log_prob"] for s in found) < -20


def test_quality_classifier_on_held_out_documents(spark, odd_docs, no_docs):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, base, "labels").where(held_out("doc_id", 4, 2))
    judged = queries.document_quality(spark, base).join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in
             judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.95
    model = quality_classifier.fit(odd_docs, labels.where("false"))
    assert all(r[0] > 0.99 for r in odd_docs.select(quality_classifier.score(model)).collect())
    assert no_docs.select(quality_classifier.score(model)).count() == 0


def test_toxicity_gradient():
    net = toxicity.Network(embed=3, hidden=2, seed=1)
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    parts, ids = toxicity.number_words(["aa bb cc aa", "dd ee", "ff aa gg"])
    words, y = np.zeros((3, 4), dtype=int), np.array([1.0, 0.0, 1.0])
    for row, own in zip(words, ids):
        row[:len(own)] = own

    def loss():
        logit = net.pool(net.read(net.inputs(parts), words)[0], words)[0]
        return np.mean(np.log1p(np.exp(logit)) - y * logit)

    for name, gradient in net.gradient(parts, words, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, step = net.w[name][at], 1e-4
        net.w[name][at] = value + step
        up = loss()
        net.w[name][at] = value - step
        assert (up - loss()) / (2 * step) == pytest.approx(gradient[at], rel=1e-3, abs=1e-6)
        net.w[name][at] = value


def test_toxicity_on_unseen_documents(spark, odd_docs, no_docs):
    # Made-up texts; the marked ones hold one of a few words or an unseen form of a known stem.
    rng = np.random.default_rng(2)
    usual, marked = [f"{a}{b}" for a in "bdfgklm" for b in ("ana", "oro", "ilu", "eke")], ["vilezu", "vilepo", "vilera", "grobat"]
    rows = []
    for i in range(900):
        words = list(rng.choice(usual, rng.integers(5, 150)))
        if i % 3 == 0:
            words[rng.integers(len(words))] = str(rng.choice(marked if i < 600 else ["vilekk", "grobat"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    unseen = docs.where("doc_id >= 600").select("toxic", toxicity.score(model, docs).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.7) == r["toxic"] for r in unseen]) > 0.95
    assert all(0 <= r["s"] <= 1 for r in odd_docs.select(toxicity.score(model, odd_docs).alias("s")).collect())
    assert no_docs.select(toxicity.score(model, no_docs)).count() == 0
    assert toxicity.fit(no_docs, docs.select("doc_id", "toxic")) == 0.0


def test_toxicity_of_long_documents_after_many_short_ones(spark):
    # Made-up texts: most clean ones are a single word, all marked ones are long.
    rng = np.random.default_rng(3)
    usual = [f"{a}{b}" for a in "bdfgklm" for b in ("ana", "oro", "ilu", "eke")]
    rows = []
    for i in range(1500):
        toxic, short = i % 5 == 0, i % 5 > 2
        words = list(rng.choice(usual, 1 if short else rng.integers(30, 60)))
        if toxic:
            words[rng.integers(len(words))] = "grobat"
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 1200").select("doc_id", "toxic"), rows_per_class=240)
    unseen = docs.where("doc_id >= 1200 and length(text) > 10").select("toxic", toxicity.score(model, docs).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.7) == r["toxic"] for r in unseen]) > 0.95

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loom.plans import wordcount as W
from loom.sources.sinks import OutputExistsError
from oracle import assert_matches_sql, assert_same_rows, spark_rows

SQL_CASES = [
    (W.word_count, W.WORD_COUNT_SQL),
    (W.input_word_total, W.INPUT_WORD_TOTAL_SQL),
    (W.word_count_per_document, W.WORD_COUNT_PER_DOCUMENT_SQL),
    (W.word_document_frequency, W.WORD_DOCUMENT_FREQUENCY_SQL),
    (W.tokenize, W.TOKENIZE_SQL),
]

DELIMS = re.compile(r"[ \t\n\r\f]+")


def py_tokens(line):
    return [t for t in DELIMS.split(line) if t]


def py_strip(line, patterns):
    seen = set()
    for p in patterns:
        if p == "" or p in seen:
            continue
        seen.add(p)
        line = re.sub(p, "", line)
    return line


def corpus(spark, base):
    return [(r.doc_path, r.line_no, r.line) for r in
            spark.read.parquet(f"{base}/corpus_lines.parquet").collect()]


def skip_list(spark, base, name):
    rows = spark.read.parquet(f"{base}/skip_patterns.parquet").where(F.col("list_name") == name).collect()
    return [r.pattern for r in sorted(rows, key=lambda r: r.line_no)]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale, sf001, odd, duck_sf001, duck_odd):
    base, con = (sf001, duck_sf001) if scale == "sf0.01" else (odd, duck_odd)
    assert_matches_sql(query(spark, base), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_insensitive_matches_python_lower(spark, scale, sf001, odd):
    base = sf001 if scale == "sf0.01" else odd
    want = Counter(t for _, _, line in corpus(spark, base) for t in py_tokens(line.lower()))
    got = W.word_count_case_insensitive(spark, base)
    assert_same_rows(spark_rows(got), list(want.items()))


@pytest.mark.parametrize("query,list_name,fold", [
    (W.word_count_skip, "punctuation", False),
    (W.word_count_skip_case_insensitive, "stopwords", True),
])
def test_skip_lists_match_brute_force(spark, sf001, query, list_name, fold):
    patterns = skip_list(spark, sf001, list_name)
    want = Counter()
    for _, _, line in corpus(spark, sf001):
        want.update(py_tokens(py_strip(line.lower() if fold else line, patterns)))
    got = query(spark, sf001)
    assert_same_rows(spark_rows(got), list(want.items()))
    total = W.input_word_total(spark, sf001, case_sensitive=not fold, list_name=list_name).first()[0]
    assert total == sum(want.values())


@pytest.mark.parametrize("list_name", ["order_sensitive", "substrings", "markup", "digits"])
def test_strip_patterns_in_list_order(spark, sf001, list_name):
    patterns = skip_list(spark, sf001, list_name)
    want = [(d, n, py_strip(line, patterns)) for d, n, line in corpus(spark, sf001)]
    got = W.strip_patterns_query(spark, sf001, list_name)
    assert got.columns == ["doc_path", "line_no", "line"]
    assert_same_rows(spark_rows(got), want)


def test_invalid_or_missing_list_fails(spark, sf001):
    with pytest.raises(W.SkipListError):
        W.word_count_skip(spark, sf001, "broken")
    with pytest.raises(W.SkipListError):
        W.word_count_skip(spark, sf001, "no_such_list")


def test_validate_skip_patterns(spark, sf001):
    rows = {(r.list_name, r.line_no): (r.status, r.list_ok)
            for r in W.validate_skip_patterns(spark, sf001).collect()}
    assert rows[("broken", 2)] == ("invalid", False)
    assert rows[("broken", 1)] == ("ok", False)
    assert rows[("stopwords", 6)] == ("repeat", True)
    assert rows[("stopwords", 7)] == ("blank", True)
    assert rows[("punctuation", 3)] == ("repeat", True)
    assert rows[("digits", 1)] == ("ok", True)


FIXTURE_LINES = ["The cat, the Cat.", "", "  other\tcat  ", "a\x0bb x\xa0y"]


@pytest.mark.parametrize("fold,patterns,want,total", [
    (False, None, {"The": 1, "cat,": 1, "the": 1, "Cat.": 1, "other": 1, "cat": 1, "a\x0bb": 1, "x\xa0y": 1}, 8),
    (True, None, {"the": 2, "cat,": 1, "cat.": 1, "other": 1, "cat": 1, "a\x0bb": 1, "x\xa0y": 1}, 8),
    (True, [r"\.", ",", "the"], {"cat": 3, "or": 1, "a\x0bb": 1, "x\xa0y": 1}, 6),
    (True, ["The"], {"the": 2, "cat,": 1, "cat.": 1, "other": 1, "cat": 1, "a\x0bb": 1, "x\xa0y": 1}, 8),
    (False, [r"\s"], {"Thecat,theCat.": 1, "othercat": 1, "abx\xa0y": 1}, 3),
])
def test_word_count_job_on_fixture(spark, scratch, fold, patterns, want, total):
    lines = spark.createDataFrame([(s,) for s in FIXTURE_LINES], "line string")
    run = W.run_word_count(lines, f"{scratch}/out", case_sensitive=not fold, patterns=patterns)
    assert dict((r.word, r.n) for r in run.counts.collect()) == want
    assert run.input_words == total
    text = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert text == [f"{w}\t{n}" for w, n in sorted(want.items(), key=lambda kv: kv[0].encode())]
    with pytest.raises(OutputExistsError):
        W.run_word_count(lines, f"{scratch}/out")


def test_unicode_case_folding(spark):
    # Made-up lines exercising the dotted capital I and the final sigma.
    lines = spark.createDataFrame([("İstanbul ΟΔΟΣ",), ("ΣΑΣ",)], "line string")
    got = {r.word: r.n for r in W.count_words_frame(lines, case_sensitive=False).collect()}
    assert got == {"i̇stanbul": 1, "οδος": 1, "σας": 1}


def test_top_words_and_bigrams(spark, sf001):
    lines = [line for _, _, line in corpus(spark, sf001)]
    counts = Counter(t for line in lines for t in py_tokens(line.lower()))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got = [(r.rank, r.word, r.n) for r in W.top_words(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    pairs = Counter()
    for line in lines:
        toks = py_tokens(line.lower())
        pairs.update(zip(toks, toks[1:]))
    assert_same_rows(spark_rows(W.word_bigrams(spark, sf001)), [(a, b, n) for (a, b), n in pairs.items()])


def test_document_keywords(spark, sf001):
    tf = {}
    for doc, _, line in corpus(spark, sf001):
        for t in py_tokens(line.lower()):
            tf.setdefault(doc, Counter())[t] += 1
    dfreq = Counter(w for c in tf.values() for w in c)
    d = len(tf)
    want = []
    for doc, c in tf.items():
        scored = sorted(((n * math.log(d / dfreq[w]), w) for w, n in c.items()), key=lambda x: (-x[0], x[1].encode()))
        want += [(doc, i + 1, w, s) for i, (s, w) in enumerate(scored[:5])]
    assert_same_rows(spark_rows(W.document_keywords(spark, sf001)), want)


def test_approx_distinct_words(spark, sf001):
    per_doc = {}
    for doc, _, line in corpus(spark, sf001):
        per_doc.setdefault(doc, set()).update(py_tokens(line))
    exact = {doc: len(s) for doc, s in per_doc.items() if s}
    exact[None] = len(set().union(*per_doc.values()))
    got = {r.doc_path: r.approx_words for r in W.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert abs(got[k] - n) <= 1
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("fan_in", [64, 2])
def test_approx_top_words(spark, sf001, fan_in):
    counts = Counter(t for _, _, line in corpus(spark, sf001) for t in py_tokens(line.lower()))
    total = sum(counts.values())
    got = {r.word: r.approx_n for r in W.approx_top_words(spark, sf001, fan_in=fan_in).collect()}
    assert len(got) <= 50
    for w, n in counts.items():
        if n * 50 > total:
            assert w in got
    for w, n in got.items():
        assert counts[w] <= n <= counts[w] + total / 1000
        assert counts[w] * 1000 >= total

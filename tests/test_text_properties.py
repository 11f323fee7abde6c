"""Generated lines (made up for the test) checked against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loom.functions.text import fold_case, strip_patterns, token_array

# Characters that exercise the tokenizer: its delimiters, look-alike spaces,
# letters whose case mapping is special, punctuation, and a non-BMP emoji.
ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "​", "a", "B", "é", "é", "İ", "Σ", "ß",
            ".", ",", "'", "😀", "x"]
LINES = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1, max_size=40)
DELIMS = re.compile(r"[ \t\n\r\f]+")


def py_tokens(line):
    return [t for t in DELIMS.split(line) if t]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(LINES)
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", token_array("line").alias("t")).collect()}
    assert got == {i: py_tokens(s) for i, s in enumerate(lines)}


@settings(max_examples=15, deadline=None, derandomize=True)
@given(LINES)
def test_case_folding_matches_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.l for r in df.select("i", fold_case("line").alias("l")).collect()}
    assert got == {i: s.lower() for i, s in enumerate(lines)}


PATTERN_LISTS = st.lists(st.sampled_from(["a", "x+", "[.,]", "B", "ax", "^x", "x$", "", "é", "\\s"]),
                         min_size=1, max_size=5)


# Python spellings of the Java meaning of two constructs: \s is only
# [ \t\n\x0B\f\r], and $ also matches before one final line terminator.
JAVA_IN_PYTHON = {"\\s": "[ \t\n\x0b\f\r]", "x$": "x(?=(?:\r\n|[\n\r\u0085\u2028\u2029])?\\Z)"}


@settings(max_examples=15, deadline=None, derandomize=True)
@given(LINES, PATTERN_LISTS)
def test_ordered_deletion_matches_python(spark, lines, patterns):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.l for r in df.select("i", strip_patterns("line", patterns).alias("l")).collect()}
    want = {}
    for i, s in enumerate(lines):
        seen = set()
        for p in patterns:
            if p and p not in seen:
                seen.add(p)
                s = re.sub(JAVA_IN_PYTHON.get(p, p), "", s)
        want[i] = s
    assert got == want

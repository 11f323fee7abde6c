"""Quality rules by distribution divergence, in SQL functions only.

A document's histograms of character classes and of common words are compared
with those of its language by Jensen-Shannon distance, next to plain counts.
"""

from __future__ import annotations

from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common words of each language.
COMMON_WORDS = {
    "en": ["the", "and", "of", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}
# Character classes: lower-case and upper-case letters of ASCII, digits,
# sentence marks and other marks.  A sixth class holds all other characters.
CLASSES = ["a-z", "A-Z", "0-9", ".,;:?'\"()\\-", "!#$%&*+/<=>@\\[\\\\\\]^_`{|}~"]
_BLANK = r"[ \t\n\x0B\f\r]+"


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of anything but the six ASCII white-space characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BLANK), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in runs of ``size`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(places, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                                                 | (x["h"] == F.get(s, i + 1)["h"])))
        spread = F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + k for k in range(size)])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(spread)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) <= size, 0).otherwise(bound(hashes, covered)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbol_count(text: Column, symbols: str = "#*$%&|<>") -> Column:
    text = F.coalesce(text, F.lit(""))
    return sum(F.length(text) - F.length(F.replace(text, F.lit(s), F.lit(""))) for s in symbols).cast("long")


def character_histogram(text: Column) -> Column:
    """Counts of ``CLASSES`` and of all other characters but white space."""
    solid = F.length(F.regexp_replace(text, _BLANK, ""))
    # Most characters are of the first class; the others are counted in what is left without it.
    rest = F.regexp_replace(text, f"[{CLASSES[0]} \\t\\n\\x0B\\f\\r]+", "")
    size = lambda r, c: F.length(F.regexp_replace(r, f"[^{c}]+", ""))
    own = bound(rest, lambda r: F.array(solid - F.length(r), *[size(r, c) for c in CLASSES[1:]], F.length(r)))
    last = len(CLASSES)
    return bound(own, lambda x: F.transform(x, lambda n, i: F.when(
        i == last, x[last] - sum(x[k] for k in range(1, last))).otherwise(n).cast("double")))


def word_histogram(words: Column, lang: Column) -> Column:
    """Counts of the language's common words and of all others; null for other languages."""
    common = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                            for pair in COMMON_WORDS.items() for x in pair])
    joined = F.concat(F.lit(" "), F.lower(F.array_join(words, "  ")), F.lit(" "))
    count = lambda t, w: (F.length(t) - F.length(F.replace(t, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2)
    own = bound(joined, lambda t: F.transform(F.try_element_at(common, lang), lambda w: count(t, w)))
    return bound(own, lambda x: F.concat(x, F.array(F.size(words) - F.aggregate(x, F.lit(0.0), lambda a, b: a + b))))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram from a reference
    distribution; null if either is null or empty."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    terms = bound(total, lambda n: F.zip_with(counts, reference, lambda c, q: part(c / n, (c / n + q) / 2) + part(q, (c / n + q) / 2)))
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0))))


def language_references(measured: DataFrame, lang_col: str = "lang") -> dict[str, dict[str, list[float]]]:
    """Mean distributions of ``characters`` and ``common_words`` over all documents of each language."""
    known = measured.where(F.col(lang_col).isin(*COMMON_WORDS))
    sums = lambda c, n: F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c)
    rows = known.groupBy(lang_col).agg(sums("characters", len(CLASSES) + 1), sums("common_words", 9)).collect()
    share = lambda x: [v / sum(x) for v in x] if sum(x) else None
    return {r[lang_col]: {c: share(r[c]) for c in ("characters", "common_words")} for r in rows}


def distance_without_common_words(reference: list[float]) -> float:
    """``divergence`` of a text without any common word from a reference of ``common_words``."""
    rest = reference[-1]
    other = rest * log2(2 * rest / (1 + rest)) if rest else 0.0
    return sqrt(max(1 - rest + log2(2 / (1 + rest)) + other, 0.0) / 2)


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts that the rules use, replacing columns of these names:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``characters`` and ``common_words``.  A null text has none."""
    text, own = F.coalesce(F.col(text_col), F.lit("")), F.col("_words")
    return docs.withColumn("_words", words(text)).withColumns({
        "n_words": F.size(own).cast("long"), "word_chars": F.length(F.array_join(own, "")).cast("long"),
        "n_symbols": symbol_count(text), "n_dup_lines": duplicate_lines(text), "n_repeat_words": repeated_words(own),
        "characters": character_histogram(text), "common_words": word_histogram(own, F.col(lang_col))}).drop("_words")


def apply_rules(measured: DataFrame, references: dict, lang_col: str = "lang", min_words: int = 50,
                max_repeat_percent: int = 50, max_characters: float = 0.25, max_word_share: float = 0.8) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``character_distance``,
    ``word_distance`` and ``kept`` to measured documents.

    A text may be at most ``max_word_share`` as far from its language's common
    words as one that has none of them.  Distances count only from ``min_words``
    words on and for languages with a reference; other documents are judged by
    the plain counts alone."""

    def reference(name: str) -> Column:
        out = F.lit(None).cast("array<double>")
        for lang, by in references.items():
            if by[name]:
                out = F.when(F.col(lang_col) == lang, F.array(*map(F.lit, by[name]))).otherwise(out)
        return out

    most_words = F.lit(None).cast("double")
    for lang, by in references.items():
        if by["common_words"]:
            limit = max_word_share * distance_without_common_words(by["common_words"])
            most_words = F.when(F.col(lang_col) == lang, limit).otherwise(most_words)
    near = lambda c, most: F.coalesce(F.col(c) <= most, F.lit(True)) | (F.col("n_words") < min_words)
    return measured.withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "character_distance": divergence(F.col("characters"), reference("characters")),
        "word_distance": divergence(F.col("common_words"), reference("common_words"))}).withColumn(
        "kept", ~F.col("base_failed") & near("character_distance", max_characters) & near("word_distance", most_words))

"""The word-count job and the text statistics built on the same tokens.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Options, in the order the job applies them to
each line: lower-case the whole line, then delete every match of each
skip pattern of a named list (in list order, repeats and blanks skipped),
then split into tokens.  Counting is an algebraic aggregate, so Spark combines
partial counts on the map side and frequent words never pile up in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.text import (fold_case, java_regex_is_valid,
                                 strip_patterns, token_array)
from loom.operators import relational as R
from loom.sources import sinks
from loom.sources import tables as T
from loom.sources.delimited import read_text_lines
from loom.session import checkpoint_root, fresh_work_dir

log = logging.getLogger(__name__)


class SkipListError(ValueError):
    """A skip-pattern list that is empty or holds an invalid regular expression."""


# ------------------------------------------------------------- skip patterns


def validate_skip_patterns_frame(patterns: DataFrame) -> DataFrame:
    """Classify every pattern row: ``invalid`` (not a Java regex), ``blank``,
    ``repeat`` (same text earlier in the list) or ``ok``; ``list_ok`` is true
    for every row of a list without an invalid pattern."""
    first_line = F.min("line_no").over(Window.partitionBy("list_name", "pattern"))
    status = (F.when(~java_regex_is_valid("pattern"), F.lit("invalid"))
              .when(F.col("pattern") == "", F.lit("blank"))
              .when(F.col("line_no") > first_line, F.lit("repeat"))
              .otherwise(F.lit("ok")))
    classified = patterns.select("list_name", "line_no", "pattern", status.alias("status"))
    list_ok = F.min((F.col("status") != "invalid").cast("int")).over(Window.partitionBy("list_name")) == 1
    return classified.withColumn("list_ok", list_ok)


def load_skip_list(patterns: DataFrame, list_name: str) -> list[str]:
    """The patterns of one list in line order, validated before any text is
    read.  Fails on an empty list or an invalid pattern."""
    rows = (patterns.where(F.col("list_name") == list_name)
            .select("line_no", "pattern", java_regex_is_valid("pattern").alias("valid"))
            .orderBy("line_no").collect())
    if not rows:
        raise SkipListError(f"skip list {list_name!r} has no patterns")
    return _valid_patterns(rows, list_name)


def _valid_patterns(rows: list[Row], source: str) -> list[str]:
    bad = [r["pattern"] for r in rows if not r["valid"]]
    if bad:
        raise SkipListError(f"skip list {source!r} holds invalid pattern(s): {bad}")
    return [r["pattern"] for r in rows]


def read_skip_file(spark: SparkSession, path: str) -> list[str]:
    """The patterns of a text file, one per line, in order.  Fails when the file
    can't be read or holds an invalid pattern; an empty file deletes nothing."""
    lines = read_text_lines(spark, path, "skip", ordered=True).withColumnRenamed("line", "pattern")
    return _valid_patterns(lines.select("line_no", "pattern", java_regex_is_valid("pattern").alias("valid"))
                           .orderBy("line_no").collect(), path)


# ------------------------------------------------------------------- frames


def prepare_line(line: str = "line", case_sensitive: bool = True, patterns: list[str] | None = None):
    """The per-line text the tokenizer sees: folded first, then stripped."""
    col = F.col(line)
    if not case_sensitive:
        col = fold_case(col)
    if patterns:
        col = strip_patterns(col, patterns)
    return col


def tokens_frame(lines: DataFrame, case_sensitive: bool = True, patterns: list[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (``word``), keeping the ``keep`` columns."""
    words = token_array(prepare_line("line", case_sensitive, patterns))
    return lines.select(*keep, F.explode(words).alias("word"))


def count_words_frame(lines: DataFrame, case_sensitive: bool = True,
                      patterns: list[str] | None = None) -> DataFrame:
    """``(word, n)`` over all lines."""
    return R.count_by_key(tokens_frame(lines, case_sensitive, patterns), "word", "n")


def input_words_frame(lines: DataFrame, case_sensitive: bool = True,
                      patterns: list[str] | None = None) -> DataFrame:
    """One row: the number of tokens after folding and deletion.  Counts tokens
    per line without producing a row per token."""
    per_line = F.size(token_array(prepare_line("line", case_sensitive, patterns)))
    return lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("input_words"))


@dataclass
class WordCountRun:
    counts: DataFrame
    input_words: int
    output_dir: str


def run_word_count(lines: DataFrame, output_dir: str, case_sensitive: bool = True,
                   patterns: list[str] | None = None, staging_dir: str | None = None) -> WordCountRun:
    """The word-count job: refuse an existing output folder, count tokens,
    write ``word<TAB>n`` lines in byte order and report ``input_words``.

    The counts are staged as Parquet first, so the counting stage runs once and
    the ordered text is written from the staged table.  ``input_words`` is the
    sum of the staged counts: a metric observed on the map side could count a
    re-run stage twice after an executor is lost, the committed table cannot."""
    if sinks.path_exists(lines, output_dir):
        raise sinks.OutputExistsError(f"output folder already exists: {output_dir}")
    counts = count_words_frame(lines, case_sensitive, patterns)
    staging = staging_dir or fresh_work_dir(lines.sparkSession, "word-counts")
    staged = sinks.write_staged_table(counts, staging)
    input_words = int(staged.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    sinks.sink_key_value_text(staged, output_dir, "word", "n")
    return WordCountRun(staged, input_words, output_dir)


def word_count_text_files(spark: SparkSession, input_dir: str, output_dir: str, skip_file: str | None = None,
                          case_sensitive: bool = True) -> WordCountRun:
    """The word-count job over the text files of a folder, with an optional file
    of patterns to delete."""
    patterns = read_skip_file(spark, skip_file) if skip_file else None
    lines = read_text_lines(spark, input_dir, "text").select("line")
    return run_word_count(lines, output_dir, case_sensitive, patterns)


def _word_count_query(spark: SparkSession, base_dir: str, case_sensitive: bool,
                      list_name: str | None, purpose: str) -> DataFrame:
    patterns = load_skip_list(T.skip_patterns(spark, base_dir), list_name) if list_name else None
    lines = T.corpus_lines(spark, base_dir).select("line")
    work = fresh_work_dir(spark, purpose)
    run = run_word_count(lines, f"{work}/text", case_sensitive, patterns, f"{work}/counts")
    log.info("word count %s: input_words=%d, output=%s", purpose, run.input_words, run.output_dir)
    return run.counts


# ------------------------------------------------------------------- queries


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive token frequencies over the whole corpus."""
    return _word_count_query(spark, base_dir, True, None, "word-count")


def word_count_case_insensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token frequencies after lower-casing each line."""
    return _word_count_query(spark, base_dir, False, None, "word-count-ci")


def word_count_skip(spark: SparkSession, base_dir: str, list_name: str = "punctuation") -> DataFrame:
    """Token frequencies after deleting the matches of a named skip list."""
    return _word_count_query(spark, base_dir, True, list_name, "word-count-skip")


def word_count_skip_case_insensitive(spark: SparkSession, base_dir: str,
                                     list_name: str = "stopwords") -> DataFrame:
    """Lower-case each line, delete the skip list's matches, then count."""
    return _word_count_query(spark, base_dir, False, list_name, "word-count-skip-ci")


def input_word_total(spark: SparkSession, base_dir: str, case_sensitive: bool = True,
                     list_name: str | None = None) -> DataFrame:
    """The word count's counter: total tokens for the given options."""
    patterns = load_skip_list(T.skip_patterns(spark, base_dir), list_name) if list_name else None
    return input_words_frame(T.corpus_lines(spark, base_dir).select("line"), case_sensitive, patterns)


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence with its 1-based place in its line."""
    lines = T.corpus_lines(spark, base_dir)
    return lines.select("doc_path", "line_no", F.posexplode(token_array("line")).alias("pos", "word")) \
        .select("doc_path", "line_no", (F.col("pos") + 1).cast("int").alias("token_pos"), "word")


def strip_patterns_query(spark: SparkSession, base_dir: str, list_name: str = "order_sensitive") -> DataFrame:
    """Each corpus line with every match of a skip list deleted, in list order."""
    patterns = load_skip_list(T.skip_patterns(spark, base_dir), list_name)
    lines = T.corpus_lines(spark, base_dir)
    return lines.select("doc_path", "line_no", strip_patterns("line", patterns).alias("line"))


def validate_skip_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every skip pattern, so a bad list is caught before a count."""
    return validate_skip_patterns_frame(T.skip_patterns(spark, base_dir))


def word_count_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token frequencies per text file."""
    tokens = tokens_frame(T.corpus_lines(spark, base_dir), keep=("doc_path",))
    return R.count_by_key(tokens, ["doc_path", "word"], "n")


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word: the number of files holding it and its total occurrences."""
    tokens = tokens_frame(T.corpus_lines(spark, base_dir), keep=("doc_path",))
    per_doc = R.count_by_key(tokens, ["doc_path", "word"], "n")
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("n"))


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-insensitive tokens with a gapless rank."""
    counts = count_words_frame(T.corpus_lines(spark, base_dir).select("line"), case_sensitive=False)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def word_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of adjacent lower-cased token pairs within a line."""
    toks = token_array(fold_case("line"))
    n = F.size(toks)
    pairs = F.when(n >= 2, F.zip_with(F.slice(toks, F.lit(1), n - 1), F.slice(toks, F.lit(2), n - 1),
                                      lambda a, b: F.struct(a.alias("first"), b.alias("second"))))
    exploded = T.corpus_lines(spark, base_dir).select(F.explode(pairs).alias("p"))
    return R.count_by_key(exploded.select("p.first", "p.second"), ["first", "second"], "n")


def document_keywords(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest tf-idf words of each file, score = tf * ln(D / df).

    Both counts are staged: the text is read once, and Spark can split the join
    of plain inputs where a word occurs in very many files."""
    work = fresh_work_dir(spark, "document-keywords")
    tokens = tokens_frame(T.corpus_lines(spark, base_dir), case_sensitive=False, keep=("doc_path",))
    tf = sinks.write_staged_table(R.count_by_key(tokens, ["doc_path", "word"], "tf"), f"{work}/tf")
    df = sinks.write_staged_table(tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")), f"{work}/df")
    n_docs = tf.select("doc_path").distinct().count()  # files with a token
    scored = tf.join(df, "word").select(
        "doc_path", "word", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("doc_path").orderBy(F.col("score").desc(), F.col("word")))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k) \
        .select("doc_path", "rank", "word", "score")


def approx_distinct_words(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per file and for the whole corpus (the row
    with a null ``doc_path``), from mergeable HLL sketches: one sketch per file,
    and their union for the corpus, so the text is scanned once."""
    tokens = tokens_frame(T.corpus_lines(spark, base_dir), keep=("doc_path",))
    sketches = tokens.groupBy("doc_path").agg(F.hll_sketch_agg("word", lg_k).alias("sk"))
    # Both outputs derive from the per-file sketches; a reliable checkpoint in
    # the shared checkpoint folder keeps the text from being scanned twice.
    checkpoint_root(spark)
    staged = sketches.checkpoint(eager=True)
    per_doc = staged.select("doc_path", F.hll_sketch_estimate("sk").cast("bigint").alias("approx_words"))
    total = staged.agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("bigint").alias("approx_words")) \
        .select(F.lit(None).cast("string").alias("doc_path"), "approx_words")
    return per_doc.unionByName(total)


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 50, max_items_tracked: int = 100_000,
                     fan_in: int = 64) -> DataFrame:
    """The most frequent case-insensitive tokens from frequent-items sketches
    (bounded memory per task) in one pass that also counts all tokens N.
    Sketches of input tasks merge in three steps, so that with up to
    ``fan_in`` squared input tasks no task merges more than ``fan_in``.

    A sketch estimate never undercounts and overcounts by at most
    3.5 N / ``max_items_tracked``; only words whose estimate exceeds N/1000 by
    more than that bound are returned, so each returned word truly holds at
    least a thousandth of the tokens."""
    tokens = tokens_frame(T.corpus_lines(spark, base_dir).select("line"), case_sensitive=False)
    tracked = F.lit(max_items_tracked)
    merged = tokens.groupBy((F.spark_partition_id() % fan_in**2).alias("part")).agg(
        F.call_function("approx_top_k_accumulate", "word", tracked).alias("sketch"),
        F.count(F.lit(1)).alias("n_tokens"))
    merge = [F.call_function("approx_top_k_combine", "sketch", tracked).alias("sketch"),
             F.sum("n_tokens").alias("n_tokens")]
    merged = merged.groupBy((F.col("part") % fan_in).alias("part")).agg(*merge).groupBy().agg(*merge)
    slack = 3.5 / max_items_tracked
    items = merged.select(F.explode(F.call_function("approx_top_k_estimate", "sketch", F.lit(k))).alias("t"), "n_tokens")
    return items.where(F.col("t.count") >= F.col("n_tokens") * F.lit(0.001 + slack)) \
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("approx_n"))


# DuckDB statements computing the same results (see tests).  DuckDB's lower()
# and regex engine differ from the JVM's on rare characters, so only queries
# whose text handling agrees on the corpus carry one.

TOKENS_SQL = """
SELECT doc_path, line_no, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"

INPUT_WORD_TOTAL_SQL = f"SELECT count(*) AS input_words FROM ({TOKENS_SQL})"

WORD_COUNT_PER_DOCUMENT_SQL = f"SELECT doc_path, word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY doc_path, word"

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_path) AS n_docs, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word
"""

TOKENIZE_SQL = """
SELECT doc_path, line_no, CAST(pos AS INTEGER) AS token_pos, word FROM (
  SELECT doc_path, line_no, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT doc_path, line_no, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM corpus_lines))
"""

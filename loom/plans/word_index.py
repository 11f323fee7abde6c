"""A search index over text files: which files and lines hold a word.

Rows are stored in folders by a hash of the word and sorted by word within each
file.  A search opens the one folder of its word and there skips every part
whose range of words does not include it.  A very frequent word spreads over
several files of its folder, which several tasks write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.plans.wordcount import tokens_frame
from loom.session import fresh_work_dir
from loom.sources import tables as T

BUCKETS = 64


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_lines(lines: DataFrame) -> DataFrame:
    """``(word, doc_path, n, line_nos)``: occurrences of each lower-cased word in
    each file and the lines that hold it, ascending."""
    tokens = tokens_frame(lines, case_sensitive=False, keep=("doc_path", "line_no"))
    return tokens.groupBy("word", "doc_path").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def write_word_index(lines: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the index of ``lines`` to the new folder ``path`` and return it."""
    indexed = word_lines(lines).withColumn("bucket", _bucket(F.col("word"), buckets))
    indexed.repartitionByRange("bucket", "word", "doc_path").sortWithinPartitions("bucket", "word", "doc_path") \
        .write.partitionBy("bucket").parquet(path)
    return lines.sparkSession.read.parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """The index rows of ``word``, given in lower case.  ``buckets`` is the number
    the index was written with."""
    own = spark.range(1).select(_bucket(F.lit(word), buckets)).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == own) & (F.col("word") == word)).drop("bucket")


def word_line_index(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """Write the search index over the text corpus and return its rows."""
    return write_word_index(T.corpus_lines(spark, base_dir), index_dir or fresh_work_dir(spark, "word-index"))

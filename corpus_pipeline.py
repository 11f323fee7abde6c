"""From raw documents to training samples: quality, repeated passages,
near duplicates, benchmark contamination, then sampled subword encoding.

Each stage takes the documents that the one before it kept and the folder of
the other tables.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import decontaminate, line_dedup, near_duplicates, quality_classifier, sampled_pieces
from loom.llm.queries import piece_model
from loom.llm.texts import read, staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.score(model) >= 0.5)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that occur in an earlier document; all documents stay."""
    short = line_dedup.delete_repeated_passages(docs, removed_col=None)
    return short.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else short


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, since ids may be null or repeat."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows, id_col="_row").select("_row", "component_id") \
        .join(rows.select("_row", "doc_id"), "_row")
    groups = staged(groups, "numbered-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("f"))
    copies = groups.join(first.select(F.col("f._row").alias("_row")), "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are contaminated with benchmark items."""
    found = decontaminate.find_contamination(docs, read(spark, sf_dir, "benchmark"), out="_contamination")
    return found.where(~F.col("_contamination.contaminated")).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each document into pieces."""
    return sampled_pieces.encode(docs.select("doc_id", "text", "lang", "source"), piece_model()).drop("text")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_texts),
    ("sampled encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

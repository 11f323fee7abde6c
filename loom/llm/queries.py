"""The corpus operators applied to the tables of one folder, with the settings
used in production.  Every query covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import (centroid_clusters, decontaminate, licenses, line_dedup, near_duplicates, packing,
                      quality_classifier, quality_rules, ranked_search, sampled_pieces, secrets, toxicity, url_filter)
from loom.llm.texts import held_out, read, staged

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontaminate.find_contamination(read(spark, base_dir, "documents").select("doc_id", "text"),
                                             read(spark, base_dir, "benchmark"))
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
                        F.size(c["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
                        c["contaminated"].alias("contaminated"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that occur earlier in the corpus."""
    return line_dedup.delete_repeated_passages(read(spark, base_dir, "documents"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in each document, to mask or drop before training."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    model = secrets.fit(secrets.labelled_samples(docs))
    found = docs.select("doc_id", secrets.scan(model).alias("s"))
    known = F.filter("s", lambda x: x["kind"] != "random")
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(text(known), 256).alias("base_sha256"),
                        text(F.col("s")).alias("spans"))


def sampled_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two sampled segmentations of each document, for subword regularisation,
    and whether decoding gives the text back."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return sampled_pieces.encode(docs, piece_model()).drop("text")


def licenses_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in each document."""
    docs = read(spark, base_dir, "documents").select("doc_id", licenses.spaced_words(F.col("text")).alias("words"))
    places = {label: licenses.phrase_places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    base = F.array_compact(F.array(*[F.when(n > 0, label) for label, (n, _, _) in places.items()]))
    found = docs.withColumns({
        "n_words": licenses.word_count(F.col("words")), "n_base": sum(n for n, _, _ in places.values()),
        "first_word": F.least(*[first for _, first, _ in places.values()]),
        "last_word": F.greatest(*[last for _, _, last in places.values()]),
        "base": F.array_sort(base), "own": licenses.detect(F.col("words"))})
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("base", "own.labels")), ",").alias("labels"),
                        F.greatest("own.score", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(read(spark, base_dir, "documents"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL alone."""
    return url_filter.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = quality_classifier.fit(docs, labels.where(~held_out("doc_id", 4, 2)))
    return docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), quality_classifier.score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents judged by their length, repetition and how they differ from their language."""
    measured = quality_rules.measure(read(spark, base_dir, "documents").select("doc_id", "text", "lang"))
    measured = staged(measured.drop("text"), "measured-documents")
    judged = quality_rules.apply_rules(measured, quality_rules.language_references(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of each document; a third of the labels is held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out("doc_id", 3, 1)))
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), toxicity.score(model, docs).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of each embedding, with the spread of its cluster and a
    checksum of its centroid."""
    found = centroid_clusters.cluster_vectors(read(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def documents_for_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read(spark, base_dir, "documents").select("doc_id", "text"),
                                read(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its token ids."""
    packed = packing.pack(read(spark, base_dir, "documents").select("doc_id", "text"), token_file())
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

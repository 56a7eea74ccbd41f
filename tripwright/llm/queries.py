"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import (centroids, decontaminate, fill_middle, language, lines, neighbours, packing, pages, passages, secrets, simhash,
                            toxicity, url_filter)
from tripwright.llm.frames import read

TOKENIZER = "byte_bpe_50k.json"

#: Which addresses to read, by host and beginning of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(parts: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents = read(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.fit(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_line_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier line repeats."""
    return lines.drop_repeated_lines(read(spark, base_dir, "documents").select("doc_id", "text"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id of its near copies."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold test items, with the place of each match."""
    return decontaminate.find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack(read(spark, base_dir, "documents"), tokenizer_file())


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    labels = read(spark, base_dir, "labels").where(_fold(5) != 0).where("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_DOCS_PER_CLASS)
              for label in (0, 1)]
    labelled = documents.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")  # bounded by the limit
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    return toxicity.score_toxicity(documents, toxicity.fit(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the plain ones and all spans."""
    found = secrets.find_secrets(read(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    plain = of_kinds(*secrets.BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the others."""
    found = passages.remove_repeated_passages(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The links and the class of near copies of every embedding."""
    return neighbours.near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = read(spark, base_dir, "pages")
    return pages.extract_main_text(found, pages.fit(found)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or by its words."""
    return url_filter.filter_urls(read(spark, base_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "words")


def documents_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the result and of the text restored from it."""
    found = fill_middle.fill_in_middle(read(spark, base_dir, "documents"))
    restored = fill_middle.restore(F.col("text"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance and a digest of the centroid."""
    found = centroids.cluster_vectors(read(spark, base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

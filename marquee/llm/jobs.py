"""Corpus operators applied to the tables of a source folder: each takes ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (byte_bpe, compression_classifier, decontamination, lexical_search, license_scan, mixing, quality_rules, simhash_dedup,
                         substring_dedup)
from marquee.sources.tables import read_source

KEEP_SCORE = 0.3


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document id of its near-duplicate group."""
    groups = simhash_dedup.near_duplicates(read_source(spark, source_dir, "documents"), shingle=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document go into the mix, with its source's size and target."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, weights=(1, 2, 3), most_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_model(spark: SparkSession, source_dir: str, most_per_class: int = 1000) -> compression_classifier.CompressionModel:
    """Trained on up to ``most_per_class`` labelled documents of either kind outside the held-out fifth.

    The few documents are picked from the narrow labels table, so no text is shuffled.
    """
    labels = read_source(spark, source_dir, "labels").where(~_held_out() & F.col("doc_id").isNotNull())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    picked = [labels.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for kind in (0, 1)]
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return compression_classifier.train(docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"), most_per_class=most_per_class)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good text, from a classifier that never saw the held-out fifth."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    scored = compression_classifier.score(docs, quality_model(spark, source_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words repeat a passage of an earlier document, and a digest of the rest."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(docs, window=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    return quality_rules.judge(read_source(spark, source_dir, "documents"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document, with where the telling phrases stand."""
    return license_scan.scan_licenses(read_source(spark, source_dir, "documents"))


def related_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return lexical_search.search(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"), k=10)


def document_tokens(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of the tokens and of the text read back from them.

    ``rank_file`` is by default the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = byte_bpe.Tokenizer.from_file(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    n_tokens = F.call_function("div", F.octet_length("tokens"), F.lit(4))
    return tokens.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

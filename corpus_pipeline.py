"""From raw documents to a training mix: good text only, no near copies, no repeated passages, no benchmark
questions, sources in proportion.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet in the shared
folder named by ``spark.checkpoint.dir`` and reads it again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import compression_classifier, decontamination, mixing, simhash_dedup, substring_dedup
from marquee.llm.jobs import KEEP_SCORE, quality_model
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import read_source


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad text."""
    scored = compression_classifier.score(docs, quality_model(spark, source_dir), name="quality_score")
    return scored.where(F.col("quality_score") >= KEEP_SCORE).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id stay. Rows that share an id stay or go together: they go only if all are copies of others.
    """
    groups = simhash_dedup.near_duplicates(docs, shingle=3, max_distance=2)
    copies = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copied")).where("copied")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds."""
    cut = substring_dedup.remove_repeated_passages(docs, window=13)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, read_source(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of the training mix with ``copies``, how often each is taken."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the training mix."""
    docs = read_source(spark, source_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Streaming landing of product-record lines into loaded records and rejects.

Each micro-batch writes its accepted lines, its rejects and a per-line status
into folders named after the batch; a replayed batch overwrites its own
folders, so the landing is exactly-once with the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.catalog import Warehouse
from marquee.sources.products import parse_product_lines
from marquee.streaming.feed_stream import file_stream, files_per_step

STATUS_SCHEMA = "line_id bigint, created_at date, accepted boolean"


def process_product_batch(root: str, lines: DataFrame, batch_id: int) -> None:
    """Land one micro-batch; its lines are parsed once for all three tables."""
    parsed = parse_product_lines(lines).where(~F.col("blank")).select("line_id", "json_text", "created_at", "accepted").persist()
    parsed.where("accepted").select("line_id", "json_text", "created_at").write.mode("overwrite").parquet(
        f"{root}/metadata/batch={batch_id}")
    parsed.where(~F.col("accepted")).select("line_id", F.col("json_text").alias("line"), "created_at").write.mode(
        "overwrite").parquet(f"{root}/metadata_rejects/batch={batch_id}")
    parsed.select("line_id", "created_at", "accepted").write.mode("overwrite").parquet(
        f"{root}/landing_status/batch={batch_id}")
    parsed.unpersist()


def run_product_stream(spark: SparkSession, source_dir: str, wh: Warehouse) -> str:
    """Land every product-record file available now; returns the landing folder."""
    root = f"{wh.root}/stream/raw_data"
    lines = file_stream(spark, source_dir, "product_records.parquet", files_per_step(spark, source_dir, "product_records"))
    query = (lines.writeStream
             .foreachBatch(lambda df, bid: process_product_batch(root, df, bid))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return root


def landing_status(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, created_at, accepted`` for every non-blank line landed so far."""
    return spark.read.schema(f"{STATUS_SCHEMA}, batch long").parquet(f"{root}/landing_status").drop("batch")

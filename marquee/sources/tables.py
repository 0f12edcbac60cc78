"""Reading the landed source tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("product_records", "product_ratings", "rating_feed_lines", "check_suites",
                 "profile_targets", "category_ids")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table of ``source_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")



def source_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """A short text that changes when files of the landed table are added or replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.getContentSummary(path)
    return f"{files.getLength()}-{files.getFileCount()}-{fs.getFileStatus(path).getModificationTime()}"

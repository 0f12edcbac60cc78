"""Jobs that run the streaming refreshes over the files of a source folder.

Each job keeps its state in the source folder's lasting warehouse, so a stopped
stream resumes where it left off, and files that arrive later are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalog import Warehouse
from marquee.sources.tables import source_version
from marquee.streaming import feed_stream, product_stream


def _home(spark: SparkSession, source_dir: str, job: str, table: str) -> Warehouse:
    """Where a job keeps its stream's state. A landed table that is one file is replaced as a whole, and then read from the start."""
    single = feed_stream.is_single_file(spark, source_dir, table)
    version = source_version(spark, source_dir, table) if single else "parts"
    return Warehouse(spark, f"{Warehouse.of_source(spark, source_dir).root}/streams/{job}/{version}")


def stream_rating_feed_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating fact kept by a stream of feed lines: per key, the latest file's ratings."""
    wh = _home(spark, source_dir, "fact", "rating_feed_lines")
    tables = feed_stream.run_feed_stream(spark, source_dir, wh, with_marts=False)
    return feed_stream.streamed_fact(spark, tables)


def stream_monthly_item_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly averages per product maintained by the feed stream."""
    wh = _home(spark, source_dir, "monthly", "rating_feed_lines")
    tables = feed_stream.run_feed_stream(spark, source_dir, wh, with_marts=False)
    return feed_stream.streamed_monthly(spark, tables)


def stream_top_bottom_five(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best and worst five per month maintained by the feed stream."""
    wh = _home(spark, source_dir, "marts", "rating_feed_lines")
    tables = feed_stream.run_feed_stream(spark, source_dir, wh, with_marts=True)
    return feed_stream.streamed_marts(spark, tables)


def stream_low_rating_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that collected three or more bad ratings in quick succession, reported while the feed streams in."""
    wh = _home(spark, source_dir, "bursts", "rating_feed_lines")
    return feed_stream.streamed_bursts(spark, feed_stream.run_burst_stream(spark, source_dir, wh))


def stream_product_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-blank product line, whether the stream landed it as a record or a reject."""
    wh = _home(spark, source_dir, "products", "product_records")
    root = product_stream.run_product_stream(spark, source_dir, wh)
    return product_stream.landing_status(spark, root)

"""Jobs that merge the monthly ratings feed into the stored rating fact, file by file.

The fact starts as the distinct bulk ratings; each feed file then refreshes
it by key (user, item, time). Once all new files are committed, the event months
that they touch are rewritten, and no others. A ledger records every committed file, so a run that stops (even in
the middle of a file) resumes at the first file not committed and ends in the
same state. A file that is delivered again replaces its own old lines, also if
the files before it have left the feed by then.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import build_marts
from marquee.plans import warehouse
from marquee.sources.catalog import Warehouse
from marquee.sources.fact_store import FACT_COLUMNS, MOST_FOLDERS, RatingFactStore
from marquee.sources.ratings import parse_feed_lines
from marquee.sources.tables import source_version

INITIAL_BATCH = "bulk ratings"


def stage_feed(wh: Warehouse, lines: DataFrame, rejects: str) -> DataFrame:
    """Parse feed lines once; quarantine the rejected ones in ``raw_data`` and return the others as typed rows."""
    parsed = wh.write(parse_feed_lines(lines), "staging", f"parsed_{rejects}")
    wh.write_view(f"SELECT {', '.join(lines.columns)} FROM {wh.files('staging', f'parsed_{rejects}')} WHERE NOT accepted AND NOT blank", "raw_data", rejects)
    return parsed.where("accepted").drop("accepted", "blank")


def _content(*columns: str) -> Column:
    """A line count and a hash that no order of lines changes, to tell one delivery of a file from another."""
    return F.concat_ws("/", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).alias("content")


def feed_files(feed: DataFrame) -> list:
    """``(file_name, version, content)`` of every feed file, in file-date order."""
    files = feed.groupBy("file_name").agg(F.max("partition_date").cast("string").alias("version"), _content("partition_date", "line"))
    return files.orderBy("version", "file_name").collect()


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per file: when it ``first`` arrived, and when the delivery that counts ``arrived_at``."""
    return deliveries.groupBy("file_name").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("arrived_at"))


def delivered_files(deliveries: DataFrame) -> list:
    """``(file_name, version, content)`` of every delivered file, in the order in which the files first arrived."""
    version = F.format_string("%020d %s", F.col("first"), F.col("file_name"))
    return latest_deliveries(deliveries).select("file_name", version.alias("version"), F.col("arrived_at").cast("string").alias("content")).orderBy("version").collect()


def apply_files(spark: SparkSession, source_dir: str, store: RatingFactStore, files: Iterable, lines: DataFrame, rejects: str) -> None:
    """Bring the store up to date with the bulk ratings and with every file that is new or differs from its last delivery.

    A file keeps the place of its first delivery among the others.
    """
    wh, bulk, known = Warehouse.of_source(spark, source_dir), source_version(spark, source_dir, "product_ratings"), store.batches()
    if INITIAL_BATCH not in known or known[INITIAL_BATCH]["content"] != bulk:
        store.apply(INITIAL_BATCH, warehouse.typed_ratings(Inputs(spark, source_dir).delivered_ratings), content=bulk)
    pending = [f for f in files if f["file_name"] not in known or known[f["file_name"]]["content"] != f["content"]]
    rows = stage_feed(wh, lines, rejects) if pending else None
    for f in pending:
        first = known.get(f["file_name"], {"version": f["version"]})
        store.apply(f["file_name"], rows.where(F.col("file_name") == f["file_name"]).select(*FACT_COLUMNS), min(first["version"], f["version"]), content=f["content"])
    store.compact(MOST_FOLDERS)


def apply_feed(spark: SparkSession, source_dir: str) -> RatingFactStore:
    """Apply every feed file that is new or changed, in file-date order; returns the store."""
    store, feed = RatingFactStore(spark, f"{Warehouse.of_source(spark, source_dir).root}/rating_months"), Inputs(spark, source_dir).feed
    apply_files(spark, source_dir, store, feed_files(feed), feed, "rating_feed_rejects")
    return store


def incremental_rating_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every feed file into the stored fact, rebuild both marts, return the fact."""
    wh = Warehouse.of_source(spark, source_dir)
    fact = wh.write_view(apply_feed(spark, source_dir).query(), "core_dwh", "fact_rating")
    wh.write(warehouse.dim_product(Inputs(spark, source_dir).records), "core_dwh", "dim_product")
    build_marts(wh)
    return fact


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the feed at the first file that no earlier run committed, and return the fact."""
    return apply_feed(spark, source_dir).current()


def repair_rating_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact with the latest delivery of every feed file, as if its earlier ones had never come."""
    wh, deliveries = Warehouse.of_source(spark, source_dir), Inputs(spark, source_dir).table("feed_deliveries")
    store = RatingFactStore(spark, f"{wh.root}/repaired_months")
    counting = F.broadcast(latest_deliveries(deliveries).drop("first"))  # one row per file
    lines = deliveries.join(counting, ["file_name", "arrived_at"], "left_semi").select(deliveries.columns)
    apply_files(spark, source_dir, store, delivered_files(deliveries), lines, "feed_delivery_rejects")
    return wh.write_view(store.query(), "core_dwh", "fact_rating")

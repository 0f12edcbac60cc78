"""Streaming refresh of the rating fact, monthly averages and best/worst five.

Feed lines are read as a file stream. Each micro-batch is parsed (rejects are
quarantined), merged into the month-partitioned fact store by key, and the
months it touched get their averages and rankings recomputed; those months'
partitions are overwritten, so a late event updates its own, older month.
Every write of a micro-batch is idempotent (keyed merge, per-batch folders,
per-month overwrites), so a batch replayed after a failure changes nothing,
and the stream checkpoint lets a stopped query resume where it left off.
The store keeps each batch as it came and rewrites its months only after several.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.pipeline import refresh_tables
from marquee.operators.refresh import latest_by_key
from marquee.plans import marts
from marquee.plans.bursts import low_rating_bursts
from marquee.sources.catalog import Warehouse
from marquee.sources.fact_store import MONTH, MOST_FOLDERS, RatingFactStore
from marquee.sources.ratings import parse_feed_lines
from marquee.sources.tables import read_source

# So many steps at most take in all files of a landed table, however many there are.
MOST_STEPS = 4

# So many micro-batches may wait in the store before their months are rewritten; until then, readers merge them.
MOST_WAITING = 2 * MOST_STEPS

MONTHLY_SCHEMA = ("year_month string, item string, rating_count bigint, rating_sum decimal(20,4), "
                  f"avg_rating double, {MONTH} string")
BURST_SCHEMA = "item string, first_event timestamp_ntz, last_event timestamp_ntz, low_ratings bigint, raters bigint"
MART_SCHEMA = f"label string, movie string, year_month string, {MONTH} string"


def is_single_file(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether a landed table is one file rather than a folder that new part files arrive in."""
    return any(path.endswith(f"/{table}.parquet") for path in read_source(spark, folder, table).inputFiles())


def file_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landed table ``name`` of ``folder`` as a stream: a single file, or a folder that new part files arrive in."""
    landed = read_source(spark, folder, name.removesuffix(".parquet"))
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, folder, name.removesuffix(".parquet")):
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(f"{folder.rstrip('/')}/{name}")


@dataclass
class FeedStreamTables:
    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_rating"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_item_rating"

    @property
    def marts(self) -> str:
        return f"{self.root}/top_bottom_five"

    @property
    def bursts(self) -> str:
        return f"{self.root}/low_rating_bursts"

    @property
    def rejects(self) -> str:
        return f"{self.root}/feed_rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _overwrite_months(df: DataFrame, path: str) -> None:
    """Replace the months that ``df`` has rows of.

    Months are dealt out by hash, so that the many small ones, a file each, don't
    all fall to one task; a month too large for a task is split.
    """
    (df.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


def _batch_name(batch_id: int) -> str:
    return f"micro-batch {batch_id}"


def merge_feed_batch(spark: SparkSession, tables: FeedStreamTables, lines: DataFrame, batch_id: int) -> tuple[RatingFactStore, list[str]]:
    """Quarantine a micro-batch's rejects and merge its ratings; returns the store and the months touched.

    Lines are parsed once for both. They are dealt out to all cores first, since a file may be read by a single task.
    """
    parsed = parse_feed_lines(lines.repartition(spark.sparkContext.defaultParallelism)).persist()
    parsed.where(~F.col("blank") & ~F.col("accepted")).select(
        "line_id", "file_name", "partition_date", "line").write.mode("overwrite").parquet(
        f"{tables.rejects}/batch={batch_id}")
    store = RatingFactStore(spark, tables.fact)
    months = store.apply(_batch_name(batch_id), parsed.where("accepted"), version_col="partition_date")
    parsed.unpersist()
    if store.waiting() >= MOST_WAITING:
        store.compact(MOST_FOLDERS)
    return store, months


def process_feed_batch(spark: SparkSession, tables: FeedStreamTables, lines: DataFrame, batch_id: int,
                       titles: DataFrame | None) -> None:
    """Handle one micro-batch of feed lines (idempotent)."""
    store, months = merge_feed_batch(spark, tables, lines, batch_id)
    if not months:
        return
    stats = marts.monthly_item_stats(store.rows(months))
    monthly_cols = [c.split()[0] for c in MONTHLY_SCHEMA.split(", ")]
    # One marker row per touched month, so that a month left without any rated
    # item is still overwritten (emptied) rather than keeping its old rows.
    markers = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
    monthly_markers = markers.select(*[F.col(MONTH) if c == MONTH else F.lit(None).alias(c) for c in monthly_cols])
    _overwrite_months(stats.withColumn(MONTH, F.col("year_month")).select(*monthly_cols)
                      .unionByName(monthly_markers, allowMissingColumns=True), tables.monthly)
    if titles is not None:
        stored = streamed_monthly(spark, tables).where(F.col("year_month").isin(months))
        ranked = marts.top_bottom_five(marts.with_exact_average(stored), titles).withColumn(MONTH, F.col("year_month"))
        mart_markers = markers.select(F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("movie"),
                                      F.lit(None).cast("string").alias("year_month"), MONTH)
        _overwrite_months(ranked.unionByName(mart_markers), tables.marts)


def report_bursts(spark: SparkSession, tables: FeedStreamTables, lines: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch and report the bursts of low ratings of every product in it (idempotent).

    A product left without bursts is listed too, with nothing but its id, so that its earlier ones no longer count.
    """
    store, _ = merge_feed_batch(spark, tables, lines, batch_id)
    items = store.batch(_batch_name(batch_id)).select("item").distinct()
    bursts = low_rating_bursts(store.current().join(items, "item", "left_semi"))
    items.join(bursts, "item", "left").write.mode("overwrite").parquet(f"{tables.bursts}/batch={batch_id}")


def files_per_step(spark: SparkSession, folder: str, table: str) -> int:
    """How many files of a landed table a stream takes at a time, so that it catches up with all of them in ``MOST_STEPS`` steps.

    A step works on the months or products that its lines touch, which may be all.
    With one file a step, a backlog would cost the square of its size.
    """
    return math.ceil(len(read_source(spark, folder, table).inputFiles()) / MOST_STEPS)


def _run(spark: SparkSession, source_dir: str, tables: FeedStreamTables, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand every feed file available now to ``handle``, from where the checkpoint left off."""
    lines = file_stream(spark, source_dir, "rating_feed_lines.parquet", files_per_step(spark, source_dir, "rating_feed_lines"))
    query = lines.writeStream.foreachBatch(handle).option("checkpointLocation", tables.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_burst_stream(spark: SparkSession, source_dir: str, wh: Warehouse) -> FeedStreamTables:
    """Watch the feed for bursts of low ratings, over every file available now; restarting resumes."""
    tables = FeedStreamTables(f"{wh.root}/stream")
    _run(spark, source_dir, tables, lambda lines, batch_id: report_bursts(spark, tables, lines, batch_id))
    return tables


def run_feed_stream(spark: SparkSession, source_dir: str, wh: Warehouse, with_marts: bool = True) -> FeedStreamTables:
    """Run the feed stream over every file available now, then stop.

    Restarting with the same warehouse resumes from the stream checkpoint.
    """
    tables = FeedStreamTables(f"{wh.root}/stream")
    titles = None
    if with_marts:
        titles = refresh_tables(spark, source_dir, {"dim_product"}).table("core_dwh", "dim_product")
    _run(spark, source_dir, tables, lambda lines, batch_id: process_feed_batch(spark, tables, lines, batch_id, titles))
    return tables


def streamed_fact(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    return RatingFactStore(spark, tables.fact).current()


def streamed_monthly(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    monthly = spark.read.schema(MONTHLY_SCHEMA).parquet(tables.monthly)
    return monthly.where(F.col("year_month").isNotNull()).drop(MONTH)


def streamed_marts(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(tables.marts).where(F.col("label").isNotNull()).drop(MONTH)


def streamed_bursts(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    """Every product's bursts as its latest micro-batch left them."""
    reports = spark.read.schema(f"{BURST_SCHEMA}, batch bigint").parquet(tables.bursts)
    return latest_by_key(reports, ["item"], "batch").where(F.col("first_event").isNotNull()).drop("batch")

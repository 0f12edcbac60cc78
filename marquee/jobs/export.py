"""Jobs that export the marts and guard the declared column lengths."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import MART_TABLES, refresh_warehouse
from marquee.jobs.quality import run_suites_and_log
from marquee.plans import marts
from marquee.quality import suites as S
from marquee.schemas import LAYERS, MART, MAX_LENGTHS
from marquee.sources import ratings
from marquee.sources.catalog import Warehouse, describe_table
from marquee.sources.sinks import export_csv, length_violations as count_length_violations, read_exported_csv


def export_marts(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Write each stored mart as a CSV folder under ``out_dir`` and read both back, tagged by mart."""
    parts = []
    for mart in MART_TABLES:
        path = f"{out_dir.rstrip('/')}/{mart}"
        export_csv(wh.table("dm_rating", mart).select("label", "movie", "year_month"), path)
        parts.append(read_exported_csv(spark, path, MART).select(F.lit(mart).alias("mart"), "label", "movie", "year_month"))
    return parts[0].unionByName(parts[1])


def export_marts_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both marts, export them as CSV folders and return the rows read back."""
    wh = Warehouse.of_source(spark, source_dir)
    inputs = Inputs(spark, source_dir)
    stats = inputs.monthly_stats
    products_dim = inputs.dim_product
    wh.write(marts.top_bottom_five(stats, products_dim), "dm_rating", "top_bottom_five")
    wh.write(marts.top_five_increased_rating(stats, products_dim), "dm_rating", "top_five_increased_rating")
    return export_marts(spark, wh, wh.new_folder("export"))


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than the declared lengths of the raw ratings and both marts."""
    inputs = Inputs(spark, source_dir)
    stats = inputs.monthly_stats
    products_dim = inputs.dim_product
    tables = {
        "ratings": ratings.load_ratings(inputs.delivered_ratings),
        "top_bottom_five": marts.top_bottom_five(stats, products_dim),
        "top_five_increased_rating": marts.top_five_increased_rating(stats, products_dim),
    }
    out = None
    for name, df in tables.items():
        part = count_length_violations(df, name, MAX_LENGTHS[name])
        out = part if out is None else out.unionByName(part)
    return out


def end_to_end_refresh(spark: SparkSession, source_dir: str, run_time: datetime.datetime | None = None) -> DataFrame:
    """Land, model, rank, check every suite, log the results and export the marts.

    Returns this run's quality-log rows, which carry ``run_time``; the exported
    CSV folders are in a new folder under the warehouse's ``export``.
    """
    wh = refresh_warehouse(spark, source_dir)
    suites = S.read_suites(Inputs(spark, source_dir).table("check_suites"))
    stamp = run_time or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    run_suites_and_log(spark, wh, suites, stamp)
    export_marts(spark, wh, wh.new_folder("export"))
    log = wh.table("data_quality", "quality_log")
    return log.where(F.col("datetime_value") == F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))


def warehouse_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every warehouse table and list what is stored, column by column."""
    wh = refresh_warehouse(spark, source_dir)
    # Users see raw metadata without the line numbers that the loaders work with.
    wh.write(wh.table("raw_data", "metadata").select("json_text", "created_at"), "raw_data", "metadata")
    return reduce(DataFrame.unionByName, [describe_table(wh.table(layer, table), layer, table) for layer, tables in LAYERS.items() for table in tables])

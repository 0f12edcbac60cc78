"""The warehouse refresh: land files, build the core tables, rebuild the marts.

Each step writes its tables and later steps read them back from storage, so
lineage stays short and a failed step can be rerun from the stored inputs.
Product records are parsed once into a typed staging table that all five
product models read.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.plans import marts, warehouse
from marquee.sources import products, ratings
from marquee.sources.catalog import Warehouse
from marquee.sources.sinks import check_max_lengths

CORE_TABLES = ("dim_product", "dim_category", "fact_product_category", "fact_sales_rank",
               "fact_product_related_product", "fact_rating")
MART_TABLES = ("top_bottom_five", "top_five_increased_rating")

# Core tables built from the staged product records; the category tables are built together.
_CATEGORY_TABLES = {"dim_category", "fact_product_category", "fact_sales_rank"}


def run_together(*steps: Callable[[], object]) -> list[object]:
    """Run independent write steps as concurrent Spark jobs and wait for all of them.

    Each step submits its own job; the scheduler interleaves their tasks, so
    small steps no longer leave cores idle while they wait for each other.
    The first failure is raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _guard(df: DataFrame, table: str, enforce_lengths: bool) -> DataFrame:
    return check_max_lengths(df, table) if enforce_lengths else df


def land_product_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Parse product lines once and store the parse; the raw and staging tables are views of it."""
    wh.write(products.parse_product_lines(lines), "staging", "parsed_product_lines")
    parsed = wh.files("staging", "parsed_product_lines")
    wh.write_view(f"SELECT line_id, json_text, created_at FROM {parsed} WHERE accepted", "raw_data", "metadata")
    wh.write_view(f"SELECT line_id, json_text AS line, created_at FROM {parsed} WHERE NOT accepted AND NOT blank", "raw_data", "metadata_rejects")
    wh.write_view(f"SELECT line_id, created_at, record FROM {parsed} WHERE accepted", "staging", "product_records")


def land(wh: Warehouse, inputs: Inputs) -> None:
    """Raw layer: loaded product lines, their rejects, and the typed bulk ratings.

    The typed records of the loaded lines are staged from the same single
    parse.
    """
    run_together(lambda: land_product_lines(wh, inputs.landed_products), lambda: wh.write(raw_ratings(inputs), "raw_data", "ratings"))


def raw_ratings(inputs: Inputs) -> DataFrame:
    """Rows of the raw ratings table; an id longer than its declared length fails their write."""
    return check_max_lengths(ratings.load_ratings(inputs.delivered_ratings), "ratings")


def build_core(wh: Warehouse, inputs: Inputs, tables: Collection[str] = CORE_TABLES) -> None:
    """The core ``tables`` from the raw layer and the staged product records.

    Tables that do not depend on each other are written by concurrent jobs.
    The three category tables are built together.
    """
    def categories_and_bridges() -> None:
        staged = wh.table("staging", "product_records")
        names = wh.write(warehouse.product_category_names(staged), "staging", "product_category_names")
        categories = wh.write(warehouse.dim_category(inputs.category_ids, names), "core_dwh", "dim_category")
        run_together(
            lambda: wh.write(warehouse.fact_product_category(names, categories), "core_dwh", "fact_product_category"),
            lambda: wh.write(warehouse.fact_sales_rank(warehouse.sales_rank_entries(staged), categories),
                             "core_dwh", "fact_sales_rank"))

    def build(table: str, model: Callable[[DataFrame], DataFrame], layer: str, source: str) -> Callable[[], object]:
        return lambda: wh.write(model(wh.table(layer, source)), "core_dwh", table)

    steps = {
        "dim_product": build("dim_product", warehouse.dim_product, "staging", "product_records"),
        "fact_product_related_product": build("fact_product_related_product", warehouse.fact_product_related_product, "staging", "product_records"),
        "fact_rating": build("fact_rating", warehouse.fact_rating, "raw_data", "ratings"),
    }
    chosen = [step for table, step in steps.items() if table in tables]
    if _CATEGORY_TABLES & set(tables):
        chosen.insert(0, categories_and_bridges)
    if chosen:
        run_together(*chosen)


def build_marts(wh: Warehouse, month_order: str = "calendar", enforce_lengths: bool = False) -> None:
    """Both marts, rebuilt in full from one stored monthly aggregate."""
    stats = wh.write(marts.monthly_item_stats(wh.table("core_dwh", "fact_rating")), "staging", "monthly_item_stats")
    products_dim = wh.table("core_dwh", "dim_product")
    tbf = _guard(marts.top_bottom_five(stats, products_dim), "top_bottom_five", enforce_lengths)
    inc = _guard(marts.top_five_increased_rating(stats, products_dim, month_order=month_order),
                 "top_five_increased_rating", enforce_lengths)
    run_together(lambda: wh.write(tbf, "dm_rating", "top_bottom_five"),
                 lambda: wh.write(inc, "dm_rating", "top_five_increased_rating"))


def refresh_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                      enforce_lengths: bool = False) -> Warehouse:
    """Land, model and rank: every table of the raw, core and mart layers."""
    wh = wh or Warehouse.of_source(spark, source_dir)
    inputs = Inputs(spark, source_dir)
    land(wh, inputs)
    staging_views(wh)
    build_core(wh, inputs)
    build_marts(wh, enforce_lengths=enforce_lengths)
    return wh


def land_files(spark: SparkSession, wh: Warehouse, product_path: str, ratings_path: str, load_date: datetime.date | None = None) -> None:
    """Land delivered files instead of landed tables: a product file and a ratings CSV (plain or gzip, whole or in parts).

    Product lines are numbered in file order and split into loaded lines and
    rejects. Each raw table is replaced and stamped with ``load_date``; without
    one, both paths hold a folder ``load_date=YYYY-MM-DD`` for each load. All
    files are read before the first write, so an unreadable one changes nothing.
    """
    lines = products.read_landed_lines(spark, product_path, load_date)
    wh.write(check_max_lengths(ratings.land_ratings_csv(spark, ratings_path, load_date), "ratings"), "raw_data", "ratings")
    land_product_lines(wh, lines)


def landing_report(wh: Warehouse) -> DataFrame:
    """Per load and raw table, what the last landing read and what became of it: ``load_date, table_name`` and counts."""
    outcome = {"blank_rows": F.col("blank"), "loaded_rows": F.col("accepted"), "rejected_rows": ~F.col("blank") & ~F.col("accepted")}
    lines = wh.table("staging", "parsed_product_lines").select("created_at", F.lit("metadata").alias("table_name"), "blank", "accepted")
    rated = wh.table("raw_data", "ratings").select("created_at", F.lit("ratings").alias("table_name"), F.lit(False).alias("blank"), F.lit(True).alias("accepted"))
    return lines.unionByName(rated).groupBy(F.col("created_at").alias("load_date"), "table_name").agg(
        F.count("*").alias("read_rows"), *(F.count_if(what).alias(name) for name, what in outcome.items()))


def refresh_tables(spark: SparkSession, source_dir: str, names: set[str], until: datetime.date | None = None,
                   wh: Warehouse | None = None) -> Warehouse:
    """Build only the named tables and staging views, and what they are made from; other names are left out.

    With ``until``, they hold only what was loaded up to that day. Without
    ``wh``, they go to the source folder's own warehouse.
    """
    wh, inputs = wh or Warehouse.of_source(spark, source_dir), Inputs(spark, source_dir, until)
    views = names & {"staging_metadata", "staging_ratings"}
    marts_wanted = names & set(MART_TABLES)
    names = names | ({"metadata", "ratings"} if views else set()) | ({"fact_rating", "dim_product"} if marts_wanted else set())
    lands: list[Callable[[], object]] = []
    if names & {"metadata", "metadata_rejects", "dim_product", "fact_product_related_product", *_CATEGORY_TABLES}:
        lands.append(lambda: land_product_lines(wh, inputs.landed_products))
    if names & {"ratings", "fact_rating"}:
        lands.append(lambda: wh.write(raw_ratings(inputs), "raw_data", "ratings"))
    if lands:
        run_together(*lands)
    if views:
        staging_views(wh)
    build_core(wh, inputs, names)
    if marts_wanted:
        build_marts(wh)
    return wh


def staging_views(wh: Warehouse) -> None:
    """Expose the raw tables as the staging views the models read: ``staging_metadata``, ``staging_ratings``."""
    wh.table("raw_data", "metadata").select("line_id", "json_text", "created_at").createOrReplaceTempView("staging_metadata")
    wh.table("raw_data", "ratings").select(
        "user_id", "item", "rating", "event_timestamp", "created_at").createOrReplaceTempView("staging_ratings")


def table_sizes(wh: Warehouse, layer: str, tables: tuple[str, ...]) -> DataFrame:
    """Row count of each stored table: ``layer, table_name, rows``."""
    parts = [wh.table(layer, t).groupBy().count().select(
        F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.col("count").alias("rows")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_core_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the raw and core layers in one run; returns the row count of each core table."""
    wh = Warehouse.of_source(spark, source_dir)
    inputs = Inputs(spark, source_dir)
    land(wh, inputs)
    build_core(wh, inputs)
    return table_sizes(wh, "core_dwh", CORE_TABLES)

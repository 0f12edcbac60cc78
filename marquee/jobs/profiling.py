"""Jobs that profile tables and propose check suites from the profiles."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import refresh_warehouse
from marquee.quality import profiling as P
from marquee.sources.catalog import Warehouse

# The date whose month selects the latest partition when profiling the feed.
FEED_PROFILE_AS_OF = datetime.date(2014, 11, 15)


def profile_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the feed's latest monthly partition, as profiling would pick them."""
    return P.profile_batch(Inputs(spark, source_dir).feed, FEED_PROFILE_AS_OF)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the bulk ratings."""
    return P.profile_columns(Inputs(spark, source_dir).delivered_ratings).drop("patterns")


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fast column profile of the bulk ratings with approximate distinct counts and medians."""
    return P.approx_profile_columns(Inputs(spark, source_dir).delivered_ratings)


def _suggest(spark: SparkSession, source_dir: str, basic_only: bool) -> DataFrame:
    ratings = Inputs(spark, source_dir).delivered_ratings
    suggestions = P.suggest_checks(P.profile_columns(ratings), ratings.columns, basic_only=basic_only)
    wh = Warehouse.of_source(spark, source_dir)
    suggestions = wh.write(suggestions, "staging", "suggested_checks")
    folder = "basic_profiles" if basic_only else "profiles"
    P.suite_document(suggestions).coalesce(1).write.text(wh.new_folder(f"{folder}/product_ratings"))
    return suggestions


def suggest_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """A check suite the bulk ratings pass, saved as a JSON suite."""
    return _suggest(spark, source_dir, basic_only=False)


def suggest_basic_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the basic checks (columns, row count, not NULL, unique) for the bulk ratings."""
    return _suggest(spark, source_dir, basic_only=True)


def _has_profile(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def profile_warehouse_tables(spark: SparkSession, wh: Warehouse, targets: DataFrame, out_dir: str,
                             as_of: datetime.date) -> DataFrame:
    """Profile every registered table matching a target mask and save a proposed suite per table.

    Tables that already have a saved suite under ``out_dir`` are skipped.
    Returns the proposed checks with ``database_name, schema_name, table_name``.
    """
    parts = []
    for t in targets.orderBy("target_id").collect():
        layer, mask = t["schema_name"], t["table_name_mask"]
        if not spark.catalog.databaseExists(layer):
            continue
        for table in sorted(x.name for x in spark.catalog.listTables(layer)):
            if not P.mask_matches(mask, table) or not wh.has(layer, table):
                continue
            target = f"{out_dir.rstrip('/')}/{layer}/{table}"
            if _has_profile(spark, target):
                continue
            df = P.profile_batch(wh.table(layer, table), as_of)
            profiled = [c for c in df.columns if c not in set(t["exclude_columns"] or [])]
            if not profiled:
                continue
            suggestions = P.suggest_checks(P.profile_columns(df, t["exclude_columns"]), df.columns,
                                           first_profiled=profiled[0])
            stored = wh.write(suggestions, "staging", f"suggested_{layer}_{table}")
            P.suite_document(stored).coalesce(1).write.mode("append").text(target)
            parts.append(stored.select(F.lit(t["database_name"]).alias("database_name"),
                                       F.lit(layer).alias("schema_name"), F.lit(table).alias("table_name"),
                                       "expectation_type", "column_name", "kwargs"))
    if not parts:
        return spark.createDataFrame([], "database_name string, schema_name string, table_name string, "
                                         "expectation_type string, column_name string, kwargs string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then profile every table matching the configured masks."""
    wh = refresh_warehouse(spark, source_dir)
    targets = Inputs(spark, source_dir).table("profile_targets")
    return profile_warehouse_tables(spark, wh, targets, f"{wh.root}/table_profiles",
                                    datetime.datetime.now(datetime.timezone.utc).date())

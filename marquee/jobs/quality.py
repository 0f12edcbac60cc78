"""Jobs that check the warehouse against the declared suites and log the results.

Each job reads the suites, refreshes the tables that they check (and no others)
from the source folder, and evaluates them; the per-type jobs select one check
type's rows.
"""

from __future__ import annotations

import datetime
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import refresh_tables, run_together
from marquee.quality import checks as C
from marquee.quality import references as R
from marquee.quality import suites as S
from marquee.sources.catalog import Warehouse

COUNT_COLUMNS = ["suite_name", "check_index", "check_column", "status", "element_count", "missing_count",
                 "unexpected_count", "unexpected_percent", "raised_exception"]


def _prepare(spark: SparkSession, source_dir: str, check_type: str | None = None) -> tuple[Warehouse, list[S.Suite]]:
    """The suites that hold a check of ``check_type`` (all without one), and a warehouse with fresh tables for them."""
    suites = [s for s in S.read_suites(Inputs(spark, source_dir).table("check_suites"))
              if check_type is None or any(t == check_type for t, _ in s.expectations)]
    return refresh_tables(spark, source_dir, {name for s in suites for name in S.names_read(s)}), suites


def _lookup(wh: Warehouse) -> S.TableLookup:
    return lambda layer, table: wh.table(layer, table)


def check_results(spark: SparkSession, source_dir: str, approx: bool = False) -> DataFrame:
    """Results of every check of every suite (``marquee.quality.suites.RESULT_SCHEMA``)."""
    wh, suites = _prepare(spark, source_dir)
    return S.evaluate_suites(spark, suites, _lookup(wh), approx)


def _of_type(spark: SparkSession, source_dir: str, check_type: str, columns: list[str], approx: bool = False) -> DataFrame:
    wh, suites = _prepare(spark, source_dir, check_type)
    chosen = [S.Suite(s.suite_name, s.schema_name, s.table_name,
                      [(t, kw) if t == check_type else ("", None) for t, kw in s.expectations],
                      s.custom_filter, s.custom_query, s.row_limit)
              for s in suites]
    res = S.evaluate_suites(spark, chosen, _lookup(wh), approx)
    return res.where(F.col("check_type") == check_type).select(*columns)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every not-NULL check."""
    return _of_type(spark, source_dir, C.NOT_NULL, COUNT_COLUMNS)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every uniqueness check."""
    return _of_type(spark, source_dir, C.UNIQUE, COUNT_COLUMNS)


def check_regex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every regular-expression check."""
    return _of_type(spark, source_dir, C.REGEX, COUNT_COLUMNS)


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every text-length check."""
    return _of_type(spark, source_dir, C.LENGTH, COUNT_COLUMNS)


def check_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every value-set check."""
    return _of_type(spark, source_dir, C.IN_SET, COUNT_COLUMNS)


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every numeric-range check."""
    return _of_type(spark, source_dir, C.BETWEEN, COUNT_COLUMNS)


_OBSERVED_VALUE = ["suite_name", "check_index", "check_column", "status", "observed_value", "raised_exception"]
_OBSERVED = ["suite_name", "check_index", "check_column", "status", "observed", "raised_exception"]
_OBSERVED_VALUES = ["suite_name", "check_index", "check_column", "status", "observed_values", "raised_exception"]


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every column-set check."""
    return _of_type(spark, source_dir, C.COLUMNS, _OBSERVED_VALUE)


def check_distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every distinct-count check."""
    return _of_type(spark, source_dir, C.DISTINCT_COUNT, _OBSERVED_VALUE)


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every row-count check."""
    return _of_type(spark, source_dir, C.ROW_COUNT, _OBSERVED_VALUE)


def check_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every quantile check, with exact quantiles."""
    return _of_type(spark, source_dir, C.QUANTILES, _OBSERVED_VALUES)


def approx_check_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every quantile check, with approximate quantiles of bounded rank error."""
    return _of_type(spark, source_dir, C.QUANTILES, _OBSERVED_VALUES, approx=True)


def check_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every median check."""
    return _of_type(spark, source_dir, C.MEDIAN, _OBSERVED)


def check_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every mean check."""
    return _of_type(spark, source_dir, C.MEAN, _OBSERVED)


def check_stdev(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every standard-deviation check."""
    return _of_type(spark, source_dir, C.STDEV, _OBSERVED)


def check_unique_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of every distinct-share check."""
    return _of_type(spark, source_dir, C.UNIQUE_PROPORTION, _OBSERVED)


def suite_batch_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each suite checks after its custom query, filter or row limit."""
    wh, suites = _prepare(spark, source_dir)
    return S.suite_batch_sizes(spark, suites, _lookup(wh))


def unexpected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent offending values of every failing-value check."""
    wh, suites = _prepare(spark, source_dir)
    return S.unexpected_values(spark, suites, _lookup(wh))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every reference from a fact to a dimension, how many rows and keys have no partner on the other side."""
    wh = refresh_tables(spark, source_dir, {name for r in R.REFERENCES for name in (r.fact_table, r.dimension)})
    return reduce(DataFrame.unionByName, [R.check_reference(wh.table("core_dwh", r.fact_table), wh.table("core_dwh", r.dimension), r) for r in R.REFERENCES])


RUN_COLUMNS = ["suite_name", "check_index", "check_type", "check_column", "status", "element_count",
               "missing_count", "unexpected_count", "unexpected_percent", "unexpected_percent_total",
               "raised_exception"]


def run_suites_and_log(spark: SparkSession, wh: Warehouse, suites: list[S.Suite],
                       run_time: datetime.datetime, only_failed: bool = False) -> DataFrame:
    """Evaluate every suite, append the results to ``data_quality.quality_log`` and return them.

    The log is created on first use; a write error raises. Check failures are
    rows, never errors: the caller decides what a failure means. With
    ``only_failed``, successful checks are neither logged nor returned.
    """
    lookup = _lookup(wh)
    results, unexpected = run_together(
        lambda: wh.write(S.evaluate_suites(spark, suites, lookup), "staging", "check_results"),
        lambda: wh.write(S.unexpected_values(spark, suites, lookup), "staging", "unexpected_values"))
    results = results.where("status = 'Failed'") if only_failed else results
    wh.write(S.log_rows(results, unexpected, run_time), "data_quality", "quality_log", mode="append")
    return results


def run_quality_suites(spark: SparkSession, source_dir: str, run_time: datetime.datetime | None = None) -> DataFrame:
    """Run every suite on its table and log one row per check."""
    wh, suites = _prepare(spark, source_dir)
    stamp = run_time or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return run_suites_and_log(spark, wh, suites, stamp).select(*RUN_COLUMNS)


def run_suite_files(spark: SparkSession, source_dir: str, suites_root: str, run_time: datetime.datetime | None = None) -> DataFrame:
    """Run the suites stored as JSON files below ``suites_root``; log and return the checks that fail."""
    # Tables may have suites of one name, so each is known by its path.
    suites = [replace(s, suite_name=f"{s.schema_name}/{s.table_name}/{s.suite_name}.json") for s in S.suites_from_json_files(spark, suites_root)]
    wh = refresh_tables(spark, source_dir, {name for s in suites for name in S.names_read(s)})
    stamp = run_time or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    failed = run_suites_and_log(spark, wh, suites, stamp, only_failed=True)
    return failed.select(F.col("suite_name").alias("suite_file"), "check_index", "check_type", "check_column",
                         "element_count", "missing_count", "unexpected_count", "raised_exception")


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every check would have said after each month's loads, beside what it said the month before.

    Every month in which product records were loaded is one run: its tables
    hold only what had been loaded by its end, so later rows never change it.
    """
    suites = [replace(s, row_limit=None) for s in S.read_suites(Inputs(spark, source_dir).table("check_suites"))]
    names = {name for s in suites for name in S.names_read(s)}
    loads = Inputs(spark, source_dir).landed_products.select(F.last_day("created_at").alias("until")).distinct()
    runs = []
    months = sorted(r["until"] for r in loads.collect())
    for until in months:
        month = until.replace(day=1)
        wh = refresh_tables(spark, source_dir, names, None if until == months[-1] else until)
        results = run_suites_and_log(spark, wh, suites, datetime.datetime.combine(month, datetime.time()))
        runs.append(results.withColumn("run_month", F.lit(month)))
    before = Window.partitionBy("suite_name", "check_index").orderBy("run_month")
    return reduce(DataFrame.unionByName, runs).withColumn("previous_status", F.lag("status").over(before)).select(
        "run_month", "suite_name", "check_index", "check_type", "status", "previous_status", "element_count", "unexpected_count")

"""Running suites: pick each suite's batch, evaluate its checks, log the results.

Suite definitions are small configuration rows and are read on the driver;
all evaluation runs as Spark aggregates over the batches.
"""

from __future__ import annotations

import datetime
import json
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ranking import top_k
from marquee.quality import checks as C
from marquee.schemas import QUALITY_LOG

# Number of most frequent offending values kept per check.
UNEXPECTED_LIMIT = 20

RESULT_SCHEMA = T.StructType([
    T.StructField("suite_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_index", T.IntegerType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("check_column", T.StringType()),
    T.StructField("check_condition", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("missing_percent", T.DoubleType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("unexpected_percent_total", T.DoubleType()),
    T.StructField("unexpected_percent_nonmissing", T.DoubleType()),
    T.StructField("observed_value", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("observed_values", T.ArrayType(T.DoubleType())),
    T.StructField("raised_exception", T.BooleanType()),
    T.StructField("exception_message", T.StringType()),
])

TableLookup = Callable[[str, str], DataFrame]


@dataclass
class Suite:
    suite_name: str
    schema_name: str
    table_name: str
    expectations: list[tuple[str, str | None]]
    custom_filter: str | None = None
    custom_query: str | None = None
    row_limit: int | None = None


def read_suites(suites: DataFrame) -> list[Suite]:
    """Suite definitions from a suites table (configuration: a handful of rows)."""
    out = []
    for r in suites.orderBy("suite_name").collect():
        exps = [(e["expectation_type"], e["kwargs"]) for e in (r["expectations"] or [])]
        out.append(Suite(r["suite_name"], r["schema_name"], r["table_name"], exps,
                         r["custom_filter"], r["custom_query"], r["row_limit"]))
    return out


def suites_from_json_files(spark: SparkSession, root: str) -> list[Suite]:
    """Suites stored as ``<root>/<schema>/<table>/<suite>.json``.

    A file holds ``expectations`` (a list of ``{expectation_type, kwargs}``) and
    optionally ``custom_query`` and ``custom_filter``. It is read on its own,
    with its arguments as they stand, so no file changes what another means. One
    that can't be read becomes a suite with a single check that can't run.
    """
    files = spark.read.text(f"{root.rstrip('/')}/*/*/*.json", wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    found = []
    for path, text in files.orderBy("path").collect():  # configuration: a handful of small files
        schema, table, name = unquote(path).removesuffix(".json").split("/")[-3:]
        try:
            suite = json.loads(text)
            checks = [(check["expectation_type"], json.dumps(check.get("kwargs") or {}, ensure_ascii=False)) for check in suite["expectations"]]
            found.append(Suite(name, schema, table, checks, suite.get("custom_filter"), suite.get("custom_query")))
        except (ValueError, TypeError, LookupError, AttributeError) as error:
            found.append(Suite(name, schema, table, [("unreadable suite file", str(error))]))
    return found


def names_read(suite: Suite) -> set[str]:
    """The suite's table and every name in its custom query, tables among them."""
    return {suite.table_name, *re.findall(r"\w+", (suite.custom_query or "").lower())}


def batch_for(spark: SparkSession, suite: Suite, lookup: TableLookup) -> DataFrame:
    """The rows a suite checks.

    A custom query overrides filter and limit. A limit takes a fixed ordering
    over all columns, so every pass over the batch sees the same rows.
    """
    if suite.custom_query:
        return spark.sql(suite.custom_query)
    df = lookup(suite.schema_name, suite.table_name)
    if suite.custom_filter:
        df = df.where(F.expr(suite.custom_filter))
    if suite.row_limit is not None:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(int(suite.row_limit))
    return df


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def _within(value: Column, lo, hi) -> Column:
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (value <= F.lit(float(hi)))
    return cond


def _status(ok: Column) -> Column:
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("Success")).otherwise(F.lit("Failed"))


def _result(suite: Suite, check: C.Check, **values: Column) -> Column:
    fields = []
    for f in RESULT_SCHEMA.fields:
        if f.name in values:
            v = values[f.name]
        elif f.name == "suite_name":
            v = F.lit(suite.suite_name)
        elif f.name == "schema_name":
            v = F.lit(suite.schema_name)
        elif f.name == "table_name":
            v = F.lit(suite.table_name)
        elif f.name == "check_index":
            v = F.lit(check.index)
        elif f.name == "check_type":
            v = F.lit(check.expectation_type)
        elif f.name == "check_column":
            v = F.lit(check.column if check.expectation_type not in C.TABLE_CHECKS else None)
        elif f.name == "check_condition":
            v = F.lit(check.kwargs_text)
        elif f.name == "raised_exception":
            v = F.lit(False)
        else:
            v = F.lit(None)
        fields.append(v.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def _error_result(suite: Suite, check: C.Check) -> Column:
    return _result(suite, check, status=F.lit("Failed"), raised_exception=F.lit(True),
                   exception_message=F.lit(check.error))


def _count_result(suite: Suite, check: C.Check, n: Column, m: Column, u: Column) -> Column:
    mostly = float(check.kwargs.get("mostly") if check.kwargs.get("mostly") is not None else 1.0)
    if check.expectation_type == C.NOT_NULL:
        ok = (n == 0) | (F.try_divide((n - m).cast("double"), n.cast("double")) >= F.lit(mostly))
        return _result(suite, check, status=_status(ok), element_count=n, unexpected_count=m,
                       unexpected_percent=_pct(m, n), unexpected_percent_total=_pct(m, n))
    present = n - m
    ok = (present == 0) | (F.try_divide((present - u).cast("double"), present.cast("double")) >= F.lit(mostly))
    return _result(suite, check, status=_status(ok), element_count=n, missing_count=m,
                   missing_percent=_pct(m, n), unexpected_count=u, unexpected_percent=_pct(u, present),
                   unexpected_percent_total=_pct(u, n), unexpected_percent_nonmissing=_pct(u, present))


def _observed_result(suite: Suite, check: C.Check, batch_columns: list[str]) -> Column:
    t, kw, k = check.expectation_type, check.kwargs, check.key
    lo, hi = kw.get("min_value"), kw.get("max_value")
    if t == C.COLUMNS:
        declared = kw["column_set"]
        if "exact_match" in kw and kw["exact_match"] is not True:
            ok = set(declared) <= set(batch_columns)
        else:
            ok = set(declared) == set(batch_columns)
        return _result(suite, check, status=F.lit("Success" if ok else "Failed"),
                       observed_value=F.lit(json.dumps(batch_columns, ensure_ascii=False)))
    if t == C.ROW_COUNT:
        n = F.col("_n")
        return _result(suite, check, status=_status(_within(n.cast("double"), lo, hi)),
                       observed_value=n.cast("string"))
    if t == C.DISTINCT_COUNT:
        d = F.col(k("distinct"))
        return _result(suite, check, status=_status(_within(d.cast("double"), lo, hi)),
                       observed_value=d.cast("string"))
    if t == C.UNIQUE_PROPORTION:
        present = F.col("_n") - F.col(k("missing"))
        obs = F.when(present > 0, F.col(k("distinct")).cast("double") / present.cast("double"))
        return _result(suite, check, status=_status(_within(obs, lo, hi)), observed=obs)
    if t in (C.MEAN, C.STDEV, C.MEDIAN):
        obs = F.col(k("observed")).cast("double")
        return _result(suite, check, status=_status(_within(obs, lo, hi)), observed=obs)
    if t == C.QUANTILES:
        present = F.col("_n") - F.col(k("missing"))
        obs = F.when(present > 0, F.col(k("observed_values")).cast("array<double>"))
        ranges = kw["quantile_ranges"]["value_ranges"]
        ok = obs.isNotNull()
        for i, (a, b) in enumerate(ranges):
            ok = ok & _within(F.element_at(obs, i + 1), a, b)
        return _result(suite, check, status=_status(ok), observed_values=obs)
    raise AssertionError(t)


def _unique_counts(batch: DataFrame, column: str) -> DataFrame:
    """Rows, NULL rows and rows of repeated values of one column, from a grouped pass.

    Grouping is partially aggregated, so a value held by a third of all rows
    is counted map-side before the shuffle.
    """
    groups = batch.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("_m"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0)).cast("long").alias("_u"),
    )


def resolve_suite(spark: SparkSession, suite: Suite, batch: DataFrame) -> list[C.Check]:
    return [C.resolve(spark, i + 1, t, kw, batch.schema) for i, (t, kw) in enumerate(suite.expectations)]


def evaluate_suite(spark: SparkSession, suite: Suite, batch: DataFrame, approx: bool = False) -> DataFrame:
    """One result row per check of the suite (schema ``RESULT_SCHEMA``)."""
    checks = resolve_suite(spark, suite, batch)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in checks:
        if c.expectation_type != C.UNIQUE:
            aggs.extend(C.aggregate_columns(c, approx))
    ranked = {name: value for c in checks for name, value in C.ranked_columns(batch, c, approx).items()}
    shared = batch.agg(*aggs).withColumns(ranked)
    rows = []
    parts = []
    for c in checks:
        if c.error:
            rows.append(_error_result(suite, c))
        elif c.expectation_type == C.UNIQUE:
            counts = _unique_counts(batch, c.column)
            parts.append(counts.select(F.inline(F.array(_count_result(
                suite, c, F.col("_n"), F.col("_m"), F.col("_u"))))))
        elif c.is_count_check:
            rows.append(_count_result(suite, c, F.col("_n"), F.col(c.key("missing")), F.col(c.key("unexpected"))))
        else:
            rows.append(_observed_result(suite, c, batch.columns))
    out = shared.select(F.inline(F.array(*rows))) if rows else None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    if out is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return out


def _per_suite(suites: list[Suite], build: Callable[[Suite], Any]) -> list:
    """What ``build`` returns for each suite, without None; suites are independent, so several run at once."""
    if not suites:
        return []
    with ThreadPoolExecutor(max_workers=min(8, len(suites))) as pool:
        return [df for df in pool.map(build, suites) if df is not None]


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _failed_suite(suite: Suite, error: Exception) -> list[tuple]:
    """One failed result per check of a suite that could not run."""
    known = {"suite_name": suite.suite_name, "schema_name": suite.schema_name, "table_name": suite.table_name,
             "status": "Failed", "raised_exception": True, "exception_message": str(error)}
    return [tuple((known | {"check_index": i, "check_type": kind, "check_condition": kwargs}).get(name) for name in RESULT_SCHEMA.names)
            for i, (kind, kwargs) in enumerate(suite.expectations, 1)]


def evaluate_suites(spark: SparkSession, suites: list[Suite], lookup: TableLookup, approx: bool = False) -> DataFrame:
    """Results of every check of every suite.

    Each suite runs as a job of its own and yields one row per check. A missing
    table, a bad filter or query, or an error in the data fails the checks of
    that suite only.
    """
    def rows(suite: Suite) -> list[tuple]:
        try:
            return [tuple(r) for r in evaluate_suite(spark, suite, batch_for(spark, suite, lookup), approx).collect()]
        except (PySparkException, Py4JError, LookupError) as error:
            return _failed_suite(suite, error)

    return spark.createDataFrame([row for found in _per_suite(suites, rows) for row in found], RESULT_SCHEMA)


def suite_batch_sizes(spark: SparkSession, suites: list[Suite], lookup: TableLookup) -> DataFrame:
    """Rows each suite will check: ``suite_name, schema_name, table_name, batch_rows``."""
    out = None
    for s in suites:
        b = batch_for(spark, s, lookup).groupBy().count().select(
            F.lit(s.suite_name).alias("suite_name"), F.lit(s.schema_name).alias("schema_name"),
            F.lit(s.table_name).alias("table_name"), F.col("count").cast("long").alias("batch_rows"))
        out = b if out is None else out.unionByName(b)
    return out


def unexpected_values(spark: SparkSession, suites: list[Suite], lookup: TableLookup,
                      limit: int = UNEXPECTED_LIMIT) -> DataFrame:
    """Most frequent offending values per failing-value check: ``suite_name, check_index, value, value_count``.

    Offending rows are grouped by value (partially aggregated), and a per-check
    group limit keeps the ``limit`` most frequent, ties by value text.
    """
    value_schema = "suite_name string, check_index int, value string, value_count bigint"

    def per_suite(s: Suite) -> list[tuple] | None:
        try:
            found = offending(s)
            return None if found is None else [tuple(r) for r in most_frequent(found).collect()]
        except (PySparkException, Py4JError, LookupError):
            return None  # its checks are reported as failed with the error

    def most_frequent(found: DataFrame) -> DataFrame:
        ranked = top_k(found, ["suite_name", "check_index"],
                       [F.col("value_count").desc(), F.col("value").asc_nulls_first()], limit, rank_col="_rank")
        return ranked.select("suite_name", "check_index", "value", F.col("value_count").cast("long"))

    def offending(s: Suite) -> DataFrame | None:
        batch = batch_for(spark, s, lookup)
        found = []
        for c in resolve_suite(spark, s, batch):
            if c.error or not c.is_count_check:
                continue
            col = F.col(c.column)
            if c.expectation_type == C.NOT_NULL:
                grouped = batch.where(col.isNull()).groupBy().count().where(F.col("count") > 0).select(
                    F.lit(None).cast("string").alias("value"), F.col("count").alias("value_count"))
            elif c.expectation_type == C.UNIQUE:
                grouped = (batch.where(col.isNotNull()).groupBy(col.cast("string").alias("value"))
                           .agg(F.count(F.lit(1)).alias("value_count")).where(F.col("value_count") > 1))
            else:
                cond = C.unexpected_condition(c)
                grouped = (batch.where(col.isNotNull() & cond).groupBy(col.cast("string").alias("value"))
                           .agg(F.count(F.lit(1)).alias("value_count")))
            found.append(grouped.select(F.lit(s.suite_name).alias("suite_name"),
                                        F.lit(c.index).alias("check_index"), "value", "value_count"))
        return _union(found)

    return spark.createDataFrame([row for rows in _per_suite(suites, per_suite) for row in rows], value_schema)


def log_rows(results: DataFrame, unexpected: DataFrame, run_time: datetime.datetime) -> DataFrame:
    """Result rows in the quality-log layout, stamped with ``run_time``.

    ``unexpected_list`` holds the offending values as a JSON array and
    ``partial_unexpected_counts`` the values with their counts, most frequent first.
    """
    lists = unexpected.groupBy("suite_name", "check_index").agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("value_count")).alias("o"), F.col("value").alias("value"),
            F.col("value_count").alias("count")))).alias("_u"))
    lists = lists.select(
        "suite_name", "check_index",
        F.to_json(F.transform("_u", lambda x: x["value"])).alias("unexpected_list"),
        F.to_json(F.transform("_u", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))))
        .alias("partial_unexpected_counts"))
    joined = results.join(lists, on=["suite_name", "check_index"], how="left")
    # From text, so the stamp does not move with the session or Python time zone.
    stamp = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    stamped = joined.withColumn("datetime_value", stamp)
    cols = []
    for f in QUALITY_LOG.fields:
        c = F.col(f.name) if f.name in stamped.columns else F.lit(None)
        if f.name == "observed_value":
            c = F.coalesce(F.col("observed_value"), F.col("observed").cast("string"), F.to_json(F.col("observed_values")))
        if f.name == "exception_traceback":
            c = F.col("exception_message")
        cols.append(c.cast(f.dataType).alias(f.name))
    return stamped.select(*cols)

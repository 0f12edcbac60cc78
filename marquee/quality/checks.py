"""Checks as aggregate expressions over a batch.

A check is resolved on the driver against the batch's schema (column exists,
arguments valid, pattern compiles) and then contributes aggregate columns to
one shared ``agg`` over the batch. A check that cannot run is reported as a
row with ``raised_exception`` instead of failing the others.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import ranks

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
REGEX = "expect_column_values_to_match_regex"
LENGTH = "expect_column_value_lengths_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"
COLUMNS = "expect_table_columns_to_match_set"
DISTINCT_COUNT = "expect_column_unique_value_count_to_be_between"
ROW_COUNT = "expect_table_row_count_to_be_between"
QUANTILES = "expect_column_quantile_values_to_be_between"
MEDIAN = "expect_column_median_to_be_between"
MEAN = "expect_column_mean_to_be_between"
STDEV = "expect_column_stdev_to_be_between"
UNIQUE_PROPORTION = "expect_column_proportion_of_unique_values_to_be_between"

# Checks judged on counts of unexpected rows, and checks judged on one observed value.
COUNT_CHECKS = (NOT_NULL, UNIQUE, REGEX, LENGTH, IN_SET, BETWEEN)
OBSERVED_CHECKS = (COLUMNS, DISTINCT_COUNT, ROW_COUNT, QUANTILES, MEDIAN, MEAN, STDEV, UNIQUE_PROPORTION)
KNOWN_CHECKS = COUNT_CHECKS + OBSERVED_CHECKS
TABLE_CHECKS = (COLUMNS, ROW_COUNT)

# Rank error allowed to approximate quantiles, as a share of the row count.
APPROX_QUANTILE_ACCURACY = 10000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class CheckError(ValueError):
    """A check that cannot run on its batch."""


@dataclass
class Check:
    """One declared check of a suite, resolved against a batch schema."""

    index: int
    expectation_type: str
    kwargs: dict[str, Any]
    kwargs_text: str
    error: str | None = None
    dtype: T.DataType | None = None
    extra: dict[str, Any] = field(default_factory=dict)

    @property
    def column(self) -> str | None:
        c = self.kwargs.get("column")
        return c if isinstance(c, str) else None

    @property
    def is_count_check(self) -> bool:
        return self.expectation_type in COUNT_CHECKS

    def key(self, name: str) -> str:
        return f"c{self.index}_{name}"


def _number(value: Any, name: str) -> float | None:
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise CheckError(f"{name} must be a number, got {value!r}")
    return value


def _regex_compiles(spark, pattern: str) -> bool:
    """Whether Spark's (Java) regular-expression engine accepts the pattern."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def resolve(spark, index: int, expectation_type: str, kwargs_text: str | None, schema: T.StructType) -> Check:
    """Parse and validate one check against the batch schema."""
    text = kwargs_text or "{}"
    try:
        kwargs = json.loads(text)
        if not isinstance(kwargs, dict):
            raise ValueError("kwargs must be a JSON object")
    except ValueError as exc:
        return Check(index, expectation_type, {}, text, error=f"invalid kwargs: {exc}")
    check = Check(index, expectation_type, kwargs, text)
    try:
        _validate(spark, check, schema)
    except CheckError as exc:
        check.error = str(exc)
    return check


def _validate(spark, check: Check, schema: T.StructType) -> None:
    t = check.expectation_type
    if t not in KNOWN_CHECKS:
        raise CheckError(f"unknown check type {t}")
    kw = check.kwargs
    if t not in TABLE_CHECKS:
        col = check.column
        if col is None:
            raise CheckError("column argument missing")
        if col not in schema.fieldNames():
            raise CheckError(f"column {col} not found")
        check.dtype = schema[col].dataType
    mostly = kw.get("mostly")
    if mostly is not None:
        _number(mostly, "mostly")
    if t in (MEDIAN, MEAN, STDEV, QUANTILES, BETWEEN) and not isinstance(check.dtype, _NUMERIC):
        raise CheckError(f"column {check.column} is not numeric")
    if t in (BETWEEN, LENGTH, DISTINCT_COUNT, ROW_COUNT, MEDIAN, MEAN, STDEV, UNIQUE_PROPORTION):
        _number(kw.get("min_value"), "min_value")
        _number(kw.get("max_value"), "max_value")
    if t == LENGTH and not isinstance(check.dtype, T.StringType):
        raise CheckError(f"column {check.column} is not text")
    if t == REGEX:
        pattern = kw.get("regex")
        if not isinstance(pattern, str) or not _regex_compiles(spark, pattern):
            raise CheckError(f"invalid regex {pattern!r}")
    if t == IN_SET:
        values = kw.get("value_set")
        if not isinstance(values, list):
            raise CheckError("value_set must be a list")
    if t == COLUMNS:
        cols = kw.get("column_set")
        if not isinstance(cols, list) or not all(isinstance(c, str) for c in cols):
            raise CheckError("column_set must be a list of names")
    if t == QUANTILES:
        qr = kw.get("quantile_ranges")
        if not isinstance(qr, dict):
            raise CheckError("quantile_ranges must be an object")
        qs, ranges = qr.get("quantiles"), qr.get("value_ranges")
        if (not isinstance(qs, list) or not isinstance(ranges, list) or len(qs) != len(ranges) or not qs
                or not all(isinstance(q, (int, float)) and 0 <= q <= 1 for q in qs)
                or not all(isinstance(r, list) and len(r) == 2 for r in ranges)):
            raise CheckError("quantile_ranges needs matching quantiles and value_ranges")
        for r in ranges:
            _number(r[0], "range start")
            _number(r[1], "range end")


def _in_bounds(value: Column, lo: Any, hi: Any, strict_lo: bool = False, strict_hi: bool = False) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((value > F.lit(lo)) if strict_lo else (value >= F.lit(lo)))
    if hi is not None:
        cond = cond & ((value < F.lit(hi)) if strict_hi else (value <= F.lit(hi)))
    return cond


def unexpected_condition(check: Check) -> Column | None:
    """Row-level test of an unexpected non-NULL value, for row-wise count checks."""
    t, kw = check.expectation_type, check.kwargs
    col = F.col(check.column) if check.column else None
    if t == REGEX:
        return ~F.regexp_like(col.cast("string"), F.lit(kw["regex"]))
    if t == LENGTH:
        return ~_in_bounds(F.length(col), kw.get("min_value"), kw.get("max_value"))
    if t == BETWEEN:
        return ~_in_bounds(col, kw.get("min_value"), kw.get("max_value"),
                           bool(kw.get("strict_min")), bool(kw.get("strict_max")))
    if t == IN_SET:
        values = kw["value_set"]
        if isinstance(check.dtype, _NUMERIC):
            numbers = [v for v in values if isinstance(v, (int, float)) and not isinstance(v, bool)]
            if not numbers:
                return F.lit(True)
            exact = not isinstance(check.dtype, (T.FloatType, T.DoubleType))
            return ~col.isin([Decimal(str(v)) if exact else float(v) for v in numbers])
        texts = [v if isinstance(v, str) else json.dumps(v) for v in values]
        if not texts:
            return F.lit(True)
        return ~col.cast("string").isin(texts)
    return None


def aggregate_columns(check: Check, approx: bool = False) -> list[Column]:
    """Aggregate columns the check needs from the shared pass (beyond the row count)."""
    if check.error:
        return []
    t, kw = check.expectation_type, check.kwargs
    col = F.col(check.column) if check.column else None
    k = check.key
    out: list[Column] = []
    if check.column:
        out.append(F.count_if(col.isNull()).alias(k("missing")))
    cond = unexpected_condition(check)
    if cond is not None:
        out.append(F.count_if(col.isNotNull() & cond).alias(k("unexpected")))
    if t in (DISTINCT_COUNT, UNIQUE_PROPORTION):
        out.append(F.count_distinct(col).alias(k("distinct")))
    if t == MEAN:
        out.append(F.avg(col.cast("double")).alias(k("observed")))
    if t == STDEV:
        out.append(F.stddev_samp(col.cast("double")).alias(k("observed")))
    if t == QUANTILES and approx:
        shares = F.array(*[F.lit(q) for q in quantile_shares(check)])
        out.append(F.percentile_approx(col.cast("double"), shares, APPROX_QUANTILE_ACCURACY).alias(k("observed_values")))
    return out


def quantile_shares(check: Check) -> list[float]:
    return [float(q) for q in check.kwargs["quantile_ranges"]["quantiles"]]


def ranked_columns(batch: DataFrame, check: Check, approx: bool = False) -> dict[str, Column]:
    """Exact medians and quantiles, found by passes of their own: they would fill the memory of a shared aggregate."""
    if check.error or approx and check.expectation_type == QUANTILES:
        return {}
    if check.expectation_type == MEDIAN:
        return {check.key("observed"): F.lit(ranks.median(batch, F.col(check.column).cast("double"))).cast("double")}
    if check.expectation_type == QUANTILES:
        found = ranks.quantiles(batch, F.col(check.column).cast("double"), quantile_shares(check))
        return {check.key("observed_values"): F.lit(found).cast("array<double>")}
    return {}

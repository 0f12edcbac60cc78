"""Column profiles of a table, and check suites proposed from them.

A profile is one wide aggregate over the batch, with each column's distinct
values counted apart, turned into one row per column. Suggested checks are derived from the
profile with column expressions, so a proposed suite always passes on the
data it was profiled from.
"""

from __future__ import annotations

import datetime
import fnmatch
import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import short_key
from marquee.quality import checks as C

# Distinct counts at or below this are proposed as exact distinct-count checks.
CARDINALITY_LIMIT = 20

# Candidate patterns proposed as regex checks when every value of a text column matches.
CANDIDATE_PATTERNS = (r"^-?\d+$", r"^[A-Z0-9]+$", r"^\d{4}\.\d{1,2}$")

# Profile-derived checks left out of full suggestions (judged on one sample, they would not generalise).
EXCLUDED_FROM_SUGGESTIONS = (C.IN_SET, C.BETWEEN, C.QUANTILES, C.MEDIAN, C.MEAN, C.STDEV, C.UNIQUE_PROPORTION)
BASIC_CHECKS = (C.COLUMNS, C.ROW_COUNT, C.NOT_NULL, C.UNIQUE)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)

PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_number", T.DoubleType()),
    T.StructField("max_number", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min_text", T.StringType()),
    T.StructField("max_text", T.StringType()),
    T.StructField("min_length", T.IntegerType()),
    T.StructField("max_length", T.IntegerType()),
])


def profile_batch(df: DataFrame, as_of: datetime.date, limit: int | None = None) -> DataFrame:
    """Rows to profile: the latest monthly partition, or all rows when there is no partition column.

    The first column whose name starts with ``partition`` decides: a date or
    timestamp keeps rows on the first day of ``as_of``'s month (a range
    predicate, so partitioned files are pruned); any other type keeps nothing.
    A limit takes a fixed ordering, so repeated runs see the same rows.
    """
    part = next((f for f in df.schema.fields if f.name.startswith("partition")), None)
    out = df
    if part is not None:
        first = as_of.replace(day=1)
        nxt = first + datetime.timedelta(days=1)
        col = F.col(part.name)
        if isinstance(part.dataType, T.DateType):
            out = df.where(col == F.lit(first))
        elif isinstance(part.dataType, (T.TimestampType, T.TimestampNTZType)):
            lit_t = "timestamp_ntz" if isinstance(part.dataType, T.TimestampNTZType) else "timestamp"
            out = df.where((col >= F.lit(first).cast(lit_t)) & (col < F.lit(nxt).cast(lit_t)))
        else:
            out = df.where(F.lit(False))
    if limit is not None:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in out.columns]).limit(int(limit))
    return out


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "number"
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, _DATES):
        return "date"
    return "other"


def profile_columns(df: DataFrame, exclude_columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    """One row per column (``PROFILE_SCHEMA``), from a single aggregate over ``df`` and a distinct count per column.

    Each distinct count reads its own column only. Counted together, every row
    would be held once for each column. With ``approx``, distinct counts are
    HyperLogLog estimates from the single aggregate.
    """
    excluded = set(exclude_columns or [])
    fields = [f for f in df.schema.fields if f.name not in excluded]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    distinct: list[DataFrame] = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        kind = _kind(f.dataType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(c, 0.01).alias(f"d{i}"))
        else:
            values = df.select((short_key(c) if kind == "text" else c).alias("value")).where("value IS NOT NULL").distinct()
            distinct.append(values.agg(F.count("*").alias(f"d{i}")))
        if kind == "number":
            x = c.cast("double")
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mean{i}"),
                     F.stddev_samp(x).alias(f"sd{i}")]
        elif kind == "text":
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                     F.min(F.length(c)).alias(f"ln{i}"), F.max(F.length(c)).alias(f"lx{i}")]
            for j, p in enumerate(CANDIDATE_PATTERNS):
                aggs.append(F.count_if(c.isNotNull() & ~F.regexp_like(c, F.lit(p))).alias(f"p{i}_{j}"))
        elif kind == "date":
            aggs += [F.date_format(F.min(c), "yyyy-MM-dd").alias(f"lo{i}"),
                     F.date_format(F.max(c), "yyyy-MM-dd").alias(f"hi{i}")]
    wide = reduce(DataFrame.crossJoin, distinct, df.agg(*aggs))  # one row each
    rows = []
    for i, f in enumerate(fields):
        kind = _kind(f.dataType)
        none = F.lit(None)
        values = {
            "column_name": F.lit(f.name),
            "data_type": F.lit(f.dataType.simpleString()),
            "row_count": F.col("_rows"),
            "null_count": F.col(f"n{i}"),
            "distinct_count": F.col(f"d{i}"),
            "min_number": F.col(f"lo{i}") if kind == "number" else none,
            "max_number": F.col(f"hi{i}") if kind == "number" else none,
            "mean": F.col(f"mean{i}") if kind == "number" else none,
            "stddev": F.col(f"sd{i}") if kind == "number" else none,
            "min_text": F.col(f"lo{i}") if kind in ("text", "date") else none,
            "max_text": F.col(f"hi{i}") if kind in ("text", "date") else none,
            "min_length": F.col(f"ln{i}") if kind == "text" else none,
            "max_length": F.col(f"lx{i}") if kind == "text" else none,
        }
        patterns = [F.when(F.col(f"p{i}_{j}") == 0, F.lit(p)) for j, p in enumerate(CANDIDATE_PATTERNS)] \
            if kind == "text" else []
        matched = F.filter(F.array(*patterns), lambda x: x.isNotNull()) if patterns else F.array().cast("array<string>")
        struct_fields = [values[s.name].cast(s.dataType).alias(s.name) for s in PROFILE_SCHEMA.fields]
        struct_fields.append(matched.alias("patterns"))
        rows.append(F.struct(*struct_fields))
    if not rows:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA.add("patterns", T.ArrayType(T.StringType())))
    return wide.select(F.inline(F.array(*rows)))


def approx_profile_columns(df: DataFrame, exclude_columns: list[str] | None = None) -> DataFrame:
    """Fast profile: exact row and NULL counts, approximate distinct counts and medians."""
    excluded = set(exclude_columns or [])
    fields = [f for f in df.schema.fields if f.name not in excluded]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(c, 0.01).alias(f"d{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.percentile_approx(c.cast("double"), F.lit(0.5), F.lit(C.APPROX_QUANTILE_ACCURACY)).alias(f"m{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(
        F.lit(f.name).alias("column_name"), F.col("_rows").cast("long").alias("row_count"),
        F.col(f"n{i}").cast("long").alias("null_count"), F.col(f"d{i}").cast("long").alias("approx_distinct"),
        (F.col(f"m{i}") if isinstance(f.dataType, _NUMERIC) else F.lit(None)).cast("double").alias("approx_median"))
        for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*rows)))


def _kwargs(**items: Column) -> Column:
    return F.to_json(F.struct(*[v.alias(k) for k, v in items.items()]))


def suggest_checks(profile: DataFrame, columns: list[str], basic_only: bool = False,
                   first_profiled: str | None = None) -> DataFrame:
    """Checks the profiled data passes: ``expectation_type, column_name, kwargs``.

    Always the column set (exact) and the row count; per column not-NULL when
    there are no NULLs, unique when no value repeats; for text the observed
    length bounds and any candidate pattern every value matches; an exact
    distinct count for low-cardinality columns. ``basic_only`` keeps the
    column set, row count, not-NULL and unique checks. ``columns`` are all
    columns of the table, profiled or not; the table checks are attached to
    the row of ``first_profiled`` (by default the first column).
    """
    col_set = F.lit(json.dumps({"column_set": columns, "exact_match": True}, ensure_ascii=False))
    per_col = F.col("column_name")
    n = F.col("row_count")
    def prop(cond: Column, check_type: str, column: Column, kwargs: Column) -> Column:
        return F.when(cond, F.struct(F.lit(check_type).alias("t"), column.cast("string").alias("c"),
                                     kwargs.alias("k")))

    no_col = F.lit(None)
    proposals = F.array(
        prop(F.col("_first"), C.COLUMNS, no_col, col_set),
        prop(F.col("_first"), C.ROW_COUNT, no_col, _kwargs(min_value=n, max_value=n)),
        prop(F.col("null_count") == 0, C.NOT_NULL, per_col, _kwargs(column=per_col)),
        prop((F.col("distinct_count") == n) & (F.col("null_count") == 0), C.UNIQUE, per_col, _kwargs(column=per_col)),
        prop(F.col("min_length").isNotNull(), C.LENGTH, per_col, _kwargs(
            column=per_col, min_value=F.col("min_length"), max_value=F.col("max_length"))),
        prop(F.col("distinct_count") <= CARDINALITY_LIMIT, C.DISTINCT_COUNT, per_col, _kwargs(
            column=per_col, min_value=F.col("distinct_count"), max_value=F.col("distinct_count"))),
        prop(F.size("patterns") > 0, C.REGEX, per_col, _kwargs(column=per_col, regex=F.element_at("patterns", 1))),
    )
    first_col = first_profiled or (columns[0] if columns else None)
    flagged = profile.withColumn("_first", F.col("column_name") == F.lit(first_col))
    out = flagged.select(F.explode(F.filter(proposals, lambda x: x.isNotNull())).alias("p")).select(
        F.col("p.t").alias("expectation_type"), F.col("p.c").alias("column_name"), F.col("p.k").alias("kwargs"))
    keep = BASIC_CHECKS if basic_only else tuple(t for t in C.KNOWN_CHECKS if t not in EXCLUDED_FROM_SUGGESTIONS)
    return out.where(F.col("expectation_type").isin(list(keep)))


def suite_document(suggestions: DataFrame) -> DataFrame:
    """The proposed checks as one JSON suite document (one row, column ``value``).

    ``kwargs`` are spliced in as the JSON text they already are, so numbers
    and booleans keep their JSON types.
    """
    item = F.concat(F.lit('{"expectation_type": "'), F.col("expectation_type"), F.lit('", "kwargs": '),
                    F.col("kwargs"), F.lit("}"))
    return suggestions.agg(F.concat(F.lit('{"expectations": ['), F.array_join(F.collect_list(item), ", "),
                                    F.lit("]}")).alias("value"))


def mask_matches(mask: str, name: str) -> bool:
    """``*`` matches any run of characters; every other character is literal."""
    pattern = "".join("*" if ch == "*" else f"[{ch}]" if ch in "?[]" else ch for ch in mask)
    return fnmatch.fnmatchcase(name, pattern)

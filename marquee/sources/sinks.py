"""Writers at the edge of the warehouse: schema conformance, length limits and CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import MAX_LENGTHS

# CSV dialect of exported marts: header line, RFC 4180 quoting with doubled
# quotes, values neither trimmed nor backslash-escaped, empty text quoted.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reading back: a quoted empty field is empty text and an unquoted empty field is NULL.
READ_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def conform_to_schema(df: DataFrame, schema: T.StructType, max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Give rows the declared columns, order and types; fail on over-long strings."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        limit = (max_lengths or {}).get(field.name)
        if limit is not None:
            c = F.when(F.length(c) > limit, F.raise_error(
                F.lit(f"value of {field.name} longer than {limit} characters"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def length_violations(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than each declared limit: ``table_name, column_name, max_length, violations``.

    One aggregate pass over the table counts every column at once.
    """
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(limits)}, {stack}) AS (column_name, max_length, violations)"),
    ).select("table_name", "column_name", F.col("max_length").cast("int"), F.col("violations").cast("long"))


def check_max_lengths(df: DataFrame, table_name: str) -> DataFrame:
    """Pass rows through, raising at write time if a value exceeds its declared length."""
    limits = MAX_LENGTHS.get(table_name, {})
    out = df
    for c, n in limits.items():
        out = out.withColumn(c, F.when(F.length(F.col(c)) > n, F.raise_error(
            F.lit(f"{table_name}.{c} longer than {n} characters"))).otherwise(F.col(c)))
    return out


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as a UTF-8 CSV folder with a header line."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**EXPORT_CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with the mart's schema.

    The reader needs a text that stands for NULL; a new random one equals no exported value.
    """
    return spark.read.schema(schema).options(**READ_CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)

"""Landing product records: strict parsing of near-JSON lines.

A line loads when, trimmed, it is exactly one JSON object whose strings may use
single or double quotes and whose known fields have the declared types. The
line is parsed once into a variant value: wrapping it in ``[...]`` turns any
trailing text into a syntax error, and the variant keeps the JSON type of every
field, so a number given as text (or text given as a number) is caught, which
a struct schema would silently convert. Typed fields are then read from the
same variant, so each line is parsed exactly once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import is_blank, strip_white_space
from marquee.operators.ids import with_dense_index
from marquee.schemas import PRICE

# Parser options: single quotes are allowed (the default); NaN and Infinity are not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Known fields of a product record and their Spark types.
RECORD_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("imUrl", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])

_TEXT_FIELDS = ("asin", "title", "description", "imUrl")
# Whole numbers beyond 64 bits are decimals without a fraction.
_INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\((19|[23]\\d),0\\))$"
_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(\\d+,\\d+\\))$"


def _type_of(path: str) -> Column:
    """JSON type name of a field: NULL when absent, VOID when JSON null."""
    return F.expr(f"schema_of_variant(variant_get(record, '{path}'))")


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _fields_valid() -> Column:
    checks = [_absent_or_null(_type_of(f"$.{f}")) | (_type_of(f"$.{f}") == "STRING") for f in _TEXT_FIELDS]
    price_t = _type_of("$.price")
    checks.append(_absent_or_null(price_t) | F.regexp_like(price_t, F.lit(_NUMBER_TYPES)))
    cat_t = _type_of("$.categories")
    checks.append(_absent_or_null(cat_t) | F.regexp_like(cat_t, F.lit("^ARRAY<(VOID|ARRAY<(VOID|STRING)>)>$")))
    rank_t = _type_of("$.salesRank")
    rank_values = F.expr(
        "forall(map_values(try_variant_get(record, '$.salesRank', 'map<string,variant>')), "
        f"v -> schema_of_variant(v) = 'VOID' OR regexp_like(schema_of_variant(v), r'{_INTEGER_TYPES}'))")
    checks.append(_absent_or_null(rank_t) | (F.startswith(rank_t, F.lit("OBJECT<")) & rank_values))
    rel_t = _type_of("$.related")
    rel_values = F.expr(
        "forall(map_values(try_variant_get(record, '$.related', 'map<string,variant>')), "
        "v -> regexp_like(schema_of_variant(v), '^(VOID|ARRAY<(VOID|STRING)>)$'))")
    checks.append(_absent_or_null(rel_t) | (F.startswith(rel_t, F.lit("OBJECT<")) & rel_values))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def parse_product_lines(lines: DataFrame, text_col: str = "json_text") -> DataFrame:
    """Classify each line and extract its typed record.

    Adds ``blank`` (empty or white space only), ``accepted`` (loads as a product
    record) and ``record`` (the typed fields, NULL unless accepted). Every
    non-blank line is either accepted or rejected, never both. Of a repeated
    key the last value counts; a sales rank beyond the column's range is NULL.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    # Most lines are already bare objects; only the others pay for the Unicode-aware strip.
    bare = F.startswith(text, F.lit("{")) & F.endswith(text, F.lit("}"))
    trimmed = F.when(bare, text).otherwise(strip_white_space(text))
    step = lines.withColumn("_trimmed", trimmed)
    wrapped = F.from_json(F.concat(F.lit("["), F.col("_trimmed"), F.lit("]")), "variant", JSON_OPTIONS)
    step = step.withColumn("_wrapped", wrapped)
    step = step.withColumn("record", F.expr("variant_get(_wrapped, '$[0]')"))
    # The wrapped array holds exactly one element, and that element is an object.
    one_object = (
        F.startswith(F.col("_trimmed"), F.lit("{"))
        & F.endswith(F.col("_trimmed"), F.lit("}"))
        & F.col("record").isNotNull()
        & F.expr("variant_get(_wrapped, '$[1]')").isNull()
    )
    step = step.withColumn("blank", is_blank(F.col(text_col)))
    accepted = (~F.col("blank")) & F.coalesce(one_object & _fields_valid(), F.lit(False))
    step = step.withColumn("accepted", accepted)
    fields = [
        F.expr(f"try_variant_get(record, '$.{f.name}', '{f.dataType.simpleString()}')").alias(f.name)
        for f in RECORD_SCHEMA.fields
    ]
    ranks = F.expr("transform_values(try_variant_get(record, '$.salesRank', 'map<string,variant>'), (k, v) -> try_variant_get(v, '$', 'int'))")
    fields[RECORD_SCHEMA.names.index("salesRank")] = ranks.alias("salesRank")
    typed = F.when(F.col("accepted"), F.struct(*fields))
    return step.withColumn("record", typed).drop("_wrapped", "_trimmed")


def load_product_records(landed: DataFrame) -> DataFrame:
    """Loaded lines: ``line_id, json_text, created_at`` of every accepted line.

    The text is kept exactly as landed; repeated lines and repeated products all stay.
    """
    parsed = parse_product_lines(landed)
    return parsed.where("accepted").select("line_id", "json_text", "created_at")


def product_record_rejects(landed: DataFrame) -> DataFrame:
    """Rejected lines: ``line_id, line, created_at`` of every non-blank line that does not load."""
    parsed = parse_product_lines(landed)
    return parsed.where(~F.col("blank") & ~F.col("accepted")).select(
        "line_id", F.col("json_text").alias("line"), "created_at")


def product_records(landed: DataFrame) -> DataFrame:
    """Accepted lines with their typed record: ``line_id, created_at, record``.

    The single parse every product model starts from; persist it when several
    models are built in one run.
    """
    parsed = parse_product_lines(landed)
    return parsed.where("accepted").select("line_id", "created_at", "record")


def read_landed_lines(spark: SparkSession, path: str, load_date: datetime.date | None = None) -> DataFrame:
    """Read a landed product file (plain or gzip text) as ``line_id, json_text, created_at``.

    Only a line feed ends a line. Without ``load_date``, ``path`` holds a folder
    ``load_date=YYYY-MM-DD`` for each load. ``line_id`` numbers lines in file
    order: a file's splits are read in offset order, so per-partition ids
    follow the file, and a dense numbering over ``(file, id)`` closes the gaps
    between partitions without a single-task window.
    """
    created = F.col("load_date") if load_date is None else F.lit(load_date)
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("json_text"), created.cast("date").alias("created_at"))
    return with_dense_index(raw, ["_file", "_pos"], name="line_id", start=1).select("line_id", "json_text", "created_at")

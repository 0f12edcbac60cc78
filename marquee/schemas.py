"""Declared table schemas and column limits of the warehouse layers."""

from __future__ import annotations

from pyspark.sql import types as T

RATING = T.DecimalType(10, 4)
RATING_SUM = T.DecimalType(20, 4)
EPOCH_SECONDS = T.DecimalType(18, 6)
PRICE = T.DecimalType(18, 4)

# raw_data.metadata: one landed product-record line per row.
RAW_METADATA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("json_text", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

# raw_data.ratings: the bulk ratings file with declared types.
RAW_RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("rating", RATING),
    T.StructField("event_timestamp", EPOCH_SECONDS),
    T.StructField("created_at", T.DateType()),
])

# The headerless ratings CSV as delivered: ids stay text so leading zeros survive.
RATINGS_CSV = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("rating", RATING),
    T.StructField("event_timestamp", EPOCH_SECONDS),
])

DIM_PRODUCT = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("imurl", T.StringType()),
])

DIM_CATEGORY = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

FACT_SALES_RANK = T.StructType([
    T.StructField("product_asin", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
])

FACT_PRODUCT_CATEGORY = T.StructType([
    T.StructField("product_asin", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

FACT_PRODUCT_RELATED_PRODUCT = T.StructType([
    T.StructField("product_asin", T.StringType()),
    T.StructField("related_asin", T.StringType()),
    T.StructField("label", T.StringType()),
])

FACT_RATING = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("rating", RATING),
    T.StructField("event_timestamp", T.TimestampNTZType()),
])

MART = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("movie", T.StringType()),
    T.StructField("year_month", T.StringType()),
])

# Tables whose writes must have exactly these columns, in this order and of these types.
DECLARED = {
    ("raw_data", "ratings"): RAW_RATINGS,
    ("core_dwh", "dim_product"): DIM_PRODUCT,
    ("core_dwh", "dim_category"): DIM_CATEGORY,
    ("core_dwh", "fact_product_category"): FACT_PRODUCT_CATEGORY,
    ("core_dwh", "fact_sales_rank"): FACT_SALES_RANK,
    ("core_dwh", "fact_product_related_product"): FACT_PRODUCT_RELATED_PRODUCT,
    ("core_dwh", "fact_rating"): FACT_RATING,
    ("dm_rating", "top_bottom_five"): MART,
    ("dm_rating", "top_five_increased_rating"): MART,
}

# Declared maximum lengths in characters, by table and column.
MAX_LENGTHS = {
    "ratings": {"user_id": 128, "item": 32},
    "top_bottom_five": {"label": 128, "movie": 256, "year_month": 8},
    "top_five_increased_rating": {"label": 128, "movie": 256, "year_month": 8},
}

# Warehouse tables by layer, as they are addressed in suites and profiles.
LAYERS = {
    "raw_data": ["metadata", "ratings"],
    "core_dwh": ["dim_product", "dim_category", "fact_product_category", "fact_sales_rank",
                 "fact_product_related_product", "fact_rating"],
    "dm_rating": ["top_bottom_five", "top_five_increased_rating"],
}

# Result log of the quality suites: the 19 history columns plus observed_value.
QUALITY_LOG = T.StructType([
    T.StructField("datetime_value", T.TimestampNTZType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("check_column", T.StringType()),
    T.StructField("check_condition", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("missing_percent", T.DoubleType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("unexpected_percent_total", T.DoubleType()),
    T.StructField("unexpected_percent_nonmissing", T.DoubleType()),
    T.StructField("unexpected_list", T.StringType()),
    T.StructField("partial_unexpected_counts", T.StringType()),
    T.StructField("raised_exception", T.BooleanType()),
    T.StructField("exception_message", T.StringType()),
    T.StructField("exception_traceback", T.StringType()),
    T.StructField("observed_value", T.StringType()),
])

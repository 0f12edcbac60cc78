"""References between tables: values of a fact's column that its dimension doesn't hold, and the other way round."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    fact_table: str
    column_name: str
    dimension: str
    key: str


# The warehouse's references; it declares no keys.
REFERENCES = (
    Reference("fact_rating", "item", "dim_product", "asin"),
    Reference("fact_product_category", "product_asin", "dim_product", "asin"),
    Reference("fact_sales_rank", "product_asin", "dim_product", "asin"),
    Reference("fact_product_related_product", "product_asin", "dim_product", "asin"),
    Reference("fact_product_related_product", "related_asin", "dim_product", "asin"),
    Reference("fact_product_category", "category_id", "dim_category", "category_id"),
    Reference("fact_sales_rank", "category_id", "dim_category", "category_id"),
)


def check_reference(fact: DataFrame, dimension: DataFrame, reference: Reference) -> DataFrame:
    """One row: the fact's rows and NULLs, its rows and keys without a dimension row, and dimension keys without a fact row.

    Both sides are reduced to one row per value before they meet, so neither a
    hot value nor a repeated dimension row multiplies anything.
    """
    held = fact.groupBy(F.col(reference.column_name).alias("value")).agg(F.count("*").alias("rows"))
    known = dimension.select(F.col(reference.key).alias("value")).where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    both = held.join(known, "value", "full_outer")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return both.agg(
        total(F.lit(True)).alias("row_count"), total(F.col("value").isNull()).alias("null_rows"), total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"), F.count_if(F.col("known") & F.col("rows").isNull()).alias("unused_keys"),
    ).select(F.lit(reference.fact_table).alias("fact_table"), F.lit(reference.column_name).alias("column_name"), "*")

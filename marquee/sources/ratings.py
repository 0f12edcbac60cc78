"""Landing ratings: the bulk ratings file and the monthly ratings feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_blank
from marquee.functions.time import epoch_to_timestamp_ntz
from marquee.schemas import EPOCH_SECONDS, RATING, RATINGS_CSV

# CSV dialect of the rating files: comma separated, double-quote quoting with
# doubled quotes inside; values are not trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FEED_FIELDS = "user_id string, item string, rating string, event_timestamp string, _malformed string"
_DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"
_MAX_USER_ID = 128
_MAX_ITEM = 32


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless rating CSV files with the declared schema.

    Fails on the first unreadable row (``FAILFAST``), so a broken file raises
    before anything is written. A line feed inside quotes belongs to the value;
    each file or part is therefore read by one task. Folders named
    ``column=value`` add that column.
    """
    return (spark.read.schema(RATINGS_CSV).options(**CSV_OPTIONS, multiLine="true", lineSep="\n")
            .option("header", "false").option("mode", "FAILFAST").csv(path))


def load_ratings(delivered: DataFrame) -> DataFrame:
    """Raw ratings table rows: ids as text, rating decimal(10,4), epoch seconds decimal(18,6).

    One row per delivered row, repeats and NULLs included.
    """
    return delivered.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("item").cast("string").alias("item"),
        F.col("rating").cast(RATING).alias("rating"),
        F.col("event_timestamp").cast(EPOCH_SECONDS).alias("event_timestamp"),
        F.col("created_at").cast("date").alias("created_at"),
    )


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Classify each feed line and extract a typed rating.

    Adds ``blank``, ``accepted`` and the typed ``user_id, item, rating,
    event_timestamp``. A line loads when it has exactly four CSV fields, ids of
    1-128 and 1-32 characters, a rating that is empty or a finite number and an
    integer epoch time; spaces around the numbers are ignored.
    """
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    opts = dict(CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="_malformed")
    parsed = feed.withColumn("_line", line).withColumn("_f", F.from_csv(F.col("_line"), _FEED_FIELDS, opts))
    rating_text = F.trim(F.col("_f.rating"))
    ts_text = F.trim(F.col("_f.event_timestamp"))
    rating_value = F.when(F.coalesce(rating_text, F.lit("")) == "", F.lit(None).cast(RATING)).otherwise(
        F.expr("try_cast(trim(_f.rating) AS decimal(10,4))"))
    ts_value = F.expr("try_cast(trim(_f.event_timestamp) AS bigint)")
    good = (
        F.col("_f._malformed").isNull()
        & (F.length("_f.user_id").between(1, _MAX_USER_ID))
        & (F.length("_f.item").between(1, _MAX_ITEM))
        & (F.coalesce(rating_text, F.lit("")).eqNullSafe("") | (F.regexp_like(rating_text, F.lit(_DECIMAL_NUMBER)) & rating_value.isNotNull()))
        & F.regexp_like(ts_text, F.lit(_INTEGER)) & epoch_to_timestamp_ntz(ts_value).isNotNull()
    )
    out = parsed.withColumn("blank", is_blank(F.col("_line")))
    out = out.withColumn("accepted", ~F.col("blank") & F.coalesce(good, F.lit(False)))
    return out.select(
        *[c for c in feed.columns],
        "blank", "accepted",
        F.col("_f.user_id").alias("user_id"),
        F.col("_f.item").alias("item"),
        rating_value.alias("rating"),
        epoch_to_timestamp_ntz(ts_value).alias("event_timestamp"),
    )


def load_rating_feed(feed: DataFrame) -> DataFrame:
    """Typed rating rows of the loadable feed lines, stamped with their file's month."""
    parsed = parse_feed_lines(feed)
    return parsed.where("accepted").select(
        "line_id", "user_id", "item", "rating", "event_timestamp",
        F.col("partition_date").alias("created_at"))


def rating_feed_rejects(feed: DataFrame) -> DataFrame:
    """Non-blank feed lines that do not load, with their file, for repair and resend."""
    parsed = parse_feed_lines(feed)
    return parsed.where(~F.col("blank") & ~F.col("accepted")).select(
        "line_id", "file_name", "partition_date", "line")


def land_ratings_csv(spark: SparkSession, path: str, load_date: datetime.date | None = None) -> DataFrame:
    """Raw ratings rows of a delivered CSV file (plain or gzip), stamped with its load date.

    Without one, ``path`` holds a folder ``load_date=YYYY-MM-DD`` for each load.
    """
    created = F.col("load_date") if load_date is None else F.lit(load_date)
    return load_ratings(read_ratings_csv(spark, path).withColumn("created_at", created.cast("date")))

"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace defines it: Unicode white space plus the
# information separators U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_white_space(col: Column) -> Column:
    """Remove surrounding white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only."""
    return F.regexp_like(col, F.lit(f"^{WHITE_SPACE}*$"))


def title_or_item(title: Column, item: Column) -> Column:
    """A product's display name: its title unless NULL or empty, else its id."""
    return F.coalesce(F.nullif(title, F.lit("")), item)


def short_key(text: Column) -> Column:
    """The text itself if it is short, else its SHA-256 digest and length: equal for equal texts only, and never long."""
    return F.when(F.length(text) > 64, F.concat_ws(":", F.sha2(text, 256), F.length(text))).otherwise(text)

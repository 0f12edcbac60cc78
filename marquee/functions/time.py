"""Time expressions independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of the first second of year 1 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """Wall-clock UTC time that many seconds after 1970-01-01, as TIMESTAMP_NTZ.

    Fractions are kept to the microsecond; a time outside the years 1 to 9999
    is NULL. Built by interval arithmetic on a zone-less timestamp, so the
    result does not depend on ``spark.sql.session.timeZone``.
    """
    within = F.when((seconds >= FIRST_SECOND) & (seconds <= LAST_SECOND), seconds)
    micros = (within.cast("decimal(20,6)") * 1_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def year_month(ts: Column) -> Column:
    """Unpadded ``YYYY.M`` text of a timestamp's calendar month ('2013.2'); NULL for a NULL time."""
    return F.concat(F.year(ts).cast("string"), F.lit("."), F.month(ts).cast("string"))


def month_index(ts: Column) -> Column:
    """Months since year 0: a sortable calendar key for ``year_month``."""
    return F.year(ts) * 12 + F.month(ts) - 1


"""Comparing warehouses, and tracing mart entries to their deliveries."""

import datetime
from collections import Counter
from marquee.jobs import marts
from tests.compare import data_dir, spark_rows


def test_every_mart_entry_is_traced_to_its_deliveries(spark):
    source = data_dir("sf0.001")

    def month(seconds):
        day = datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)
        return f"{day.year}.{day.month}"

    delivered = Counter((r.item, month(r.event_timestamp), r.created_at) for r in spark.read.parquet(f"{source}/product_ratings.parquet").collect()
                        if r.rating is not None and r.event_timestamp is not None)
    before = {(r.year_month, r.item): r.prev_year_month for r in marts.previous_month_rating(spark, source).collect()}
    entries = [("top_bottom_five", f"Top {r.rn}", r.year_month, r.item, {r.year_month}) for r in marts.top_five_per_month(spark, source).collect()]
    entries += [("top_bottom_five", f"Bottom {r.rn}", r.year_month, r.item, {r.year_month}) for r in marts.bottom_five_per_month(spark, source).collect()]
    entries += [("top_five_increased_rating", f"Top {r.top_rn}", r.year_month, r.item, {r.year_month, before[r.year_month, r.item]})
                for r in marts.top_five_increases(spark, source).collect()]
    by_item = {}
    for (item, rated, load), rows in delivered.items():
        by_item.setdefault(item, []).append((rated, load, rows))
    want = Counter()
    for mart, label, year_month, item, months in entries:
        for rated, load, rows in by_item[item]:
            if rated in months:
                want[mart, label, year_month, item, load] += rows
    got = spark_rows(marts.trace_mart_entries(spark, source))
    assert want and len(got) == len(want) and {r[:5]: r[5] for r in got} == want

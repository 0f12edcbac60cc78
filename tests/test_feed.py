"""Feed-line parsing against Python's csv module."""

import datetime

import pytest

from marquee.sources.ratings import load_rating_feed, rating_feed_rejects
from tests import brute_force as bf
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_lines_match_python_csv(spark, scale):
    feed = spark.read.parquet(f"{data_dir(scale)}/rating_feed_lines.parquet")
    lines = [(r.line_id, r.line, r.partition_date) for r in feed.collect()]
    expected = {}
    rejected = set()
    for line_id, line, date in lines:
        parsed = bf.parse_feed_line(line)
        if parsed is None:
            if line.rstrip("\r").strip():
                rejected.add(line_id)
            continue
        user, item, rating, ts = parsed
        expected[line_id] = (user, item, rating, datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ts), date)
    got = {r.line_id: (r.user_id, r.item, r.rating, r.event_timestamp, r.created_at)
           for r in load_rating_feed(feed).collect()}
    assert got == expected
    assert {r.line_id for r in rating_feed_rejects(feed).collect()} == rejected

"""Bursts of low ratings and link ranks, against plain Python."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from marquee.jobs import streams
from marquee.plans.bursts import low_rating_bursts
from marquee.plans.link_rank import rank_linked
from marquee.sources.catalog import Warehouse
from marquee.streaming import feed_stream
from tests import brute_force as brute
from tests.compare import data_dir, spark_rows

FACT = "user_id string, item string, rating double, event_timestamp timestamp_ntz"
FEED = "line_id long, file_name string, partition_date date, line string"
WEEK = 7 * 86400
START = datetime.datetime(1970, 1, 1)


def bursts(fact):
    """``item, first, last, rows, raters`` by walking through each product's low ratings."""
    lows = defaultdict(list)
    for user, item, rating, seconds in fact:
        if rating is not None and rating <= 2:
            lows[item].append((seconds, user))
    out = []
    for item, found in lows.items():
        groups = []
        for seconds, user in sorted(found):
            if not groups or seconds - groups[-1][-1][0] > WEEK:
                groups.append([])
            groups[-1].append((seconds, user))
        out += [(item, START + datetime.timedelta(seconds=g[0][0]), START + datetime.timedelta(seconds=g[-1][0]), len(g), len({u for _, u in g}))
                for g in groups if len(g) >= 3]
    return Counter(out)


def test_bursts_match_a_walk_through_all_ratings(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(9)}", f"p{rng.randrange(5)}", rng.choice([1.0, 2.0, 2.5, None]), rng.randrange(-40, 160) * 86400 + rng.choice([0, 0, 1, -1])) for _ in range(400)]
    rows += [(f"u{k}", "edge", 1.0, k * WEEK) for k in range(4)] + [(f"u{k}", "late", 1.0, k * (WEEK + 1)) for k in range(4)]
    timed = [(u, i, r, START + datetime.timedelta(seconds=s)) for u, i, r, s in rows] + [("u", "edge", 1.0, None)]
    got = Counter(spark_rows(low_rating_bursts(spark.createDataFrame(timed, FACT))))
    assert got == bursts(rows) and {i for i, *_ in got} >= {"edge", "p0"} and "late" not in {i for i, *_ in got}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_bursts_follow_the_final_ratings(spark, scale):
    source, latest = data_dir(scale), {}
    for row in spark.read.parquet(f"{source}/rating_feed_lines.parquet").collect():
        parsed = brute.parse_feed_line(row["line"] or "")
        if parsed:
            user, item, rating, seconds = parsed
            latest.setdefault((user, item, seconds), defaultdict(set))[row["partition_date"]].add(rating)
    fact = [(u, i, r, s) for (u, i, s), files in latest.items() for r in files[max(files)]]
    assert Counter(spark_rows(streams.stream_low_rating_bursts(spark, source))) == bursts(fact)


def test_corrections_and_late_lines_change_bursts_while_the_stream_runs(spark, tmp_path):
    # Made-up feed lines: a burst, a correction that ends it, and a late line that starts it again.
    wh, source = Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "source")

    def deliver(month, *lines):
        rows = [(i, f"{month}.csv", datetime.date(2014, month, 1), line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{source}/rating_feed_lines.parquet")
        found = feed_stream.streamed_bursts(spark, feed_stream.run_burst_stream(spark, source, wh))
        return sorted((r["item"], r["low_ratings"], r["raters"]) for r in found.collect())

    day = 86400
    assert deliver(1, "a,x,1.0,0", f"b,x,2.0,{5 * day}", f"a,x,1.0,{12 * day}", "a,y,1.0,0", "broken") == [("x", 3, 2)]
    assert deliver(2, f"b,x,4.0,{5 * day}") == []
    assert deliver(3, f"c,x,1.0,{6 * day}", f"c,y,1.0,{day}", f"c,y,1.0,{2 * day}") == [("x", 3, 2), ("y", 3, 2)]
    rejects = spark.read.parquet(f"{wh.root}/stream/feed_rejects")
    assert [r["line"] for r in rejects.collect()] == ["broken"]


def link_scores(edges):
    """The scores by repeated passing on, until nothing changes any more."""
    links = {(a, b) for a, b, *_ in edges if a is not None and b is not None}
    products, out = {p for link in links for p in link}, Counter(a for a, _ in links)
    score = dict.fromkeys(products, 1 / max(1, len(products)))
    for _ in range(300):
        loose = sum(s for p, s in score.items() if p not in out)
        new = dict.fromkeys(products, (0.15 + 0.85 * loose) / max(1, len(products)))
        for a, b in links:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    return score


def check_scores(got, edges):
    assert len(got) == len({r["asin"] for r in got}) and {r["asin"]: r["score"] for r in got} == pytest.approx(link_scores(edges), rel=1e-3)


def test_link_ranks_match_the_exact_solution(spark):
    rng = random.Random(6)
    edges = [(f"p{rng.randrange(40)}", rng.choice(["hub", f"p{rng.randrange(60)}"]), rng.choice(["x", "y"])) for _ in range(200)]
    edges += [("self", "self", "x"), ("self", "self", "y"), ("p1", None, "x"), (None, "p2", "x"), ("lost", None, "x"), ("P1", "p1 ", "x"), *edges[:9]]
    frame = spark.createDataFrame(edges, "product_asin string, related_asin string, label string")
    check_scores(rank_linked(frame).collect(), edges)
    assert rank_linked(frame.limit(0)).collect() == []


def test_link_ranks_need_few_steps(spark, monkeypatch):
    rng = random.Random(3)
    edges = [(f"p{a}", f"p{int(60 * rng.random() ** 2)}", "x") for a in range(60) for _ in range(6)]
    steps, checkpoint = [], type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self, *a, **b: steps.append(1) or checkpoint(self, *a, **b))
    got = rank_linked(spark.createDataFrame(edges, "product_asin string, related_asin string, label string")).collect()
    check_scores(got, edges)
    assert len(steps) < 25

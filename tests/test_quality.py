"""Checks, suites, unexpected values and profiles on small hand-built batches."""

import json
import math
import statistics

import pytest

from marquee.quality import checks as C
from marquee.quality import profiling as P
from marquee.quality import suites as S


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([("2013.1",), ("2013.1",), ("2013.10",), ("abc",), (None,)], "v string")


def run(spark, batch, *checks):
    suite = S.Suite("s", "core_dwh", "t", [(t, json.dumps(kw)) for t, kw in checks])
    return {r.check_index: r for r in S.evaluate_suite(spark, suite, batch).collect()}


def test_count_checks(spark, batch):
    r = run(spark, batch,
            (C.NOT_NULL, {"column": "v"}),
            (C.UNIQUE, {"column": "v"}),
            (C.REGEX, {"column": "v", "regex": "-?\\d+"}),
            (C.LENGTH, {"column": "v", "min_value": 6, "max_value": 7, "mostly": 0.75}),
            (C.DISTINCT_COUNT, {"column": "v", "min_value": 3, "max_value": 3}))
    assert (r[1].missing_count, r[1].unexpected_count, r[1].unexpected_percent, r[1].status) == (None, 1, 20.0, "Failed")
    assert (r[2].missing_count, r[2].unexpected_count, r[2].unexpected_percent, r[2].status) == (1, 2, 50.0, "Failed")
    assert (r[3].missing_count, r[3].unexpected_count, r[3].unexpected_percent, r[3].status) == (1, 1, 25.0, "Failed")
    assert (r[4].missing_count, r[4].unexpected_count, r[4].unexpected_percent, r[4].status) == (1, 1, 25.0, "Success")
    assert (r[5].unexpected_count, r[5].observed_value, r[5].status) == (None, "3", "Success")


def test_checks_that_cannot_run_are_rows(spark, batch):
    r = run(spark, batch,
            (C.NOT_NULL, {"column": "missing"}),
            ("expect_column_values_to_be_positive", {"column": "v"}),
            (C.REGEX, {"column": "v", "regex": "([0-9"}),
            (C.NOT_NULL, {"column": "v"}))
    for i in (1, 2, 3):
        assert r[i].raised_exception and r[i].status == "Failed" and r[i].element_count is None
    assert not r[4].raised_exception and r[4].element_count == 5


def test_observed_value_checks(spark):
    values = [1.0, 2.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = run(spark, df,
            (C.MEAN, {"column": "x", "min_value": 3, "max_value": 4}),
            (C.MEDIAN, {"column": "x", "min_value": 2, "max_value": 2}),
            (C.STDEV, {"column": "x", "max_value": 1}),
            (C.UNIQUE_PROPORTION, {"column": "x", "min_value": 0.8}),
            (C.QUANTILES, {"column": "x", "quantile_ranges": {"quantiles": [0.0, 0.5, 0.9], "value_ranges": [[1, 1], [2, None], [None, 5]]}}),
            (C.ROW_COUNT, {"min_value": 6}),
            (C.COLUMNS, {"column_set": ["x"], "exact_match": True}),
            (C.COLUMNS, {"column_set": [], "exact_match": None}))
    present = [v for v in values if v is not None]
    assert r[1].observed == pytest.approx(statistics.mean(present)) and r[1].status == "Success"
    assert r[2].observed == 2.0 and r[2].status == "Success"
    assert r[3].observed == pytest.approx(statistics.stdev(present)) and r[3].status == "Failed"
    assert r[4].observed == pytest.approx(4 / 5) and r[4].status == "Success"
    # The q-quantile is the smallest value with at least a share q of values at or below it.
    expected = [min(v for v in present if sum(w <= v for w in present) >= q * len(present)) for q in (0.0, 0.5, 0.9)]
    assert r[5].observed_values == expected and r[5].status == "Failed"
    assert r[6].observed_value == "6" and r[6].status == "Success"
    assert r[7].observed_value == '["x"]' and r[7].status == "Success"
    assert r[8].status == "Success"


def test_in_set_and_between(spark):
    df = spark.createDataFrame([(5.0, "a"), (2.5, "b"), (None, "c"), (1.0, None)], "x double, t string")
    r = run(spark, df,
            (C.IN_SET, {"column": "x", "value_set": [1, 5]}),
            (C.IN_SET, {"column": "t", "value_set": ["a", "b"]}),
            (C.BETWEEN, {"column": "x", "min_value": 1, "max_value": 5, "strict_min": True}))
    assert (r[1].unexpected_count, r[1].missing_count) == (1, 1)
    assert (r[2].unexpected_count, r[2].missing_count) == (1, 1)
    assert r[3].unexpected_count == 1


def test_unexpected_values_keeps_most_frequent(spark):
    df = spark.createDataFrame([(str(i % 25),) for i in range(100)] + [("7",)] * 3, "v string")
    suite = S.Suite("s", "core_dwh", "t", [(C.REGEX, json.dumps({"column": "v", "regex": "^$"}))])
    got = S.unexpected_values(spark, [suite], lambda layer, table: df).collect()
    assert len(got) == 20
    assert got and max(got, key=lambda r: r.value_count).value == "7"
    ties = sorted(r.value for r in got if r.value_count == 4)
    assert ties == sorted(sorted({str(i) for i in range(25)} - {"7"})[:19])


def test_suggested_suite_passes_on_its_own_data(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("bb", 2.0, "x"), ("ccc", None, "y")], "s string, n double, c string")
    suggestions = P.suggest_checks(P.profile_columns(df), df.columns)
    checks = [(r.expectation_type, r.kwargs) for r in suggestions.collect()]
    assert (C.COLUMNS, json.dumps({"column_set": ["s", "n", "c"], "exact_match": True})) in checks
    results = S.evaluate_suite(spark, S.Suite("p", "x", "t", checks), df).collect()
    assert results and all(r.status == "Success" for r in results)
    basic = {r.expectation_type for r in P.suggest_checks(P.profile_columns(df), df.columns, basic_only=True).collect()}
    assert basic <= set(P.BASIC_CHECKS)


def test_profile_columns(spark):
    df = spark.createDataFrame([("é", 1, None), ("ab", None, None), ("ab", 3, None)], "s string, n long, d date")
    prof = {r.column_name: r for r in P.profile_columns(df).collect()}
    assert (prof["s"].distinct_count, prof["s"].min_length, prof["s"].max_length, prof["s"].max_text) == (2, 1, 2, "é")
    assert (prof["n"].null_count, prof["n"].mean, prof["n"].min_number) == (1, 2.0, 1.0)
    assert prof["n"].stddev == pytest.approx(math.sqrt(2))
    assert prof["d"].min_text is None and prof["d"].null_count == 3


def test_profile_batch_keeps_latest_partition(spark):
    import datetime
    df = spark.createDataFrame([(1, datetime.date(2014, 11, 1)), (2, datetime.date(2014, 10, 1))],
                               "x int, partition_date date")
    assert [r.x for r in P.profile_batch(df, datetime.date(2014, 11, 15)).collect()] == [1]
    other = spark.createDataFrame([(1, "2014-11-01")], "x int, partition_key string")
    assert P.profile_batch(other, datetime.date(2014, 11, 15)).count() == 0
    assert P.mask_matches("fact_*", "fact_rating") and not P.mask_matches("fact_*", "dim_product")
    assert P.mask_matches("ratings", "ratings") and not P.mask_matches("rat?ngs", "ratings")


def test_empty_batch_gives_results_not_errors(spark):
    df = spark.createDataFrame([], "v string, x double")
    r = run(spark, df,
            (C.NOT_NULL, {"column": "v"}),
            (C.UNIQUE, {"column": "v"}),
            (C.REGEX, {"column": "v", "regex": "a"}),
            (C.MEAN, {"column": "x"}),
            (C.UNIQUE_PROPORTION, {"column": "v"}),
            (C.QUANTILES, {"column": "x", "quantile_ranges": {"quantiles": [0.5], "value_ranges": [[None, None]]}}))
    assert [r[i].status for i in (1, 2, 3)] == ["Success"] * 3
    assert [r[i].status for i in (4, 5, 6)] == ["Failed"] * 3
    assert all(r[i].element_count in (0, None) and not r[i].raised_exception for i in r)


def test_a_profile_never_holds_rows_once_for_each_column(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b" * 100)], "n int, t string")
    profile = P.profile_columns(df)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.column_name, r.distinct_count, r.null_count) for r in profile.collect()] == [("n", 2, 0), ("t", 2, 1)]

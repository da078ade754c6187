"""Lenient conversions and whole-number counts on made-up rows, with the results written out."""

import datetime as dt

import pytest

from voucherlens.operators import cleaning, profiling
from voucherlens.schemas import RAW_ASSIGNMENT_SCHEMA


def raw(spark, *rows):
    return spark.createDataFrame([(time, "Peru", None, None, orders, amount) for time, orders, amount in rows], RAW_ASSIGNMENT_SCHEMA)


def test_numbers_default_to_zero(spark):
    given = [(None, None, None), (None, "", float("nan")), (None, "7.0", 2640.9), (None, "4.9", -1.5), (None, "abc", 0.0)]
    assert [(r.total_orders, r.voucher_amount) for r in cleaning.to_int_default(raw(spark, *given)).collect()] == [
        (0, 0), (0, 0), (7, 2640), (4, -1), (None, 0)]


def test_times_are_found_without_a_pattern(spark):
    at = dt.datetime(2019, 3, 4, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp()
    given = ["2019-03-04 10:11:12", "2019-03-04T10:11:12.345Z", "2019-03-04 10:11:12.123456+00:00", "", "n/a", "yesterday", None]
    times = cleaning.parse_times_auto(raw(spark, *[(time, "1", 1.0) for time in given])).selectExpr("unix_micros(timestamp) / 1e6 as at")
    assert [r.at for r in times.collect()] == [pytest.approx(at), pytest.approx(at + 0.345), pytest.approx(at + 0.123456), *[None] * 4]


def test_the_text_nan_is_checked_and_the_number_is_not(spark):
    given = [(None, "NaN", float("nan")), (None, "", 1500.0), (None, "7.0", 1500.5), (None, "4.5", None), (None, None, 0.0)]
    assert {tuple(r) for r in profiling.integral_counts(raw(spark, *given)).collect()} == {("total_orders", 4, 2), ("voucher_amount", 3, 2)}

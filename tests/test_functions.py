import datetime as dt

import pytest
from pyspark.sql import functions as F

from voucherlens.functions.bands import BATCH_BANDS, SERVING_BANDS, scheme_from_table
from voucherlens.functions.country import country_key
from voucherlens.functions.days import calendar_days, elapsed_days, utc_timestamp_literal
from voucherlens.functions.numbers import text_to_int
from voucherlens.functions.timestamps import parse_assignment_time, parse_request_time


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_assignment_times_accept_three_forms_and_reject_the_rest(spark):
    got = one_col(spark, [
        "2019-03-04 10:11:12", "2019-03-04T10:11:12.345Z", "2019-03-04 10:11:12.123456+00:00",
        "", "n/a", "yesterday", "0000-00-00 00:00:00", "31/12/2019 10:00", "NaT", None,
        " 2019-03-04 10:11:12", "2019-03-04", "2019-03-04 10:11:12+05:00", "2019-02-30 10:00:00",
    ], parse_assignment_time)
    assert got[:3] == [dt.datetime(2019, 3, 4, 10, 11, 12), dt.datetime(2019, 3, 4, 10, 11, 12, 345000),
                       dt.datetime(2019, 3, 4, 10, 11, 12, 123456)]
    assert got[3:] == [None] * 11


def test_time_parsing_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        df = spark.createDataFrame([("2019-03-04 10:11:12",)], "v string")
        micros = df.select(F.unix_micros(parse_assignment_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2019, 3, 4, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_request_times_accept_only_two_forms(spark):
    got = one_col(spark, ["2020-05-01 00:00:00", "2020-05-01T00:00:00.000Z",
                          "2020-05-01T00:00:00Z", "2020-05-01 00:00:00.123456+00:00",
                          " 2020-05-01 00:00:00", "2020-05-01T00:00:00.000+01:00", None],
                  parse_request_time)
    assert got[:2] == [dt.datetime(2020, 5, 1)] * 2
    assert got[2:] == [None] * 5


def test_order_count_text_truncates_and_rejects_junk(spark):
    got = one_col(spark, ["7.0", " 7.0", "3.0 ", "12", "4.9", "-1.0", "1e1", "0", "",
                          None, "NaN", "abc", "n/a", "2d", "Infinity", "99999999999"], text_to_int)
    assert got == [7, 7, 3, 12, 4, -1, 10, 0, None, None, None, None, None, None, None, None]


def test_calendar_and_elapsed_days_differ_on_partial_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 7, 1, 0, 30), dt.datetime(2020, 6, 30, 23, 59)),
         (dt.datetime(2020, 7, 1, 0, 30), dt.datetime(2020, 7, 1, 1, 30)),
         (dt.datetime(2020, 7, 1, 0, 30), dt.datetime(2020, 6, 30, 1, 30))],
        "event timestamp, last timestamp")
    rows = df.select(calendar_days("event", "last").alias("c"),
                     elapsed_days("last", F.col("event")).alias("e")).collect()
    assert [(r.c, r.e) for r in rows] == [(1, 0), (0, -1), (1, 0)]


def test_utc_literal_is_an_instant():
    assert utc_timestamp_literal("2021-01-01 00:00:00") is not None


def test_country_key_lowers_without_trimming(spark):
    assert one_col(spark, ["BRAZIL", "Brazil ", "TÜRKIYE", None], country_key) == \
        ["brazil", "brazil ", "türkiye", None]


@pytest.mark.parametrize("value,expected", [
    (-1, None), (0, "0-4"), (4, "0-4"), (5, "5-13"), (13, "5-13"), (14, "14-37"), (37, "14-37"),
    (38, None), (None, None)])
def test_frequency_band_edges(spark, value, expected):
    assert one_col(spark, [value], lambda c: BATCH_BANDS.label("frequency_segment", c), "int") == \
        [expected]


def test_recency_band_edges_batch_and_serving(spark):
    days = [-1, 0, 29, 30, 60, 61, 90, 91, 120, 121, 180, 181, 5000]
    batch = one_col(spark, days, lambda c: BATCH_BANDS.label("recency_segment", c), "int")
    serving = one_col(spark, days, lambda c: SERVING_BANDS.label("recency_segment", c), "int")
    assert batch == [None, None, None, "30-60", "30-60", "61-90", "61-90", "91-120", "91-120",
                     "121-180", "121-180", "180+", "180+"]
    assert serving == [None, "0-30", "0-30", "0-30", "31-60", "61-90", "61-90", "91-120",
                       "91-120", "121-180", "121-180", "181+", "181+"]


def test_band_table_matches_built_in_schemes(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/segment_bands.parquet")
    assert scheme_from_table(table, "batch") == BATCH_BANDS
    assert scheme_from_table(table, "serving") == SERVING_BANDS


def test_pattern_parse_reads_seconds_not_fractions(spark):
    from voucherlens.functions.timestamps import parse_with_pattern

    got = one_col(spark, ["2019-03-04 03:04:56", "2019-03-04T03:04:56", "junk"],
                  lambda c: parse_with_pattern(c, "yyyy-MM-dd HH:mm:ss"))
    assert got == [dt.datetime(2019, 3, 4, 3, 4, 56), None, None]


def test_single_column_cast_is_lenient(spark):
    from voucherlens.operators.cleaning import cast_column

    df = spark.createDataFrame([("3.0", "x", 2.9), ("abc", "y", float("nan"))],
                               "a string, b string, c double")
    out = cast_column(cast_column(df, "a", "int"), "c", "int")
    assert [tuple(r) for r in out.collect()] == [(3, "x", 2), (None, "y", None)]
    assert dict(out.dtypes) == {"a": "int", "b": "string", "c": "int"}

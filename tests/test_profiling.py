import datetime as dt

from voucherlens.operators import profiling
from voucherlens.schemas import RAW_ASSIGNMENT_SCHEMA

T = dt.datetime(2019, 1, 1)
# Made-up raw rows: repeats, blanks, nulls, NaN and unparseable times.
ROWS = [
    ("2020-01-02 00:00:00", "Peru", "2020-01-01 00:00:00", T, "7.0", 1500.0),
    ("2020-01-02 00:00:00", "Peru", "2020-01-01 00:00:00", T, "7.0", 1500.0),
    ("2020-01-02 00:00:00", "Peru", "2020-01-01 00:00:00", T, "7.0", 1500.0),
    ("2020-01-02 00:00:00", "", "2020-01-03 00:00:00", T, "", float("nan")),
    ("2020-01-02 00:00:00", "", "2020-01-03 00:00:00", T, "", float("nan")),
    ("junk", None, "2018-01-01 00:00:00", None, "4.5", None),
    ("2020-01-02 00:00:00", "Chile", "2018-12-01 00:00:00", T, "abc", 1500.5),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_ASSIGNMENT_SCHEMA)


def test_shape_columns_blanks_missing(spark):
    df = raw(spark)
    assert profiling.profile_shape(df).first().asDict() == {"row_count": 7, "column_count": 6}
    cols = {r.column_name: (r.data_type, r.non_missing) for r in profiling.profile_columns(df).collect()}
    assert cols["voucher_amount"] == ("double", 4) and cols["country_code"] == ("string", 6)
    blanks = {r.column_name: r.blanks for r in profiling.blank_counts(df).collect()}
    assert blanks == {"timestamp": 0, "country_code": 2, "last_order_ts": 0, "first_order_ts": 0,
                      "total_orders": 2, "voucher_amount": 0}
    missing = {r.column_name: r.missing for r in profiling.missing_counts(df).collect()}
    assert missing["voucher_amount"] == 3 and missing["first_order_ts"] == 1


def test_integral_duplicates_and_rules(spark):
    df = raw(spark)
    integ = {r.column_name: (r.checked, r.integral) for r in profiling.integral_counts(df).collect()}
    assert integ == {"total_orders": (7, 5), "voucher_amount": (4, 3)}
    assert profiling.duplicate_count(df).first().asDict() == {"surplus_rows": 3, "involved_rows": 5}
    dups = profiling.duplicate_rows(df).collect()
    assert sorted(r.copies for r in dups) == [2, 2, 3, 3, 3]
    rules = profiling.rule_violation_counts(df).first().asDict()
    assert rules == {"last_after_assignment": 2, "last_before_first": 1, "unparseable_time": 1}


def test_report_matches_the_single_checks(spark):
    df = raw(spark)
    report = {(r.check_name, r.column_name): r.value
              for r in profiling.voucher_profile_report(df).collect()}
    assert report[("rows", "*")] == 7 and report[("columns", "*")] == 6
    assert report[("duplicate_surplus", "*")] == 3
    assert report[("missing", "voucher_amount")] == 3 and report[("blank", "country_code")] == 2
    assert report[("integral", "total_orders")] == 5
    assert report[("last_after_assignment", "*")] == 2


def test_value_counts_order_and_preview(spark):
    df = raw(spark)
    counts = [(r.country_code, r.rows) for r in profiling.country_value_counts(df).collect()]
    assert counts == [("Peru", 3), ("", 2), ("Chile", 1)]
    preview = profiling.preview_rows(df).collect()
    assert len(preview) == 5 and preview[0].timestamp == "2020-01-02 00:00:00"
    assert preview[-1].timestamp == "2020-01-02 00:00:00"

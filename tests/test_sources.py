import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import types as T
from voucherlens.plans.segment_history import (
    load_segmented_csv,
    processor_for,
    run_segment_history_job,
)
from voucherlens.schemas import SEGMENTED_SCHEMA
from voucherlens.sources.csv import read_csv, write_csv
from voucherlens.sources.parquet import read_assignment_file, read_merged

T0 = dt.datetime(2020, 1, 2, 3, 4, 5, 123456)
# Made-up segmented rows with text that CSV handling tends to lose.
ODD_ROWS = [
    (T0, "", T0, T0, 1, 0, "0-4", None),
    (T0, None, T0, None, None, 5, None, "30-60"),
    (T0, "  padded  ", T0, T0, 2, 10, "0-4", "180+"),
    (T0, 'comma, "quote"\nline', T0, T0, 3, 20, "0-4", "180+"),
    (T0, "Curaçao São Tomé Türkiye", T0, T0, 4, 30, "0-4", "180+"),
    (T0, "back\\slash", dt.datetime(2020, 1, 1), T0, 5, 40, "5-13", "61-90"),
]


def local(path):
    """Local file-system path of a ``file:`` URI."""
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_round_trip_loses_nothing(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SEGMENTED_SCHEMA)
    write_csv(df, scratch)
    back = read_csv(spark, scratch, SEGMENTED_SCHEMA)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    files = [f for f in os.listdir(local(scratch)) if f.endswith(".csv")]
    for f in files:
        with open(os.path.join(local(scratch), f), encoding="utf-8") as fh:
            assert fh.read().count("timestamp,country_code") == 1


def test_csv_single_file_and_time_zone_independence(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SEGMENTED_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        write_csv(df, scratch, single_file=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len([f for f in os.listdir(local(scratch)) if f.endswith(".csv")]) == 1
    back = read_csv(spark, scratch, SEGMENTED_SCHEMA)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_malformed_csv_line_fails(spark, scratch):
    os.makedirs(local(scratch))
    with open(os.path.join(local(scratch), "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("timestamp,country_code,last_order_ts,first_order_ts,total_orders,"
                 "voucher_amount,frequency_segment,recency_segment\n")
        fh.write("2020-01-01T00:00:00.000000Z,Peru,2020-01-01T00:00:00.000000Z,"
                 "2019-01-01T00:00:00.000000Z,not-a-number,5,0-4,\n")
    with pytest.raises(Exception):
        read_csv(spark, scratch, SEGMENTED_SCHEMA).collect()


def test_merged_read_unions_columns_and_rejects_conflicts(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2, "y", 3.5)], "k int, s string, extra double")
    a.write.parquet(f"{scratch}/one")
    b.write.parquet(f"{scratch}/two")
    merged = read_merged(spark, f"{scratch}/one", f"{scratch}/two")
    assert sorted(merged.columns) == ["extra", "k", "s"]
    assert sorted((r.k, r.extra) for r in merged.collect()) == [(1, None), (2, 3.5)]
    spark.createDataFrame([("text",)], "k string").write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_merged(spark, f"{scratch}/one", f"{scratch}/bad").collect()


def test_nanosecond_longs_become_microsecond_timestamps(spark, scratch):
    nanos = 1_577_934_245_123_456_789
    spark.createDataFrame([(nanos,)], "first_order_ts long").write.parquet(scratch)
    got = read_assignment_file(spark, scratch)
    assert isinstance(got.schema["first_order_ts"].dataType, T.TimestampType)
    assert got.first()[0] == dt.datetime(2020, 1, 2, 3, 4, 5, 123456)


def test_nanosecond_parquet_file_is_read_at_microseconds(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = local(scratch)
    os.makedirs(folder)
    table = pa.table({
        "first_order_ts": pa.array([1_577_934_245_123_456_789, None],
                                   type=pa.timestamp("ns", tz="UTC")),
        "total_orders": ["1.0", "2.0"],
    })
    pq.write_table(table, os.path.join(folder, "nanos.parquet"))
    got = read_assignment_file(spark, scratch).orderBy("total_orders").collect()
    assert [r.first_order_ts for r in got] == [dt.datetime(2020, 1, 2, 3, 4, 5, 123456), None]


def test_segment_job_rejects_unknown_names_and_writes_the_dataset(spark, scratch, sf0001):
    with pytest.raises(ValueError):
        processor_for("customer", "orders")
    with pytest.raises(ValueError):
        processor_for("supplier", "voucher")
    raw = f"{sf0001}/voucher_assignments.parquet"
    out = run_segment_history_job(spark, "customer", "voucher", raw, scratch)
    assert out.startswith(f"{scratch}/customer/voucher/")
    first = Counter(map(tuple, load_segmented_csv(spark, out).collect()))
    again = run_segment_history_job(spark, "customer", "voucher", raw, scratch)
    assert again != out
    dataset = f"{scratch}/customer/voucher"
    assert Counter(map(tuple, load_segmented_csv(spark, dataset).collect())) == first
    assert load_segmented_csv(spark, dataset).count() == load_segmented_csv(spark, again).count()


def test_handoff_files_are_bounded(spark, scratch):
    from voucherlens.sources.csv import write_csv_version

    df = spark.createDataFrame(ODD_ROWS * 5, SEGMENTED_SCHEMA).coalesce(1)
    folder = write_csv_version(df, scratch, max_records_per_file=7)
    files = [f for f in os.listdir(local(folder)) if f.endswith(".csv")]
    assert len(files) == 5
    assert Counter(map(tuple, read_csv(spark, folder, SEGMENTED_SCHEMA).collect())) == \
        Counter(map(tuple, df.collect()))

from collections import Counter

import pytest
from pyspark.sql import functions as F
from voucherlens.operators import winners
from voucherlens.streaming import daily


def rows(df):
    return Counter(map(tuple, df.collect()))


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive rows, in arrival order."""
    ordered = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_n"), F.max("_n")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * width
        (ordered.filter((F.col("_n") >= lo) & (F.col("_n") < lo + width)).drop("_n")
         .coalesce(1).write.parquet(f"{folder}/part{i:02d}"))
    return [f"{folder}/part{i:02d}" for i in range(parts)]


def test_closed_days_are_emitted_once_and_match(spark, scratch, sf0001):
    daily.run_daily_counts(spark, sf0001, f"{scratch}/daily", f"{scratch}/ck",
                           file_glob="voucher_assignments.parquet",
                           final_output=f"{scratch}/final")
    current = {(r.day, r.country_code): r.raw_rows
               for r in daily.read_daily_counts(spark, f"{scratch}/daily").collect()}
    final = spark.read.parquet(f"{scratch}/final").collect()
    keys = [(r.day, r.country_code) for r in final]
    assert len(keys) == len(set(keys))
    assert all(current[(r.day, r.country_code)] == r.raw_rows for r in final)
    assert len(final) < len(current)  # the last days are still open


@pytest.fixture(scope="module")
def foldered(spark, sf0001, tmp_path_factory):
    """The same tables, each stored as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("voucher_assignments", "voucher_assignments_late", "voucher_requests", "segment_bands"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_rows_far_behind_still_reach_the_current_counts(spark, scratch):
    row = "'{}' AS timestamp, 'Peru' AS country_code, '' AS last_order_ts, timestamp'2018-01-01' AS first_order_ts, '1' AS total_orders, 1D AS voucher_amount"
    for day in ("2020-06-01", "2020-01-01"):
        spark.sql("SELECT " + row.format(f"{day} 10:00:00")).write.mode("append").parquet(f"{scratch}/in")
        daily.run_daily_counts(spark, f"{scratch}/in", f"{scratch}/daily", f"{scratch}/ck")
    assert [str(r.day) for r in daily.read_daily_counts(spark, f"{scratch}/daily").orderBy("day").collect()] == ["2020-01-01", "2020-06-01"]

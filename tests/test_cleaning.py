from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import EDGE_ASSIGNMENTS, edge_assignments
from voucherlens.operators import cleaning, segments
from voucherlens.schemas import ASSIGNMENT_COLUMNS


def test_fill_missing_replaces_null_and_nan_where_types_agree(spark):
    df = spark.createDataFrame([(1.5, None, 7), (float("nan"), "x", None), (None, "", 0)],
                               "amount double, note string, orders int")
    filled = cleaning.fill_missing(df, ["amount", "note"], 9)
    assert [tuple(r) for r in filled.collect()] == [(1.5, None, 7), (9.0, "x", None), (9.0, "", 0)]


def test_edge_rows_clean_and_label_as_expected(spark):
    segmented = segments.segment_assignments(cleaning.clean_assignments(edge_assignments(spark)))
    got = Counter((r.last_order_ts.strftime("%Y-%m-%d"), r.country_code, r.total_orders,
                   r.voucher_amount, r.frequency_segment, r.recency_segment)
                  for r in segmented.collect())
    kept = [e for e in EDGE_ASSIGNMENTS if e[5] == "kept"]
    assert sum(got.values()) == len(kept) == 11
    labels = Counter((e[2][:10], e[1], e[6], e[7]) for e in kept)
    assert Counter((k[0], k[1], k[4], k[5]) for k in got.elements()) == labels
    amounts = {r.last_order_ts.strftime("%Y-%m-%d"): r.voucher_amount for r in segmented.collect()}
    assert amounts["2020-04-01"] == 0 and amounts["2020-03-03"] == 0 and amounts["2020-01-03"] == 2640


def test_quarantine_gives_first_rule_and_accounts_for_every_row(spark):
    raw = edge_assignments(spark)
    rejected = cleaning.quarantine_rejected(raw)
    kept = cleaning.clean_assignments(raw)
    assert rejected.count() + kept.count() == raw.count()
    reasons = Counter(r.reason for r in rejected.collect())
    expected = Counter(e[5] for e in EDGE_ASSIGNMENTS if e[5] != "kept")
    assert reasons == expected


def test_funnel_steps_match_the_cleaning(spark):
    raw = edge_assignments(spark)
    steps = {r.step: (r.step_no, r.rows_left, r.rows_dropped)
             for r in cleaning.cleaning_funnel(raw).collect()}
    assert steps["raw"] == (0, 18, 0)
    assert steps["valid_orders"] == (1, 15, 3)
    assert steps["filled"] == (2, 15, 0) and steps["typed"] == (3, 15, 0)
    assert steps["not_future"] == (4, 13, 2)
    assert steps["chronology"] == (5, 12, 1)
    assert steps["deduplicated"] == (6, 11, 1)


def test_cleaning_does_not_depend_on_row_order_or_split(spark):
    raw = edge_assignments(spark)
    a = Counter(map(tuple, cleaning.clean_assignments(raw).collect()))
    b = Counter(map(tuple, cleaning.clean_assignments(
        raw.orderBy(F.rand(7)).repartition(5)).collect()))
    assert a == b


def test_lenient_cleaning_keeps_blank_and_zero_counts(spark):
    out = cleaning.clean_lenient(edge_assignments(spark))
    zero = out.filter(F.col("total_orders") == 0).count()
    # e8 ('0') plus e12 (''), e13 ('0.0') and e14 (null), which are equal once
    # typed (0 orders, same times and amount) and so count once.
    assert zero == 2
    assert out.count() == out.distinct().count()
    assert set(out.columns) == set(ASSIGNMENT_COLUMNS)


def test_casting_keeps_every_row(spark):
    raw = edge_assignments(spark)
    typed = cleaning.cast_assignment_columns(raw)
    assert typed.count() == raw.count()
    assert dict(typed.dtypes) == {"timestamp": "timestamp", "country_code": "string",
                                  "last_order_ts": "timestamp", "first_order_ts": "timestamp",
                                  "total_orders": "int", "voucher_amount": "int"}


def test_expand_counts_repeats_rows_across_chunks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 12)], "k string, n long")
    out = cleaning.expand_counts(df, "n", chunk=4)
    assert Counter(r.k for r in out.collect()) == Counter({"a": 5, "b": 1, "c": 12})
    assert out.columns == ["k"]


def test_quarantine_of_a_hot_duplicate_group(spark):
    raw = edge_assignments(spark)
    hot = raw.filter(F.col("total_orders") == "5.0").limit(1)
    many = raw
    for _ in range(9):
        many = many.unionByName(hot)
    rejected = cleaning.quarantine_rejected(many)
    assert rejected.count() + cleaning.clean_assignments(many).count() == many.count()
    assert rejected.filter(F.col("reason") == "duplicate").count() == 1 + 9


def test_expansion_of_one_hot_row_runs_in_several_tasks(spark):
    df = spark.createDataFrame([("hot", 1000)], "k string, n long")
    out = cleaning.expand_counts(df, "n", chunk=50).withColumn("_p", F.spark_partition_id())
    assert out.count() == 1000
    assert out.select("_p").distinct().count() > 1

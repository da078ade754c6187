"""Winners over time and withdrawn deliveries."""

import datetime as dt
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from voucherlens.operators import winner_history
from voucherlens.plans import history_merge, warehouse_refresh
from voucherlens.schemas import FREQUENCY

day = dt.date


@pytest.fixture()
def given(spark):
    """Amounts given in Peru, by day; made up so that 5 wins, loses to 3 and wins again."""
    rows = [("2020-01-01", 5), ("2020-01-03", 3), ("2020-01-20", 3), ("2020-01-20", 5), ("2020-01-21", 5), ("2020-01-22", 5)]
    return spark.createDataFrame(rows, "d string, voucher_amount int").select(
        "voucher_amount", F.concat("d", F.lit("T23:30:00Z")).cast("timestamp").alias("timestamp"),
        F.lit("Peru").alias("country_code"), F.lit("0-4").alias("frequency_segment"), F.lit(None).cast("string").alias("recency_segment"))


def test_periods_by_hand(given):
    found = winner_history.winner_validity_periods(given).where(F.col("segment_name") == FREQUENCY)
    assert [tuple(r)[3:] for r in found.orderBy("valid_from").collect()] == [
        (day(2020, 1, 1), day(2020, 1, 2), 5), (day(2020, 1, 3), day(2020, 1, 20), 3), (day(2020, 1, 21), None, 5)]


def test_stability_by_hand(given):
    runs = winner_history.winner_runs(winner_history.usage_by_period(given.where("timestamp < '2020-01-20'"), "week"), "week")
    assert {tuple(r)[3:] for r in winner_history.winner_stability(runs, day(2020, 1, 13)).collect()} == {(2, 0, 0.0)}
    runs = winner_history.winner_runs(winner_history.usage_by_period(given.where("timestamp > '2020-01-03'"), "week"), "week")
    assert {tuple(r)[3:] for r in winner_history.winner_stability(runs, day(2020, 1, 20)).collect()} == {(3, 1, 1 / 3)}
    assert {tuple(r)[3:] for r in winner_history.winner_stability(runs.where("next is not null"), day(2019, 12, 30)).collect()} == {(0, 0, None)}


def test_rows_stored_before_a_withdrawn_delivery_stay(spark, scratch):
    def delivered(*countries):
        return reduce(DataFrame.union, [spark.sql(
            "SELECT '2020-06-01 10:00:00' AS timestamp, :c AS country_code, '2020-05-01 10:00:00' AS last_order_ts, "
            "timestamp'2018-01-01' AS first_order_ts, '1' AS total_orders, 1D AS voucher_amount", {"c": c}) for c in countries])

    stored = lambda: Counter(r.country_code for r in history_merge.history_rows(spark, scratch).collect())
    withdrawn, others = delivered("Peru", None, "Chile", "Chile", "Cuba", ""), delivered("Cuba", "Fiji")
    history_merge.merge_delivery(spark, delivered("Peru", None, "Mali"), scratch)
    batch = history_merge.merge_delivery(spark, withdrawn.union(others), scratch)
    assert stored() == Counter(["Peru", None, "Mali", "Chile", "Cuba", "", "Fiji"])
    for _ in range(2):
        history_merge.withdraw_delivery(spark, withdrawn, others, scratch, first_batch=batch)
        assert stored() == Counter(["Peru", None, "Mali", "Cuba", "Fiji"])

"""How winning amounts change over time.

A group's winner at the end of a day or week is the amount given most often up
to then.  Totals only grow, so it is the running maximum of the amounts' running
totals.  Both run over counts per period, never over raw rows, and a group has
at most one such count per period and amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.days import utc_date
from voucherlens.operators.winners import GROUP, segment_pairs
from voucherlens.schemas import AMOUNT, TIMESTAMP


def usage_by_period(segmented: DataFrame, period: str) -> DataFrame:
    """Uses per group, amount and UTC ``period``: ``day``, or ``week`` by its Monday."""
    dated = segmented.withColumn(period, F.trunc(utc_date(TIMESTAMP), "week") if period == "week" else utc_date(TIMESTAMP))
    return segment_pairs(dated, keep=[period]).groupBy(*GROUP, period, AMOUNT).agg(F.count(AMOUNT).alias("uses"))


def winner_runs(usage: DataFrame, period: str) -> DataFrame:
    """Each unbroken run of periods with the same winner.

    Returns the group, the run's first ``period``, its ``voucher_amount`` and
    ``next``, the first period of the run after it (null for the last).
    """
    until_now = Window.partitionBy(*GROUP).orderBy(period)
    total = F.sum("uses").over(Window.partitionBy(*GROUP, AMOUNT).orderBy(period))
    leader = F.struct("total", (-F.col(AMOUNT).cast("long")).alias("neg"))
    states = usage.withColumn("total", total).withColumn("best", F.max(leader).over(until_now))
    states = states.select(*GROUP, period, (-F.col("best.neg")).cast("int").alias(AMOUNT)).distinct()
    begins = (F.row_number().over(until_now) == 1) | ~F.col(AMOUNT).eqNullSafe(F.lag(AMOUNT).over(until_now))
    return states.withColumn("begins", begins).where("begins").drop("begins").withColumn("next", F.lead(period).over(until_now))


def winner_in_force_hits(segmented: DataFrame) -> DataFrame:
    """Per group and month, how often amounts given equalled the winner in force on the day before.

    The winner in force before a day is the running maximum over earlier days, so
    the daily counts are matched with it in one window: no join, and no raw row
    beyond the first count.  ``matched`` leaves out a group's first day, which has
    no winner yet; ``given_total`` and ``winner_total`` compare what was given with
    what following the winner would have cost.
    """
    usage = usage_by_period(segmented, "day").withColumn("day_no", F.unix_date("day"))
    total = F.sum("uses").over(Window.partitionBy(*GROUP, AMOUNT).orderBy("day_no"))
    earlier = Window.partitionBy(*GROUP).orderBy("day_no").rangeBetween(Window.unboundedPreceding, -1)
    leader = F.struct("total", (-F.col(AMOUNT).cast("long")).alias("neg"))
    dated = usage.withColumn("total", total).withColumn("winner", -F.max(leader).over(earlier)["neg"])
    known = lambda value: F.coalesce(F.sum(F.when(F.col("winner").isNotNull(), value)), F.lit(0))
    months = dated.groupBy(*GROUP, F.trunc("day", "month").alias("month")).agg(
        F.sum("uses").alias("assignments"), known(F.col("uses")).alias("matched"),
        known(F.when(F.col("winner") == F.col(AMOUNT), F.col("uses")).otherwise(0)).alias("hits"),
        known(F.col("uses") * F.col(AMOUNT)).alias("given_total"), known(F.col("uses") * F.col("winner")).alias("winner_total"))
    rate = F.when(F.col("matched") > 0, F.col("hits") / F.col("matched"))
    return months.select(*GROUP, "month", "assignments", "matched", "hits", rate.alias("hit_rate"), "given_total", "winner_total")


def winner_validity_periods(segmented: DataFrame) -> DataFrame:
    """Every winning amount with the days from and to which it was in force (no end for the current one)."""
    return winner_runs(usage_by_period(segmented, "day"), "day").select(
        *GROUP, F.col("day").alias("valid_from"), F.date_sub("next", 1).alias("valid_to"), AMOUNT)


def winner_stability(runs: DataFrame, last_week) -> DataFrame:
    """How often each group's winner changed between its first week and ``last_week``, from weekly runs."""
    weeks = (F.datediff(F.lit(last_week).cast("date"), F.min("week")) / 7).cast("long")
    groups = runs.groupBy(*GROUP).agg(weeks.alias("weeks_compared"), (F.count(F.lit(1)) - 1).alias("changes"))
    return groups.withColumn("change_rate", F.when(F.col("weeks_compared") > 0, F.col("changes") / F.col("weeks_compared")))

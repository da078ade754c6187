"""Winning amounts when recent assignments count more than old ones.

An assignment weighs half as much after every half-life.  Such weights can be
stored and carried on: ageing multiplies all of them by the same factor, so a
later answer needs the stored weights and newer assignments only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.operators.winners import GROUP
from voucherlens.schemas import AMOUNT

#: Days after which an assignment counts half.
HALF_LIFE_DAYS = 180
#: Weights that differ by less are a tie, which the smallest amount wins.
TIE = 1e-6


def _day(date: str) -> Column:
    return F.lit(date).cast("date")


def _share_left(days: Column) -> Column:
    return F.pow(F.lit(0.5), days / HALF_LIFE_DAYS)


def decayed_weights(daily_usage: DataFrame, as_of: str) -> DataFrame:
    """``weight`` per group and amount on the date ``as_of``, from uses per ``day`` before it."""
    weight = F.col("uses") * _share_left(F.datediff(_day(as_of), "day"))
    return daily_usage.where(F.col("day") < _day(as_of)).groupBy(*GROUP, AMOUNT).agg(F.sum(weight).alias("weight"))


def carried_on(stored: DataFrame, stored_as_of: str, newer_usage: DataFrame, as_of: str) -> DataFrame:
    """The weights of a later date, from those stored for ``stored_as_of`` and the uses per day since."""
    aged = stored.withColumn("weight", F.col("weight") * _share_left(F.datediff(_day(as_of), _day(stored_as_of))))
    since = decayed_weights(newer_usage.where(F.col("day") >= _day(stored_as_of)), as_of)
    return aged.unionByName(since).groupBy(*GROUP, AMOUNT).agg(F.sum("weight").alias("weight"))


def decayed_winners(weights: DataFrame) -> DataFrame:
    """The heaviest amount of every group, and the weight of the whole group."""
    top = F.max("weight").over(Window.partitionBy(*GROUP))
    leading = F.when(F.col("weight") >= F.col("top") - TIE, F.col(AMOUNT))
    return weights.withColumn("top", top).groupBy(*GROUP).agg(
        F.min(leading).alias(AMOUNT), F.sum("weight").alias("group_weight"))

"""Days on which a country's daily volume rose or fell for good.

The first :data:`BASELINE_DAYS` of a series set its usual level.  From then on,
what a day lies above or below that level adds up, less a small allowance that
ordinary ups and downs use up.  A sum that passes the limit reports a change, and
the days after it set the new level.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.country import country_key
from voucherlens.functions.days import utc_date
from voucherlens.schemas import COUNTRY

#: Days that set the usual level.
BASELINE_DAYS = 60
#: What a day may depart from the level without counting, and the sum that reports a
#: change, both in square roots of the level.
ALLOWANCE = 1.0
LIMIT = 10.0


def daily_counts(rows: DataFrame, time: Column, series: str) -> DataFrame:
    """``series, country_key, day, rows`` for rows with a known country."""
    return rows.where(F.col(COUNTRY).isNotNull()).groupBy(
        F.lit(series).alias("series"), country_key(COUNTRY).alias("country_key"), utc_date(time).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))


def changes(counts: np.ndarray) -> list[tuple[int, str, int, float]]:
    """``(found, direction, began, level before)`` for each lasting change in a list of daily counts."""
    found, begin = [], 0
    while len(counts) - begin > BASELINE_DAYS:
        level = float(counts[begin : begin + BASELINE_DAYS].mean())
        begin += BASELINE_DAYS
        sums = {"rise": 0.0, "fall": 0.0}
        began = dict.fromkeys(sums, begin)
        for day in range(begin, len(counts)):
            step = (counts[day] - level) / max(level, 1.0) ** 0.5
            for direction, towards in (("rise", step), ("fall", -step)):
                began[direction] = began[direction] if sums[direction] else day
                sums[direction] = max(0.0, sums[direction] + towards - ALLOWANCE)
            over = [direction for direction in sums if sums[direction] > LIMIT]
            if over:
                found.append((day, over[0], began[over[0]], level))
                begin = day + 1
                break
        else:
            break
    return found


def _series_changes(series: pd.DataFrame) -> pd.DataFrame:
    first = series["day"].min()
    places = np.array([(day - first).days for day in series["day"]])
    counts = np.zeros(places.max() + 1)
    counts[places] = series["rows"]
    date = lambda place: first + dt.timedelta(days=place)
    rows = [(date(found), direction, date(began), level) for found, direction, began, level in changes(counts)]
    names = series.iloc[0][["series", "country_key"]]
    return pd.DataFrame([(*names, *row) for row in rows],
                        columns=["series", "country_key", "detected_on", "direction", "started_on", "daily_before"])


def volume_change_points(daily: DataFrame) -> DataFrame:
    """One row per lasting change in the series of :func:`daily_counts`; days without rows count 0.

    Python gets one number a day for each series that outlasts its baseline, so
    its work is bounded by the calendar.
    """
    span = daily.groupBy("series", "country_key").agg(F.datediff(F.max("day"), F.min("day")).alias("span"))
    long_enough = daily.join(span.where(F.col("span") >= BASELINE_DAYS).drop("span"), ["series", "country_key"])
    return long_enough.groupBy("series", "country_key").applyInPandas(
        _series_changes, "series string, country_key string, detected_on date, direction string, started_on date, daily_before double")

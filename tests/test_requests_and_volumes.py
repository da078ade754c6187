"""Logged requests, fallback answers, volumes and spellings against plain calculations."""

import datetime as dt
import random

import numpy as np
import pytest
from voucherlens.functions.bands import BATCH_BANDS
from voucherlens.operators import fallback, request_log, spellings, volume_changes
from voucherlens.schemas import FREQUENCY, RECENCY

day = dt.date


def band(segment, value):
    return next((b.variant for b in BATCH_BANDS.bands(segment) if value is not None and value >= b.lower and (b.upper is None or value <= b.upper)), None)


def test_fallback_by_hand(spark):
    usage = spark.createDataFrame(
        [(FREQUENCY, "Peru", "0-4", 500, 30), (FREQUENCY, "PERU", "0-4", 1000, 20), (FREQUENCY, "Fiji", "0-4", 1000, 1), (FREQUENCY, "Chad", "0-4", 500, 30),
         (RECENCY, "Peru", None, 500, 60), (RECENCY, "Peru", None, 1000, 21), (FREQUENCY, None, "5-13", 1000, 1)],
        "segment_name string, country_code string, variant string, voucher_amount int, uses long")
    asked = [("pERu", FREQUENCY, "0-4", "ok"), ("Fiji", FREQUENCY, "0-4", "ok"), ("Mali", FREQUENCY, "0-4", "no_match"), ("Peru", FREQUENCY, "5-13", "no_match"),
             ("Peru", RECENCY, "180+", "no_match"), ("Peru", RECENCY, None, "out_of_range"), (None, FREQUENCY, "0-4", "invalid_payload")]
    scored = spark.createDataFrame([(i, c, "", 1, s, v, None, status) for i, (c, s, v, status) in enumerate(asked)],
                                   "customer_id long, country_code string, last_order_ts string, total_orders long, segment_name string, variant string, voucher_amount int, status string")
    answers = {r.customer_id: (r.voucher_amount, r.level, r.status) for r in fallback.recommend_with_fallback(scored, usage).collect()}
    # Fiji's one row for 1000 doesn't outweigh the 20 of all countries, of which most say 500.
    assert answers == {0: (500, "country", "ok"), 1: (500, "country", "ok"), 2: (500, "variant", "ok"), 3: (500, "variant", "ok"),
                       4: (500, "all", "ok"), 5: (None, None, "out_of_range"), 6: (None, None, "invalid_payload")}
    empty = fallback.recommend_with_fallback(scored, usage.limit(0)).collect()
    assert len(empty) == len(asked) and {r.status for r in empty} == {"no_match", "out_of_range", "invalid_payload"}


def test_moves_by_hand(spark):
    at = lambda d: dt.datetime(2020, 6, d)
    log = [(1, at(1), 7, 1, "2020-05-01 00:00:00"), (2, at(3), 7, 6, "2020-05-01 00:00:00"), (2, at(3), 7, 6, "2020-05-01 00:00:00"),
           (3, at(3), 7, 99, None), (4, at(1), 8, 2, "2020-05-20 00:00:00"), (5, at(9), 8, 6, "junk"), (6, at(1), None, 1, None), (7, at(2), None, 1, None)]
    df = spark.createDataFrame(log, "request_id long, requested_at timestamp, customer_id long, total_orders long, last_order_ts string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in request_log.customer_segment_moves(df).collect()}
    assert got == {(FREQUENCY, "0-4", "5-13"): (2, 2, 1.0), (FREQUENCY, "5-13", None): (1, 1, 1.0),
                   (RECENCY, "30-60", "30-60"): (1, 1, 0.5), (RECENCY, "30-60", None): (1, 1, 0.5), (RECENCY, None, None): (1, 1, 1.0)}


@pytest.mark.parametrize(("levels", "expected"), [
    ([20], []),
    ([20, 60], [(121, "rise", 120, 20.0)]),
    ([50, 0, 50], [(121, "fall", 120, 50.0), (240, "rise", 240, 0.0)]),
])
def test_planted_changes_are_found(levels, expected):
    assert volume_changes.changes(np.repeat(np.array(levels, float), 120)) == expected


def test_changes_of_whole_series(spark):
    first = day(2020, 1, 1)
    # 'fiji' has no rows on most days; 'mali' is too short to have a baseline and a day after it.
    rows = [("requests", "peru", first + dt.timedelta(d), 9 if d < 100 else 90) for d in range(200)]
    rows += [("requests", "fiji", first, 1), ("requests", "fiji", first + dt.timedelta(90), 50), ("requests", "mali", first, 4)]
    found = volume_changes.volume_change_points(spark.createDataFrame(rows, "series string, country_key string, day date, rows long"))
    assert {tuple(r) for r in found.collect()} == {
        ("requests", "peru", first + dt.timedelta(100), "rise", first + dt.timedelta(100), 9.0),
        ("requests", "fiji", first + dt.timedelta(90), "rise", first + dt.timedelta(90), 1 / 60)}


def slips(a, b):
    """0 or 1 slips between two strings, None for more."""
    if a == b:
        return 0
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return 1 if len(differ) == 1 or swapped else None
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else None


def test_spellings_match_comparing_all(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abé B", k=rng.randrange(1, 6))) for _ in range(150)} | {"x" * 400, "x" * 399 + "y", " ", "", "ab", "ba"}
    table = spark.createDataFrame([(n,) for n in [*names, *names, None]], "country_code string")
    got = {tuple(r) for r in spellings.country_spelling_matches(spellings.spelling_counts(table, table.limit(0))).collect()}
    form = lambda n: n.lower().strip(" ")
    assert got == {(a, b, slips(form(a), form(b)), 2, 2) for a in names for b in names
                   if a < b and form(a) and form(b) and slips(form(a), form(b)) is not None}

"""Analyses of winners, each compared with a plain calculation over all rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from voucherlens.operators import approximate, decayed_winners, winner_confidence, winner_history
from voucherlens.operators.winners import voucher_usage_counts
from voucherlens.schemas import FREQUENCY, RECENCY, SEGMENTED_SCHEMA

day = dt.date


def best(uses):
    return min(uses, key=lambda amount: (-uses[amount], amount))


@pytest.fixture(scope="module")
def rows():
    """Made-up segmented rows over four months: a large, a small and a nameless country."""
    rng = random.Random(5)
    made = []
    for _ in range(600):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(120), hours=rng.randrange(24))
        country = rng.choice(["Peru"] * 8 + ["Fiji", None])
        made.append((at, country, at - dt.timedelta(days=rng.randrange(1, 300)), dt.datetime(2018, 1, 1), rng.randrange(30),
                     rng.choice([0, 500, 500, 1000, 1000, 2500]), rng.choice(["0-4", "5-13", None]), "180+"))
    return made


@pytest.fixture()
def segmented(spark, rows):
    return spark.createDataFrame(rows, SEGMENTED_SCHEMA)


def grouped(rows):
    groups = defaultdict(list)
    for at, country, _, _, _, amount, *labels in rows:
        for name, label in zip((FREQUENCY, RECENCY), labels):
            groups[name, country, label].append((at.date(), amount))
    return groups


def test_hits_match_a_walk_day_by_day(segmented, rows):
    expected = defaultdict(lambda: [0] * 5)
    for group, given in grouped(rows).items():
        for date, amount in given:
            uses = Counter(a for d, a in given if d < date)
            found = expected[*group, date.replace(day=1)]
            found[0] += 1
            if uses:
                for place, value in enumerate([1, best(uses) == amount, amount, best(uses)], 1):
                    found[place] += value
    got = {tuple(r)[:4]: [r.assignments, r.matched, r.hits, r.given_total, r.winner_total] for r in winner_history.winner_in_force_hits(segmented).collect()}
    assert got == expected
    assert sum(v[0] for v in got.values()) == 2 * len(rows)


def test_hits_need_no_join(segmented, capsys):
    winner_history.winner_in_force_hits(segmented).explain()
    assert "Join" not in capsys.readouterr().out


def test_confidence_matches_resampling_the_rows(segmented, rows):
    rng = np.random.default_rng(1)
    got = {tuple(r)[:3]: r for r in winner_confidence.winner_confidence(voucher_usage_counts(segmented)).collect()}
    assert {g: r.rows for g, r in got.items()} == {g: len(given) for g, given in grouped(rows).items()}
    for group, given in grouped(rows).items():
        amounts = np.array([amount for _, amount in given])
        choices = np.unique(amounts)
        draws = rng.poisson(1, (2000, len(amounts)))
        counts = np.stack([draws[:, amounts == c].sum(1) for c in choices], 1)
        winner = best(Counter(amounts.tolist()))
        share = (choices[counts[counts.any(1)].argmax(1)] == winner).mean()
        assert got[group].voucher_amount == winner and abs(got[group].confidence - share) < 0.08


def test_confidence_is_repeatable_and_sure_of_single_amounts(spark):
    usage = spark.createDataFrame([(FREQUENCY, "Peru", "0-4", 5, 1), (FREQUENCY, "Peru", None, 5, 7), (FREQUENCY, "Peru", None, 9, 7)],
                                  "segment_name string, country_code string, variant string, voucher_amount int, uses long")
    first, second = ({tuple(r) for r in winner_confidence.winner_confidence(u).collect()} for u in (usage, usage.repartition(3)))
    assert first == second and (FREQUENCY, "Peru", "0-4", 5, 1, 1.0) in first
    assert winner_confidence.winner_confidence(usage.limit(0)).count() == 0


def test_decayed_winners_match_weighing_every_row(segmented, rows):
    as_of = day(2020, 4, 20)
    usage = winner_history.usage_by_period(segmented, "day")
    direct = decayed_winners.decayed_weights(usage, str(as_of))
    stored = decayed_winners.decayed_weights(usage, "2020-02-15")
    carried = decayed_winners.carried_on(stored, "2020-02-15", usage, str(as_of))
    for weights in (direct, carried):
        got = {tuple(r)[:3]: tuple(r)[3:] for r in decayed_winners.decayed_winners(weights).collect()}
        for group, given in grouped(rows).items():
            weight = Counter()
            for date, amount in given:
                if date < as_of:
                    weight[amount] += 0.5 ** ((as_of - date).days / 180)
            if weight:
                top = max(weight.values())
                assert got.pop(group) == (min(a for a in weight if weight[a] >= top - 1e-6), pytest.approx(weight.total()))
        assert not got


def test_period_quantiles_lie_within_their_ranks(segmented, rows):
    ages = [(r[0].date().replace(day=1), r[1], (r[0].date() - r[2].date()).days) for r in rows]
    got = approximate.recency_quantiles_by_period(approximate.monthly_recency_sketches(segmented), months=2).collect()
    assert {(r.period_end, r.country_code) for r in got} >= {(day(2020, m, 1), "Peru") for m in (1, 2, 3, 4)}
    for r in got:
        months = {r.period_end, (r.period_end - dt.timedelta(1)).replace(day=1)}
        days = sorted(d for month, country, d in ages if month in months and country == r.country_code)
        assert r.rows == len(days)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank, slack = int(np.ceil(q * len(days))), 0.01 * len(days)
            assert value in days and days.index(value) + 1 - slack <= rank <= len(days) - days[::-1].index(value) + slack

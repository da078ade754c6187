from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import edge_assignments
from voucherlens.operators import cleaning, segments, winners
from voucherlens.schemas import SEGMENTED_SCHEMA


def edge_winners(spark):
    seg = segments.segment_assignments(cleaning.clean_assignments(edge_assignments(spark)))
    f = {(r.country_code, r.frequency_segment): r.voucher_amount
         for r in winners.top_voucher_by_frequency(seg).collect()}
    r = {(r.country_code, r.recency_segment): r.voucher_amount
         for r in winners.top_voucher_by_recency(seg).collect()}
    return seg, f, r


def test_edge_winners(spark):
    _, f, r = edge_winners(spark)
    assert f == {("Peru", "0-4"): 2640, ("Peru", "5-13"): 3520, ("Peru", "14-37"): 4400,
                 ("Peru", None): 0, ("peru", None): 1760}
    assert r == {("Peru", "30-60"): 2640, ("Peru", "61-90"): 4400, ("Peru", "91-120"): 0,
                 ("Peru", "121-180"): 2640, ("Peru", "180+"): 4400, ("Peru", None): 2640,
                 ("peru", "180+"): 1760}


def test_ranked_ties_and_share_agree_with_winners(spark):
    seg, f, r = edge_winners(spark)
    usage = winners.voucher_usage_counts(seg)
    top = {(x.segment_name, x.country_code, x.variant): x.voucher_amount
           for x in winners.top_vouchers_ranked(usage).filter("rank_no = 1").collect()}
    assert {k[1:]: v for k, v in top.items() if k[0] == "frequency_segment"} == f
    assert {k[1:]: v for k, v in top.items() if k[0] == "recency_segment"} == r
    ties = {(x.segment_name, x.country_code, x.variant): (x.tied_amounts, x.chosen_amount)
            for x in winners.winner_ties(usage).collect()}
    assert ties[("frequency_segment", "Peru", "5-13")] == ([3520, 4400], 3520)
    share = winners.winner_share(usage).filter("segment_name = 'frequency_segment'").collect()
    for x in share:
        assert x.voucher_amount == f[(x.country_code, x.variant)]
        assert abs(x.share - x.winner_uses / x.group_rows) < 1e-12


def test_lookup_ignores_country_case_and_picks_smallest(spark):
    seg, _, _ = edge_winners(spark)
    w = winners.winners(seg)
    for spelling in ("Peru", "PERU", "peru"):
        got = winners.lookup_voucher(w, "recency_segment", "180+", spelling).collect()
        assert [x.voucher_amount for x in got] == [1760]
    assert winners.lookup_voucher(w, "recency_segment", "0-30", "peru").count() == 0


rows = st.lists(
    st.tuples(st.sampled_from(["A", "a", "B", None]), st.sampled_from(["0-4", "5-13", None]),
              st.sampled_from([0, 500, 750, 1000])),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, parts=st.integers(min_value=1, max_value=6))
def test_winners_match_brute_force_for_any_order_and_partitioning(spark, rows, parts):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    data = [(t, c, t, t, 1, a, v, None) for c, v, a in rows]
    df = spark.createDataFrame(data, SEGMENTED_SCHEMA).repartition(parts)
    got = {(x.country_code, x.frequency_segment): x.voucher_amount
           for x in winners.top_voucher_by_frequency(df).collect()}
    counts = defaultdict(Counter)
    for c, v, a in rows:
        counts[(c, v)][a] += 1
    expected = {k: min(a for a, n in cnt.items() if n == max(cnt.values()))
                for k, cnt in counts.items()}
    assert got == expected


def test_top_vouchers_plan_uses_no_python(spark):
    seg, _, _ = edge_winners(spark)
    plan = winners.winners(seg)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert seg.filter(F.col("country_code") == "Peru").count() == 10

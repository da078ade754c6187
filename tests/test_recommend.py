from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import AS_OF, EDGE_REQUESTS, edge_assignments, edge_requests
from voucherlens.functions.bands import BATCH_BANDS, SERVING_BANDS
from voucherlens.operators import cleaning, recommend, segments, winners


def keyed(spark):
    seg = segments.segment_assignments(cleaning.clean_assignments(edge_assignments(spark)))
    return winners.keyed_winners(winners.winners(seg))


def test_each_request_gets_its_variant_amount_and_status(spark):
    scored = recommend.recommend_vouchers(edge_requests(spark), keyed(spark), BATCH_BANDS, AS_OF)
    got = sorted(scored.collect(), key=lambda r: r.customer_id)
    assert len(got) == len(EDGE_REQUESTS)
    for row, (_, _, _, _, variant, amount, status) in zip(got, EDGE_REQUESTS):
        assert (row.variant, row.voucher_amount, row.status) == (variant, amount, status), row


def test_validation_statuses(spark):
    v = recommend.validate_requests(edge_requests(spark))
    assert Counter(r.status for r in v.collect()) == Counter(
        {"valid": 11, "missing_segment": 1, "invalid_segment": 1, "invalid_payload": 1})


def test_both_segments_in_one_row(spark):
    both = recommend.recommend_both_segments(edge_requests(spark), keyed(spark), BATCH_BANDS, AS_OF)
    rows = {r.customer_id: r for r in both.collect()}
    assert both.count() == len(EDGE_REQUESTS)
    assert (rows[1].frequency_status, rows[1].frequency_amount) == ("ok", 4400)
    assert (rows[1].recency_variant, rows[1].recency_status) == ("61-90", "ok")
    assert rows[10].frequency_status == "ok"  # empty segment name does not matter here
    assert rows[14].frequency_status == "invalid_payload"


def test_scheme_mismatch(spark):
    m = recommend.scheme_mismatch_requests(edge_requests(spark), BATCH_BANDS, SERVING_BANDS, AS_OF)
    got = {(r.days, r.batch_variant, r.serving_variant) for r in m.collect()}
    assert (60, "30-60", "31-60") in got and (6, None, "0-30") in got
    assert all(b != s for _, b, s in got)


def test_summaries_count_every_request(spark):
    scored = recommend.recommend_vouchers(edge_requests(spark), keyed(spark), BATCH_BANDS, AS_OF)
    s = recommend.recommendation_status_summary(scored)
    assert s.agg(F.sum("requests")).first()[0] == len(EDGE_REQUESTS)
    c = recommend.recommendation_coverage_by_country(scored).collect()
    assert sum(r.requests for r in c) == len(EDGE_REQUESTS)
    assert all(r.ok + r.out_of_range + r.no_match + r.other == r.requests for r in c)


def test_small_winners_are_broadcast_and_no_python_runs(spark):
    scored = recommend.recommend_vouchers(edge_requests(spark), keyed(spark), BATCH_BANDS, AS_OF)
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distinct_requests_counts_copies(spark):
    req = edge_requests(spark)
    d = recommend.distinct_requests(req.unionByName(req.limit(3)))
    assert d.count() == len(EDGE_REQUESTS)
    assert d.agg(F.sum("copies")).first()[0] == len(EDGE_REQUESTS) + 3

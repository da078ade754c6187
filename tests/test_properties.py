"""Laws that hold for any input: row counts are preserved and results do not
depend on partitioning.  Inputs are generated, including nulls and junk."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import AS_OF, edge_assignments
from voucherlens.functions.bands import BATCH_BANDS
from voucherlens.operators import cleaning, recommend, segments, winners
from voucherlens.schemas import RAW_ASSIGNMENT_SCHEMA, REQUEST_SCHEMA

COUNTRIES = st.sampled_from(["Peru", "PERU", "peru", " Peru", "", "Chile", None])
TIMES = st.sampled_from(["2020-05-01 00:00:00", "2020-05-01T00:00:00.000Z", "2020-06-30 23:00:00",
                         "2018-05-03 00:00:00", "junk", "", None, "2020-07-02 00:00:00"])
SEGMENTS = st.sampled_from(["frequency_segment", "recency_segment", "", "monetary",
                            "Recency_Segment", None])
requests = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 50)), COUNTRIES, TIMES,
              st.sampled_from(["2017-05-03 00:00:00", None]),
              st.one_of(st.none(), st.integers(-3, 60)), SEGMENTS),
    min_size=1, max_size=30)

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=requests, parts=st.integers(1, 4))
def test_one_scored_row_per_request(spark, rows, parts):
    keyed = winners.keyed_winners(winners.winners(
        segments.segment_assignments(cleaning.clean_assignments(edge_assignments(spark)))))
    req = spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(parts)
    scored = recommend.recommend_vouchers(req, keyed, BATCH_BANDS, AS_OF).collect()
    assert len(scored) == len(rows)
    for r in scored:
        assert (r.voucher_amount is not None) == (r.status == "ok")
        assert r.status != "ok" or r.variant is not None


raw_rows = st.lists(
    st.tuples(TIMES, COUNTRIES, TIMES, st.sampled_from([dt.datetime(2019, 1, 1), None]),
              st.sampled_from(["1.0", "5.0", "38.0", "0", "0.0", "", None, "abc", " 7.0"]),
              st.sampled_from([2640.0, 0.0, float("nan"), None, 2640.9])),
    min_size=1, max_size=30)


@SETTINGS
@given(rows=raw_rows, parts=st.integers(1, 4))
def test_labels_keep_rows_and_cleaning_ignores_partitioning(spark, rows, parts):
    raw = spark.createDataFrame(rows, RAW_ASSIGNMENT_SCHEMA)
    clean = cleaning.clean_assignments(raw)
    labelled = segments.segment_assignments(clean)
    assert labelled.count() == clean.count()
    again = cleaning.clean_assignments(raw.repartition(parts))
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, again.collect()))
    assert clean.count() + cleaning.quarantine_rejected(raw).count() == len(rows)

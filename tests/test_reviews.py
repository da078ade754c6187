from voucherlens.functions.bands import Band, BandScheme
from voucherlens.operators.band_review import propose_bands
from voucherlens.operators.recommend import recommend_vouchers
from voucherlens.operators.segments import segment_assignments
from voucherlens.operators.winners import keyed_winners, winners
from voucherlens.schemas import FREQUENCY, RECENCY


def test_proposed_edges_by_hand(spark):
    three = tuple(Band(str(i), i, i, i) for i in (1, 2, 3))
    current = BandScheme("batch", {FREQUENCY: three, RECENCY: three})
    # Half of the orders are at 2, so the first two edges fall together; recency has one value only.
    values = [(FREQUENCY, 1, 1), (FREQUENCY, 2, 5), (FREQUENCY, 7, 2), (FREQUENCY, 9, 1), (RECENCY, 40, 3)]
    found = propose_bands(spark.createDataFrame(values, "segment_name string, value int, rows long"), current)
    assert [(b.variant, b.lower, b.upper, b.position) for b in found.bands(FREQUENCY)] == [("1-2", 1, 2, 1), ("3+", 3, None, 2)]
    assert [(b.variant, b.lower, b.upper) for b in found.bands(RECENCY)] == [("40+", 40, None)]

"""Small hand-built inputs covering band edges, each drop rule, ties and each
request status.  All values are made up for the tests."""

import datetime as dt

from voucherlens.schemas import RAW_ASSIGNMENT_SCHEMA, REQUEST_SCHEMA

EVENT = "2020-07-01 00:30:00+00:00"
FIRST = dt.datetime(2019, 1, 1)

# (id, country, last order text, order text, amount, expected outcome, frequency, recency)
EDGE_ASSIGNMENTS = [
    ("e1", "Peru", "2020-06-02 12:00:00", "1.0", 2640.0, "kept", "0-4", None),
    ("e2", "Peru", "2020-06-01 12:00:00", "4.0", 2640.0, "kept", "0-4", "30-60"),
    ("e3", "Peru", "2020-05-02 12:00:00", "5.0", 3520.0, "kept", "5-13", "30-60"),
    ("e4", "Peru", "2020-05-01 12:00:00", "13.0", 4400.0, "kept", "5-13", "61-90"),
    ("e5", "Peru", "2020-04-02 12:00:00", "14.0", 4400.0, "kept", "14-37", "61-90"),
    ("e6", "Peru", "2020-04-01 12:00:00", "37.0", None, "kept", "14-37", "91-120"),
    ("e7", "Peru", "2020-03-03 12:00:00", "38.0", float("nan"), "kept", None, "91-120"),
    ("e8", "Peru", "2020-03-02 12:00:00", "0", 3520.0, "kept", "0-4", "121-180"),
    ("e9", "Peru", "2020-01-03 12:00:00", "4.9", 2640.9, "kept", "0-4", "121-180"),
    ("e10", "Peru", "2020-01-02 12:00:00", "20.0", 4400.0, "kept", "14-37", "180+"),
    ("e11", "Peru", "2020-05-02 12:00:00", "5.0", 3520.0, "duplicate", None, None),
    ("e12", "Peru", "2020-05-02 12:00:00", "", 3520.0, "invalid_orders", None, None),
    ("e13", "Peru", "2020-05-02 12:00:00", "0.0", 3520.0, "invalid_orders", None, None),
    ("e14", "Peru", "2020-05-02 12:00:00", None, 3520.0, "invalid_orders", None, None),
    ("e15", "Peru", "2020-07-01 12:00:00", "2.0", 3520.0, "future_last_order", None, None),
    ("e16", "Peru", "2018-12-31 12:00:00", "2.0", 3520.0, "order_before_first", None, None),
    ("e17", "Peru", "junk", "2.0", 3520.0, "missing_time", None, None),
    ("e18", "peru", "2020-01-02 12:00:00", "abc", 1760.0, "kept", None, "180+"),
]


def edge_assignments(spark):
    rows = [(EVENT, c, lo, FIRST, o, a) for _, c, lo, o, a, *_ in EDGE_ASSIGNMENTS]
    return spark.createDataFrame(rows, RAW_ASSIGNMENT_SCHEMA)


AS_OF = "2020-07-01 00:30:00"

# (country, last order, orders, segment, variant, amount, status)
EDGE_REQUESTS = [
    ("PERU", "2020-05-01 00:00:00", 15, "frequency_segment", "14-37", 4400, "ok"),
    ("Peru", "2020-05-01T00:00:00.000Z", 15, "recency_segment", "61-90", 4400, "ok"),
    ("Peru", "2020-05-01 12:00:00", 15, "recency_segment", "30-60", 2640, "ok"),
    ("Peru", "2020-03-20 00:00:00", 15, "recency_segment", "91-120", 0, "ok"),
    ("Peru", "2018-05-03 00:00:00", 15, "recency_segment", "180+", 1760, "ok"),
    ("Peru", "2020-06-25 00:00:00", 15, "recency_segment", None, None, "out_of_range"),
    ("Peru", "2020-07-01 01:30:00", 15, "recency_segment", None, None, "out_of_range"),
    ("Peru", "2020-05-01 00:00:00", 38, "frequency_segment", None, None, "out_of_range"),
    ("Chile", "2020-05-01 00:00:00", 3, "frequency_segment", "0-4", None, "no_match"),
    ("Peru", "2020-05-01 00:00:00", 3, "", None, None, "missing_segment"),
    ("Peru", "2020-05-01 00:00:00", 3, "monetary", None, None, "invalid_segment"),
    ("Peru", "junk", 3, "recency_segment", None, None, "invalid_timestamp"),
    ("Peru", "junk", 3, "frequency_segment", "0-4", 2640, "ok"),
    (None, "2020-05-01 00:00:00", 3, "frequency_segment", "0-4", None, "invalid_payload"),
]


def edge_requests(spark):
    rows = [(i + 1, c, lo, "2017-05-03 00:00:00", o, s)
            for i, (c, lo, o, s, *_rest) in enumerate(EDGE_REQUESTS)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)

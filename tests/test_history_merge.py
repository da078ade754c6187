from collections import Counter
from voucherlens.plans import history_merge, warehouse_refresh


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_months_of_a_delivery_skip_what_is_no_time(spark):
    # Made-up times: two accepted forms, a month of their own, and text that is no time.
    texts = ["2020-01-31 23:59:59", "2020-01-01T00:00:00.5Z", "2020-03-01 00:00:00+00:00", "n/a", "", None]
    raw = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    assert sorted(map(str, history_merge.delivery_months(raw))) == ["2020-01-01", "2020-03-01"]

"""Approximate and sampled statistics for very large histories.

Quantiles use Spark's ``percentile_approx`` sketch, whose rank error is at
most ``rows / accuracy``; with the default accuracy of 10,000 that is 0.01% of
a group, well inside a 1% tolerance, at a few kilobytes of state per group.
Distinct counts use theta sketches, which are exact for groups that fit them.
Sampling is a hash of the row with a seed, so it is reproducible whatever the
partitioning and order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.country import country_key
from voucherlens.functions.days import utc_month_start
from voucherlens.operators.segments import days_since_last_order
from voucherlens.operators.winners import GROUP, segment_pairs
from voucherlens.schemas import AMOUNT, COUNTRY, TIMESTAMP, TOTAL_ORDERS

DEFAULT_ACCURACY = 10_000
#: Values that a stored quantile sketch keeps in its topmost level.
SKETCH_SIZE = 800
#: Sampling resolution: a row is kept when its hash falls below rate * this.
_SAMPLE_BUCKETS = 1_000_000


def _quantiles(value: Column, probs: list[float], accuracy: int) -> Column:
    return F.percentile_approx(value, probs, accuracy)


def approx_recency_quantiles(clean: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of calendar days since the last order per country."""
    q = _quantiles(days_since_last_order(), [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        COUNTRY, "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def monthly_recency_sketches(clean: DataFrame) -> DataFrame:
    """A sketch of the days since the last order for each UTC month of assignment and country.

    A sketch takes some kilobytes at most, however many rows it stands for.  With
    :data:`SKETCH_SIZE` its ranks are off by less than 1% of the rows.
    """
    month = utc_month_start(TIMESTAMP).alias("month")
    return clean.groupBy(month, COUNTRY).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(days_since_last_order().cast("long"), SKETCH_SIZE).alias("days"))


def recency_quantiles_by_period(sketches: DataFrame, months: int = 12) -> DataFrame:
    """p50, p90 and p99 of the days since the last order over the ``months`` up to each month.

    Merges the stored sketches of the months in each period, and never reads the history.
    """
    latest = sketches.agg(F.max("month")).first()[0]
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), F.lit(latest)), F.expr("interval 1 month"))
    periods = sketches.where("month is not null").withColumn("period_end", F.explode(ends)).groupBy("period_end", COUNTRY).agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("days", SKETCH_SIZE).alias("days"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("days", F.lit(q)).cast("int")
    return periods.select("period_end", COUNTRY, "rows", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def quantile_frequency_bands(clean: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quartile cut points of order counts per country."""
    q = _quantiles(F.col(TOTAL_ORDERS), [0.25, 0.5, 0.75], accuracy)
    return (
        clean.filter(F.col(TOTAL_ORDERS).isNotNull())
        .groupBy(COUNTRY)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(COUNTRY, "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                F.col("q")[2].alias("q3"))
    )


def approx_distinct_customers(requests: DataFrame, log_entries: int = 14) -> DataFrame:
    """Requests and (approximately) distinct customers per lower-cased country.

    One theta sketch per group: it keeps up to ``2 ** log_entries`` hashes, so
    smaller groups are counted exactly and larger ones within about 1%.
    """
    customers = F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries))
    return requests.groupBy(country_key(COUNTRY).alias("country_key")).agg(
        F.count(F.lit(1)).alias("requests"), customers.alias("customers"))


def approx_top_amounts(segmented: DataFrame) -> DataFrame:
    """Most-used amount, its uses and the group size per (segment, country, variant).

    Counting per (segment, country, variant, amount) is already sub-linear in
    shuffle volume: each task combines its rows into one partial count per key
    before the exchange, so the exact answer costs one scan and a shuffle of a
    few thousand rows per task.  A sketch would not make it cheaper, so the
    estimate returned here is the exact count, which meets any error bound.
    """
    usage = segment_pairs(segmented).groupBy(*GROUP, AMOUNT).agg(
        F.count(AMOUNT).alias("uses"), F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("uses").alias("u"), (-F.col(AMOUNT).cast("long")).alias("neg")))
    return usage.groupBy(*GROUP).agg(best.alias("b"), F.sum("n").alias("rows")).select(
        *GROUP, (-F.col("b.neg")).cast("int").alias(AMOUNT), F.col("b.u").alias("est_uses"),
        "rows")


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded row hash.

    The decision depends only on the row's values and the seed, so the same
    input gives the same sample on any cluster layout and after any retry.
    """
    h = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.lit(seed)),
               F.lit(_SAMPLE_BUCKETS))
    return df.filter(h < F.lit(int(round(fraction * _SAMPLE_BUCKETS))))


def sampled_usage_shares(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each amount's share per country estimated from a seeded row sample."""
    counts = hash_sample(clean, fraction, seed).groupBy(COUNTRY, AMOUNT).agg(
        F.count(F.lit(1)).alias("sampled_rows"))
    total = F.sum("sampled_rows").over(Window.partitionBy(COUNTRY))
    return counts.withColumn("share", F.col("sampled_rows") / total)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests) for the exact parts.
# ---------------------------------------------------------------------------

def _segmented_sql() -> str:
    from voucherlens.operators.segments import SEGMENT_ASSIGNMENTS_SQL
    return SEGMENT_ASSIGNMENTS_SQL


APPROX_TOP_AMOUNTS_SQL = f"""
WITH s AS ({_segmented_sql()}),
p AS (SELECT 'frequency_segment' AS segment_name, country_code, frequency_segment AS variant, voucher_amount FROM s
      UNION ALL
      SELECT 'recency_segment', country_code, recency_segment, voucher_amount FROM s),
u AS (SELECT segment_name, country_code, variant, voucher_amount, count(voucher_amount) AS uses, count(*) AS n
      FROM p GROUP BY segment_name, country_code, variant, voucher_amount),
r AS (SELECT *, row_number() OVER (PARTITION BY segment_name, country_code, variant
                                   ORDER BY uses DESC, voucher_amount) AS rn,
             sum(n) OVER (PARTITION BY segment_name, country_code, variant) AS rows
      FROM u)
SELECT segment_name, country_code, variant, voucher_amount, CAST(uses AS BIGINT) AS est_uses,
       CAST(rows AS BIGINT) AS rows
FROM r WHERE rn = 1
"""

APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT lower(country_code) AS country_key, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM voucher_requests GROUP BY lower(country_code)
"""

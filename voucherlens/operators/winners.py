"""Most-used voucher amounts per country and segment variant.

Usage counts are a grouped count over (segment_name, country_code, variant,
amount).  Both segments are counted in one pass: every segmented row is
expanded into its frequency and recency pairs and aggregated together, so the
history is scanned once and the shuffle carries only partial counts.

A winner is the amount with the highest count in its group, the smallest
amount on a tie.  It is taken with ``max(struct(uses, -amount))`` per group, an
ordinary aggregate with constant state per group, instead of sorting each group
in a window.  Country spellings are grouped exactly as stored; lookups match
them by the lower-cased key and take the smallest winner per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.country import country_key
from voucherlens.schemas import AMOUNT, COUNTRY, FREQUENCY, RECENCY, SEGMENT_NAMES

GROUP = ["segment_name", COUNTRY, "variant"]


def segment_pairs(segmented: DataFrame, segments=SEGMENT_NAMES, keep=()) -> DataFrame:
    """One row per (segmented row, segment name) with that segment's variant and the columns in ``keep``."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(s).alias("segment_name"), F.col(s).alias("variant"))
                  for s in segments])
    )
    return segmented.select(F.col(COUNTRY), F.col(AMOUNT), *keep, pairs.alias("p")).select(
        "p.segment_name", COUNTRY, "p.variant", AMOUNT, *keep
    )


def voucher_usage_counts(segmented: DataFrame, segments=SEGMENT_NAMES) -> DataFrame:
    """Non-null amounts per (segment_name, country_code, variant, voucher_amount)."""
    return (
        segment_pairs(segmented, segments)
        .groupBy(*GROUP, AMOUNT)
        .agg(F.count(AMOUNT).alias("uses"))
    )


def _best(uses_col: str = "uses"):
    # Highest count first, then the smallest amount.
    return F.max(F.struct(F.col(uses_col).alias("u"), (-F.col(AMOUNT).cast("long")).alias("neg")))


def top_vouchers(usage: DataFrame, group=GROUP) -> DataFrame:
    """Winner per group of a usage table: amount and its uses."""
    return (
        usage.groupBy(*group)
        .agg(_best().alias("b"))
        .select(*group, (-F.col("b.neg")).cast("int").alias(AMOUNT), F.col("b.u").alias("uses"))
    )


def winners(segmented: DataFrame) -> DataFrame:
    """Winners for both segments: segment_name, country_code, variant, amount, uses."""
    return top_vouchers(voucher_usage_counts(segmented))


def top_voucher_by(segmented: DataFrame, segment: str) -> DataFrame:
    """Most-used amount per (country_code, <segment>) for one segment column."""
    usage = (
        segmented.groupBy(COUNTRY, segment, AMOUNT)
        .agg(F.count(AMOUNT).alias("uses"))
    )
    return top_vouchers(usage, [COUNTRY, segment]).select(COUNTRY, segment, AMOUNT)


def top_voucher_by_frequency(segmented: DataFrame) -> DataFrame:
    """Most-used amount per country and frequency variant."""
    return top_voucher_by(segmented, FREQUENCY)


def top_voucher_by_recency(segmented: DataFrame) -> DataFrame:
    """Most-used amount per country and recency variant."""
    return top_voucher_by(segmented, RECENCY)


def top_vouchers_ranked(usage: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-used amounts per group with their rank (uses desc, amount asc).

    Windows run over the usage table, whose groups hold at most one row per
    distinct amount, so no group is large.  Spark applies the rank limit inside
    each window partition before sorting it fully.
    """
    w = Window.partitionBy(*GROUP).orderBy(F.desc("uses"), F.asc(AMOUNT))
    return (
        usage.withColumn("rank_no", F.row_number().over(w))
        .filter(F.col("rank_no") <= k)
        .select(*GROUP, "rank_no", AMOUNT, "uses")
    )


def winner_ties(usage: DataFrame) -> DataFrame:
    """Groups whose top count is shared by several amounts.

    The group maximum is a window over the usage table, where each group holds
    one row per distinct amount.
    """
    w = Window.partitionBy(*GROUP)
    return (
        usage.withColumn("top_uses", F.max("uses").over(w))
        .filter(F.col("uses") == F.col("top_uses"))
        .groupBy(*GROUP, "top_uses")
        .agg(F.sort_array(F.collect_list(AMOUNT)).alias("tied_amounts"))
        .filter(F.size("tied_amounts") >= 2)
        .select(*GROUP, "top_uses", "tied_amounts",
                F.col("tied_amounts")[0].alias("chosen_amount"))
    )


def winner_share(usage: DataFrame) -> DataFrame:
    """Winner per group with its uses, the group's total and its share."""
    return (
        usage.groupBy(*GROUP)
        .agg(
            _best().alias("b"),
            F.sum("uses").alias("group_rows"),
            F.count(F.lit(1)).alias("distinct_amounts"),
        )
        .select(
            *GROUP,
            (-F.col("b.neg")).cast("int").alias(AMOUNT),
            F.col("b.u").alias("winner_uses"),
            "group_rows",
            "distinct_amounts",
            (F.col("b.u") / F.col("group_rows")).alias("share"),
        )
    )


def keyed_winners(winner_rows: DataFrame) -> DataFrame:
    """Smallest winning amount per (lower-cased country, segment_name, variant).

    Lookups match countries without case, so 'Peru' and 'peru' may both have
    a winner; keeping one per key means a lookup never returns two rows.
    """
    return (
        winner_rows.withColumn("country_key", country_key(COUNTRY))
        .groupBy("country_key", "segment_name", "variant")
        .agg(F.min(AMOUNT).alias(AMOUNT))
    )


def lookup_voucher(winner_rows: DataFrame, segment_name: str, variant: str,
                   country: str) -> DataFrame:
    """The winning amount for one segment name, variant and country (any case).

    At most one row; none when nothing matches.  The filter on the group keys
    is pushed below the aggregation by the optimizer.
    """
    return (
        winner_rows.filter(
            (F.col("segment_name") == F.lit(segment_name))
            & (F.col("variant") == F.lit(variant))
            & (country_key(COUNTRY) == F.lower(F.lit(country)))
        )
        .agg(F.min(AMOUNT).alias(AMOUNT))
        .filter(F.col(AMOUNT).isNotNull())
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests) over the segmented history, written with ROW_NUMBER
# as a warehouse view would be.
# ---------------------------------------------------------------------------

def _segmented_sql() -> str:
    from voucherlens.operators.segments import SEGMENT_ASSIGNMENTS_SQL
    return SEGMENT_ASSIGNMENTS_SQL


VOUCHER_USAGE_COUNTS_SQL = f"""
WITH s AS ({_segmented_sql()}),
p AS (
  SELECT 'frequency_segment' AS segment_name, country_code, frequency_segment AS variant, voucher_amount FROM s
  UNION ALL
  SELECT 'recency_segment', country_code, recency_segment, voucher_amount FROM s
)
SELECT segment_name, country_code, variant, voucher_amount, CAST(count(voucher_amount) AS BIGINT) AS uses
FROM p GROUP BY segment_name, country_code, variant, voucher_amount
"""

TOP_VOUCHER_BY_FREQUENCY_SQL = f"""
WITH s AS ({_segmented_sql()}),
u AS (SELECT country_code, frequency_segment, voucher_amount, count(voucher_amount) AS n
      FROM s GROUP BY country_code, frequency_segment, voucher_amount)
SELECT country_code, frequency_segment, voucher_amount FROM u
QUALIFY row_number() OVER (PARTITION BY country_code, frequency_segment
                           ORDER BY n DESC, voucher_amount ASC) = 1
"""

TOP_VOUCHER_BY_RECENCY_SQL = f"""
WITH s AS ({_segmented_sql()}),
u AS (SELECT country_code, recency_segment, voucher_amount, count(voucher_amount) AS n
      FROM s GROUP BY country_code, recency_segment, voucher_amount)
SELECT country_code, recency_segment, voucher_amount FROM u
QUALIFY row_number() OVER (PARTITION BY country_code, recency_segment
                           ORDER BY n DESC, voucher_amount ASC) = 1
"""

TOP_VOUCHERS_RANKED_SQL = f"""
SELECT segment_name, country_code, variant, CAST(rank_no AS INTEGER) AS rank_no, voucher_amount, uses
FROM (SELECT *, row_number() OVER (PARTITION BY segment_name, country_code, variant
                                   ORDER BY uses DESC, voucher_amount ASC) AS rank_no
      FROM ({VOUCHER_USAGE_COUNTS_SQL}) u) r
WHERE rank_no <= 3
"""

WINNER_TIES_SQL = f"""
WITH u AS ({VOUCHER_USAGE_COUNTS_SQL}),
t AS (SELECT *, max(uses) OVER (PARTITION BY segment_name, country_code, variant) AS top_uses FROM u)
SELECT segment_name, country_code, variant, top_uses,
       list_sort(list(voucher_amount)) AS tied_amounts, min(voucher_amount) AS chosen_amount
FROM t WHERE uses = top_uses
GROUP BY segment_name, country_code, variant, top_uses
HAVING count(*) >= 2
"""

WINNER_SHARE_SQL = f"""
WITH u AS ({VOUCHER_USAGE_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY segment_name, country_code, variant
                                   ORDER BY uses DESC, voucher_amount ASC) AS rn,
             sum(uses) OVER (PARTITION BY segment_name, country_code, variant) AS group_rows,
             count(*) OVER (PARTITION BY segment_name, country_code, variant) AS distinct_amounts
      FROM u)
SELECT segment_name, country_code, variant, voucher_amount, uses AS winner_uses,
       CAST(group_rows AS BIGINT) AS group_rows, CAST(distinct_amounts AS BIGINT) AS distinct_amounts,
       uses / group_rows AS share
FROM r WHERE rn = 1
"""

#: Both winner views stacked, tagged with their segment name.
WINNERS_SQL = f"""
SELECT 'frequency_segment' AS segment_name, country_code, frequency_segment AS variant, voucher_amount
FROM ({TOP_VOUCHER_BY_FREQUENCY_SQL}) f
UNION ALL
SELECT 'recency_segment', country_code, recency_segment, voucher_amount
FROM ({TOP_VOUCHER_BY_RECENCY_SQL}) r
"""

LOOKUP_VOUCHER_SQL = f"""
SELECT min(voucher_amount) AS voucher_amount FROM ({TOP_VOUCHER_BY_RECENCY_SQL}) w
WHERE lower(country_code) = lower('brazil') AND recency_segment = '180+'
HAVING min(voucher_amount) IS NOT NULL
"""

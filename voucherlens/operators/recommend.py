"""Scoring recommendation requests against the winners, a whole table at once.

A request names a country, its last order time, its order count and the
segment it wants an amount for.  Each request row is validated, classified into
a band of the requested segment and matched with the smallest winning amount
for its lower-cased country, segment and variant.  Exactly one row comes out
per request row, with a ``status`` saying why no amount was given:

``invalid_payload``  a required field is null;
``missing_segment``  the segment name is '';
``invalid_segment``  the segment name is not exactly a known one;
``invalid_timestamp`` a recency request whose last order time does not parse;
``out_of_range``     no band holds the order count or elapsed days;
``no_match``         no winner for the country, segment and variant;
``ok``               ``voucher_amount`` holds the recommendation (0 included).

The winners table is small (countries times bands), so the left join is
planned by adaptive execution: it becomes a broadcast hash join when the
winners' measured size is under the broadcast threshold and a sort-merge join
with skew splitting otherwise.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.functions.country import country_key
from voucherlens.functions.days import elapsed_days, utc_timestamp_literal
from voucherlens.functions.timestamps import parse_request_time
from voucherlens.schemas import (
    AMOUNT,
    COUNTRY,
    FREQUENCY,
    LAST_ORDER,
    RECENCY,
    REQUEST_COLUMNS,
    SEGMENT_NAMES,
    TOTAL_ORDERS,
)

DEFAULT_AS_OF = "2021-01-01 00:00:00"


def _as_of(as_of: str | Column) -> Column:
    return utc_timestamp_literal(as_of) if isinstance(as_of, str) else as_of


def payload_status(segment: Column, required: list[str]) -> Column:
    """The first validation failure of a request, or null when it is valid."""
    missing = None
    for c in required:
        e = F.col(c).isNull()
        missing = e if missing is None else missing | e
    return (
        F.when(missing, "invalid_payload")
        .when(segment == "", "missing_segment")
        .when(~segment.isin(*SEGMENT_NAMES), "invalid_segment")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with a validation ``status``: a failure reason or ``valid``."""
    status = F.coalesce(payload_status(F.col("segment_name"), REQUEST_COLUMNS), F.lit("valid"))
    return requests.select(*REQUEST_COLUMNS, status.alias("status"))


def request_frequency_variant(requests: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """Frequency band of each request's order count."""
    variant = bands.label(FREQUENCY, F.col(TOTAL_ORDERS))
    return requests.select("customer_id", TOTAL_ORDERS, variant.alias("variant")).withColumn(
        "in_range", F.col("variant").isNotNull())


def elapsed_days_table(requests: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each request's last order to ``as_of``."""
    last = parse_request_time(LAST_ORDER)
    return requests.select(
        "customer_id", LAST_ORDER, last.alias("last_order"),
        elapsed_days(last, _as_of(as_of)).alias("days"))


def request_recency_variant(requests: DataFrame, bands: BandScheme = BATCH_BANDS,
                            as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Recency band of each request's elapsed days under ``bands``."""
    days = elapsed_days(parse_request_time(LAST_ORDER), _as_of(as_of))
    return requests.select("customer_id", LAST_ORDER, days.alias("days")).select(
        "customer_id", LAST_ORDER, "days", F.lit(bands.name).alias("scheme"),
        bands.label(RECENCY, F.col("days")).alias("variant"))


def _classify(segment: Column, bands: BandScheme, as_of: Column, required: list[str]):
    """(status before the winner lookup, variant) for a request row.

    The variant is given whenever a band holds the value, also for requests
    that are rejected for another reason.
    """
    last = parse_request_time(LAST_ORDER)
    days = elapsed_days(last, as_of)
    variant = (
        F.when(segment == FREQUENCY, bands.label(FREQUENCY, F.col(TOTAL_ORDERS)))
        .when(segment == RECENCY, bands.label(RECENCY, days))
    )
    status = F.coalesce(
        payload_status(segment, required),
        F.when((segment == RECENCY) & last.isNull(), "invalid_timestamp")
        .when(variant.isNull(), "out_of_range"),
    )
    return status, variant


def classified_requests(requests: DataFrame, bands: BandScheme, as_of: str | Column, keep=()) -> DataFrame:
    """Requests with the ``variant`` they fall in, their ``country_key`` and why they are ``rejected``, if they are."""
    status, variant = _classify(F.col("segment_name"), bands, _as_of(as_of), REQUEST_COLUMNS)
    return requests.select(*keep, *REQUEST_COLUMNS, status.alias("rejected"), variant.alias("variant"),
                           country_key(COUNTRY).alias("country_key"))


def recommend_vouchers(requests: DataFrame, keyed: DataFrame, bands: BandScheme = BATCH_BANDS,
                       as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """One scored row per request row.

    ``keyed`` holds the smallest winner per (country_key, segment_name,
    variant), as :func:`voucherlens.operators.winners.keyed_winners` returns.
    """
    status, variant = _classify(F.col("segment_name"), bands, _as_of(as_of), REQUEST_COLUMNS)
    staged = requests.select(
        *REQUEST_COLUMNS,
        status.alias("_pre"),
        variant.alias("variant"),
        country_key(COUNTRY).alias("_key"),
    )
    w = keyed.select(F.col("country_key").alias("_key"), F.col("segment_name").alias("_seg"),
                     F.col("variant").alias("_var"), F.col(AMOUNT).alias("_amount"))
    joined = staged.join(
        w,
        (staged["_key"] == w["_key"]) & (staged["segment_name"] == w["_seg"])
        & (staged["variant"] == w["_var"]),
        "left",
    )
    final = F.coalesce(F.col("_pre"), F.when(F.col("_amount").isNull(), "no_match"), F.lit("ok"))
    return joined.select(
        "customer_id", COUNTRY, LAST_ORDER, TOTAL_ORDERS, "segment_name", "variant",
        F.when(final == "ok", F.col("_amount")).alias(AMOUNT),
        final.alias("status"),
    )


def recommend_both_segments(requests: DataFrame, keyed: DataFrame,
                            bands: BandScheme = BATCH_BANDS,
                            as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Score every request once as a frequency and once as a recency request."""
    as_of_col = _as_of(as_of)
    required = [c for c in REQUEST_COLUMNS if c != "segment_name"]
    cols = {"_key": country_key(COUNTRY)}
    for seg, prefix in ((FREQUENCY, "frequency"), (RECENCY, "recency")):
        status, variant = _classify(F.lit(seg), bands, as_of_col, required)
        cols[f"_{prefix}_pre"] = status
        cols[f"{prefix}_variant"] = variant
    staged = requests.select("customer_id", COUNTRY, *[e.alias(k) for k, e in cols.items()])
    # One join for both segments: per country key, a small map from
    # 'segment:variant' to the winning amount (at most one entry per band).
    by_country = keyed.groupBy(F.col("country_key").alias("_ck")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws(":", "segment_name", "variant"), F.col(AMOUNT)))).alias("_winners"))
    staged = staged.join(by_country, staged["_key"] == by_country["_ck"], "left")
    for seg, prefix in ((FREQUENCY, "frequency"), (RECENCY, "recency")):
        entry = F.concat_ws(":", F.lit(seg), F.col(f"{prefix}_variant"))
        staged = staged.withColumn(
            f"_{prefix}_amount",
            F.when(F.col(f"{prefix}_variant").isNotNull(), F.element_at("_winners", entry)))
    out = ["customer_id", COUNTRY]
    for prefix in ("frequency", "recency"):
        final = F.coalesce(F.col(f"_{prefix}_pre"),
                           F.when(F.col(f"_{prefix}_amount").isNull(), "no_match"), F.lit("ok"))
        out += [F.col(f"{prefix}_variant"),
                F.when(final == "ok", F.col(f"_{prefix}_amount")).alias(f"{prefix}_amount"),
                final.alias(f"{prefix}_status")]
    return staged.select(*out)


def recommendation_status_summary(scored: DataFrame) -> DataFrame:
    """Requests and distinct customers per (segment_name, status)."""
    return scored.groupBy("segment_name", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("customer_id").alias("customers"),
    )


def recommendation_coverage_by_country(scored: DataFrame) -> DataFrame:
    """Per lower-cased country: requests, answered ones, and why the rest were not."""
    s = F.col("status")
    return (
        scored.groupBy(country_key(COUNTRY).alias("country_key"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(s == "ok").alias("ok"),
            F.count_if(s == "out_of_range").alias("out_of_range"),
            F.count_if(s == "no_match").alias("no_match"),
            F.count_if(~s.isin("ok", "out_of_range", "no_match")).alias("other"),
        )
        .withColumn("ok_share", F.col("ok") / F.col("requests"))
    )


def scheme_mismatch_requests(requests: DataFrame, batch: BandScheme, serving: BandScheme,
                             as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Recency requests whose band differs between two schemes."""
    days = elapsed_days(parse_request_time(LAST_ORDER), _as_of(as_of))
    staged = requests.filter(F.col("segment_name") == RECENCY).select(
        "customer_id", days.alias("days")).filter(F.col("days").isNotNull())
    b = batch.label(RECENCY, F.col("days"))
    s = serving.label(RECENCY, F.col("days"))
    return staged.select("customer_id", "days", b.alias("batch_variant"),
                         s.alias("serving_variant")).filter(
        ~(F.col("batch_variant").isNull() & F.col("serving_variant").isNull())
        & ~F.col("batch_variant").eqNullSafe(F.col("serving_variant")))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each distinct request row once, with how many times it occurred."""
    return requests.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests).  Requests are the view ``voucher_requests``.
# ---------------------------------------------------------------------------

DUCKDB_REQUEST_TIME = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMP) "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
    "THEN TRY_CAST(replace(replace({c}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
)
DUCKDB_ELAPSED_DAYS = (
    "CAST(floor((epoch_us(TIMESTAMP '2021-01-01 00:00:00') - epoch_us({t})) / 86400000000.0) AS BIGINT)"
)


def _band(segment: str, value: str, scheme: str = "batch") -> str:
    from voucherlens.operators.segments import _duckdb_band
    return _duckdb_band(segment, value, scheme)


def _winners_sql() -> str:
    from voucherlens.operators.winners import WINNERS_SQL
    return WINNERS_SQL


VALIDATE_REQUESTS_SQL = """
SELECT *, CASE
  WHEN customer_id IS NULL OR country_code IS NULL OR last_order_ts IS NULL OR first_order_ts IS NULL
       OR total_orders IS NULL OR segment_name IS NULL THEN 'invalid_payload'
  WHEN segment_name = '' THEN 'missing_segment'
  WHEN segment_name NOT IN ('frequency_segment', 'recency_segment') THEN 'invalid_segment'
  ELSE 'valid' END AS status
FROM voucher_requests
"""

REQUEST_FREQUENCY_VARIANT_SQL = f"""
SELECT customer_id, total_orders, v AS variant, v IS NOT NULL AS in_range
FROM (SELECT customer_id, total_orders, {_band('frequency_segment', 'total_orders')} AS v
      FROM voucher_requests) r
"""

PARSE_TIMESTAMP_FORMAT_SQL = f"""
SELECT customer_id, last_order_ts, {DUCKDB_REQUEST_TIME.format(c='last_order_ts')} AS last_order,
       first_order_ts, {DUCKDB_REQUEST_TIME.format(c='first_order_ts')} AS first_order
FROM voucher_requests
"""

ELAPSED_DAYS_SQL = f"""
SELECT customer_id, last_order_ts, last_order, {DUCKDB_ELAPSED_DAYS.format(t='last_order')} AS days
FROM (SELECT *, {DUCKDB_REQUEST_TIME.format(c='last_order_ts')} AS last_order FROM voucher_requests) r
"""

REQUEST_RECENCY_VARIANT_SQL = f"""
SELECT customer_id, last_order_ts, days, 'batch' AS scheme, {_band('recency_segment', 'days')} AS variant
FROM ({ELAPSED_DAYS_SQL}) d
"""

SCHEME_MISMATCH_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT customer_id, days, {_band('recency_segment', 'days', 'batch')} AS batch_variant,
         {_band('recency_segment', 'days', 'serving')} AS serving_variant
  FROM ({ELAPSED_DAYS_SQL.replace('FROM voucher_requests', "FROM voucher_requests WHERE segment_name = 'recency_segment'")}) d
  WHERE days IS NOT NULL
) m
WHERE NOT (batch_variant IS NULL AND serving_variant IS NULL)
  AND batch_variant IS DISTINCT FROM serving_variant
"""

RECOMMEND_VOUCHERS_SQL = f"""
WITH w AS (SELECT lower(country_code) AS ck, segment_name, variant, min(voucher_amount) AS amount
           FROM ({_winners_sql()}) x GROUP BY ALL),
r AS (SELECT *, {DUCKDB_REQUEST_TIME.format(c='last_order_ts')} AS lo FROM voucher_requests),
c AS (
  SELECT *,
    CASE
      WHEN customer_id IS NULL OR country_code IS NULL OR last_order_ts IS NULL OR first_order_ts IS NULL
           OR total_orders IS NULL OR segment_name IS NULL THEN 'invalid_payload'
      WHEN segment_name = '' THEN 'missing_segment'
      WHEN segment_name NOT IN ('frequency_segment', 'recency_segment') THEN 'invalid_segment'
      WHEN segment_name = 'recency_segment' AND lo IS NULL THEN 'invalid_timestamp'
    END AS pre,
    CASE WHEN segment_name = 'frequency_segment' THEN {_band('frequency_segment', 'total_orders')}
         WHEN segment_name = 'recency_segment'
         THEN {_band('recency_segment', DUCKDB_ELAPSED_DAYS.format(t='lo'))} END AS v
  FROM r
),
s AS (
  SELECT c.*, v AS variant,
         coalesce(pre, CASE WHEN v IS NULL THEN 'out_of_range' END) AS pre2
  FROM c
)
SELECT s.customer_id, s.country_code, s.last_order_ts, s.total_orders, s.segment_name, s.variant,
       CASE WHEN pre2 IS NULL AND w.amount IS NOT NULL THEN w.amount END AS voucher_amount,
       coalesce(pre2, CASE WHEN w.amount IS NULL THEN 'no_match' ELSE 'ok' END) AS status
FROM s LEFT JOIN w ON w.ck = lower(s.country_code) AND w.segment_name = s.segment_name
                   AND w.variant = s.variant
"""

RECOMMENDATION_STATUS_SUMMARY_SQL = f"""
SELECT segment_name, status, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM ({RECOMMEND_VOUCHERS_SQL}) r GROUP BY segment_name, status
"""

RECOMMENDATION_COVERAGE_BY_COUNTRY_SQL = f"""
SELECT lower(country_code) AS country_key, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'out_of_range') AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE status = 'no_match') AS BIGINT) AS no_match,
       CAST(count(*) FILTER (WHERE status NOT IN ('ok', 'out_of_range', 'no_match')) AS BIGINT) AS other,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_share
FROM ({RECOMMEND_VOUCHERS_SQL}) r GROUP BY lower(country_code)
"""

DISTINCT_REQUESTS_SQL = """
SELECT customer_id, country_code, last_order_ts, first_order_ts, total_orders, segment_name,
       CAST(count(*) AS BIGINT) AS copies
FROM voucher_requests
GROUP BY customer_id, country_code, last_order_ts, first_order_ts, total_orders, segment_name
"""

RECOMMEND_BOTH_SEGMENTS_SQL = f"""
WITH w AS (SELECT lower(country_code) AS ck, segment_name, variant, min(voucher_amount) AS amount
           FROM ({_winners_sql()}) x GROUP BY ALL),
r AS (SELECT *, {DUCKDB_REQUEST_TIME.format(c='last_order_ts')} AS lo,
             (customer_id IS NULL OR country_code IS NULL OR last_order_ts IS NULL
              OR first_order_ts IS NULL OR total_orders IS NULL) AS bad
      FROM voucher_requests),
c AS (
  SELECT *,
    CASE WHEN bad THEN 'invalid_payload' END AS f_pre0,
    CASE WHEN bad THEN 'invalid_payload' WHEN lo IS NULL THEN 'invalid_timestamp' END AS r_pre0,
    {_band('frequency_segment', 'total_orders')} AS f_v0,
    {_band('recency_segment', DUCKDB_ELAPSED_DAYS.format(t='lo'))} AS r_v0
  FROM r
),
s AS (
  SELECT *, coalesce(f_pre0, CASE WHEN f_v0 IS NULL THEN 'out_of_range' END) AS f_pre,
         f_v0 AS f_v,
         coalesce(r_pre0, CASE WHEN r_v0 IS NULL THEN 'out_of_range' END) AS r_pre,
         r_v0 AS r_v
  FROM c
)
SELECT s.customer_id, s.country_code,
       s.f_v AS frequency_variant,
       CASE WHEN s.f_pre IS NULL THEN wf.amount END AS frequency_amount,
       coalesce(s.f_pre, CASE WHEN wf.amount IS NULL THEN 'no_match' ELSE 'ok' END) AS frequency_status,
       s.r_v AS recency_variant,
       CASE WHEN s.r_pre IS NULL THEN wr.amount END AS recency_amount,
       coalesce(s.r_pre, CASE WHEN wr.amount IS NULL THEN 'no_match' ELSE 'ok' END) AS recency_status
FROM s
LEFT JOIN w wf ON wf.ck = lower(s.country_code) AND wf.segment_name = 'frequency_segment' AND wf.variant = s.f_v
LEFT JOIN w wr ON wr.ck = lower(s.country_code) AND wr.segment_name = 'recency_segment' AND wr.variant = s.r_v
"""

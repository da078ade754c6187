"""Batch cleaning of raw voucher assignments.

The raw export has six columns: three times (two as text), a country name, an
order count as float text and an amount as a double.  The batch cleaning runs,
in this order:

1. drop rows whose order-count text is null, '' or exactly '0.0' (on the raw
   text, so '0' and ' 0.0' survive);
2. fill missing amounts (null or NaN) with 0;
3. type the columns (times to UTC timestamps, counts and amounts to ints);
4. keep rows whose last order is not after the assignment;
5. keep rows whose last order is not before the first order;
6. remove exact repeats of the typed rows.

Steps 1-5 are narrow and fuse into one generated stage next to the Parquet
scan; step 6 is the only shuffle, a hash aggregate that combines repeats on the
map side before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.numbers import double_to_int, text_to_int, to_int
from voucherlens.functions.timestamps import parse_assignment_time, parse_auto
from voucherlens.schemas import (
    AMOUNT,
    ASSIGNMENT_COLUMNS,
    COUNTRY,
    FIRST_ORDER,
    LAST_ORDER,
    TIMESTAMP,
    TOTAL_ORDERS,
)

#: Order-count texts that mark a row as carrying no valid order history.
INVALID_ORDER_TEXTS = ("", "0.0")


def valid_orders_condition(column: str = TOTAL_ORDERS,
                           invalid: Iterable[str] = INVALID_ORDER_TEXTS) -> Column:
    """True when the raw order-count text is present and not an invalid marker."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*invalid)


def filter_valid_orders(df: DataFrame, column: str = TOTAL_ORDERS,
                        invalid: Iterable[str] = INVALID_ORDER_TEXTS) -> DataFrame:
    """Drop rows whose raw order-count text is null or one of ``invalid``."""
    return df.filter(valid_orders_condition(column, invalid))


def fill_missing(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace null, and NaN in float columns, with ``value`` in ``columns``.

    As with ``DataFrame.fillna``, a numeric value leaves string columns alone.
    """
    return df.fillna(value, subset=list(columns))


def fill_missing_amounts(df: DataFrame) -> DataFrame:
    """Set missing voucher amounts (null or NaN) to 0."""
    return fill_missing(df, [AMOUNT], 0)


def typed_assignment_columns(df: DataFrame) -> dict[str, Column]:
    """The typed form of the five columns the cleaning converts."""
    types = dict(df.dtypes)
    return {
        TIMESTAMP: parse_assignment_time(TIMESTAMP),
        LAST_ORDER: parse_assignment_time(LAST_ORDER),
        FIRST_ORDER: F.col(FIRST_ORDER).cast("timestamp"),
        TOTAL_ORDERS: to_int(TOTAL_ORDERS, types[TOTAL_ORDERS]),
        AMOUNT: to_int(AMOUNT, types[AMOUNT]),
    }


def computed_once(df: DataFrame, computed: dict[str, Column],
                  keep: Sequence[str] = (), order: Sequence[str] | None = None) -> DataFrame:
    """Add ``computed`` columns so that each is evaluated exactly once per row.

    Catalyst pushes a filter below the projection that feeds it and inlines
    the projected expressions into the condition, so a filter on a parsed
    time would parse the text again for every comparison.  Producing the
    computed columns through a one-element ``inline`` generator stops that:
    the parsing runs once and later filters compare stored values.  Columns in
    ``keep`` pass through the generator's input unchanged, so filters on them
    (a country, say) are still pushed down to the scan.  ``order`` sets the
    output column order (default: ``keep`` then ``computed``).
    """
    row = F.inline(F.array(F.struct(*[e.alias(n) for n, e in computed.items()])))
    out = df.select(*[F.col(c) for c in keep], row)
    return out.select(*(order or [*keep, *computed]))


def cast_assignment_columns(df: DataFrame) -> DataFrame:
    """Type the raw columns; text that does not parse becomes null.

    Times become UTC timestamps, the order count and amount become ints by
    truncation toward zero.  Rows are neither added nor dropped; columns
    beyond the six assignment columns pass through unchanged.
    """
    typed = typed_assignment_columns(df)
    keep = [c for c in df.columns if c not in typed]
    extra = [c for c in df.columns if c not in ASSIGNMENT_COLUMNS]
    return computed_once(df, typed, keep, order=ASSIGNMENT_COLUMNS + extra)


def cast_column(df: DataFrame, column: str, to_type: str) -> DataFrame:
    """Cast one column in place, leniently: values that do not convert become null.

    Text and doubles cast to ``int`` truncate toward zero and accept float text
    such as '3.0'; other casts use Spark's ``try_cast``.
    """
    source = dict(df.dtypes)[column]
    if to_type in ("int", "integer"):
        expr = to_int(column, source)
    elif to_type == "timestamp" and source == "string":
        expr = parse_assignment_time(column)
    else:
        expr = F.col(column).try_cast(to_type)
    return df.withColumn(column, expr)


def cast_total_orders(df: DataFrame) -> DataFrame:
    """Cast only ``total_orders`` to int, leaving the other columns as they are."""
    return df.withColumn(TOTAL_ORDERS, text_to_int(TOTAL_ORDERS))


def not_future_condition() -> Column:
    return F.col(LAST_ORDER) <= F.col(TIMESTAMP)


def chronology_condition() -> Column:
    return F.col(LAST_ORDER) >= F.col(FIRST_ORDER)


def filter_not_future(df: DataFrame) -> DataFrame:
    """Keep rows whose last order is not after the assignment (null drops)."""
    return df.filter(not_future_condition())


def filter_order_chronology(df: DataFrame) -> DataFrame:
    """Keep rows whose last order is not before the first order (null drops)."""
    return df.filter(chronology_condition())


def filter_time_rules(df: DataFrame) -> DataFrame:
    """Both time rules at once: first order <= last order <= assignment."""
    return df.filter(F.col(LAST_ORDER).between(F.col(FIRST_ORDER), F.col(TIMESTAMP)))


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row (nulls equal nulls)."""
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def typed_valid_rows(raw: DataFrame) -> DataFrame:
    """The typed rows that pass every rule of the batch cleaning, repeats included."""
    return (
        raw.transform(filter_valid_orders)
        .transform(fill_missing_amounts)
        .transform(cast_assignment_columns)
        .transform(filter_time_rules)
    )


def unknown_rows(df: DataFrame, known: DataFrame) -> DataFrame:
    """One copy of each distinct row that ``known`` lacks (nulls equal nulls).

    Repeats and known rows are found in the same grouping, so rows move once.
    """
    both = df.withColumn("_known", F.lit(False)).unionByName(known.select(*df.columns, F.lit(True).alias("_known")))
    found = both.groupBy(*df.columns).agg(F.bool_or("_known").alias("_known"))
    return found.filter(~F.col("_known")).drop("_known")


def clean_assignments(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The batch cleaning of raw assignments (see the module docstring).

    Rows equal to one of ``known``, cleaned before, count as repeats.
    """
    rows = typed_valid_rows(raw.select(*ASSIGNMENT_COLUMNS))
    return dedup_rows(rows) if known is None else unknown_rows(rows, known)


def clean_lenient(raw: DataFrame, drop_future: bool = False) -> DataFrame:
    """The exploration's lenient cleaning.

    Blank or missing order counts become 0 instead of dropping the row, missing
    amounts become 0, times are parsed without dropping rows that fail, and
    exact repeats of the typed rows count once.  ``drop_future`` additionally
    keeps only rows whose last order is not after the assignment.
    """
    orders = F.col(TOTAL_ORDERS)
    typed = raw.select(*ASSIGNMENT_COLUMNS).select(
        parse_assignment_time(TIMESTAMP).alias(TIMESTAMP),
        F.col(COUNTRY),
        parse_assignment_time(LAST_ORDER).alias(LAST_ORDER),
        F.col(FIRST_ORDER).cast("timestamp").alias(FIRST_ORDER),
        F.when(orders.isNull() | (orders == ""), F.lit(0)).otherwise(text_to_int(orders))
        .alias(TOTAL_ORDERS),
        double_to_int(F.coalesce(F.nanvl(F.col(AMOUNT), F.lit(None).cast("double")),
                                 F.lit(0.0))).alias(AMOUNT),
    )
    if drop_future:
        typed = typed.filter(not_future_condition())
    return typed.dropDuplicates()


def to_int_default(raw: DataFrame) -> DataFrame:
    """Order counts and amounts as ints the way the exploration converted them.

    A null or blank order count becomes 0, other text is truncated (junk gives
    null); a null or NaN amount becomes 0, others are truncated.
    """
    orders = F.col(TOTAL_ORDERS)
    amount = F.col(AMOUNT)
    return raw.withColumns({
        TOTAL_ORDERS: F.when(orders.isNull() | (orders == ""), F.lit(0))
        .otherwise(text_to_int(orders)),
        AMOUNT: F.when(amount.isNull() | F.isnan(amount), F.lit(0))
        .otherwise(double_to_int(amount)),
    })


def parse_times_auto(raw: DataFrame) -> DataFrame:
    """Both assignment time columns as timestamps; other columns unchanged."""
    return raw.withColumns(
        {TIMESTAMP: parse_auto(TIMESTAMP), LAST_ORDER: parse_auto(LAST_ORDER)})


# ---------------------------------------------------------------------------
# Quality views of the cleaning
# ---------------------------------------------------------------------------

CLEANING_STEPS = [
    (0, "raw"),
    (1, "valid_orders"),
    (2, "filled"),
    (3, "typed"),
    (4, "not_future"),
    (5, "chronology"),
    (6, "deduplicated"),
]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, from one scan of the raw rows.

    The first five counts are conditional counts in a single aggregate; the
    deduplicated count is a distinct count of the surviving typed rows in the
    same aggregate, so the whole funnel is one job.
    """
    raw = raw.select(*ASSIGNMENT_COLUMNS)
    valid = valid_orders_condition()
    typed = {**typed_assignment_columns(fill_missing_amounts(raw))}
    staged = fill_missing_amounts(raw).select(
        valid.alias("_valid"),
        *[typed[c].alias(c) if c in typed else F.col(c) for c in ASSIGNMENT_COLUMNS],
    )
    t_ok = F.col("_valid") & not_future_condition()
    c_ok = t_ok & chronology_condition()
    kept_row = F.struct(*ASSIGNMENT_COLUMNS)
    counts = staged.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(F.col("_valid")).alias("n1"),
        F.count_if(t_ok).alias("n4"),
        F.count_if(c_ok).alias("n5"),
        F.count_distinct(F.when(c_ok, kept_row)).alias("n6"),
    )
    sizes = {0: "n0", 1: "n1", 2: "n1", 3: "n1", 4: "n4", 5: "n5", 6: "n6"}
    steps = []
    for no, name in CLEANING_STEPS:
        prev = sizes[no - 1] if no else sizes[no]
        steps.append(
            F.struct(
                F.lit(no).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(sizes[no]).alias("rows_left"),
                (F.col(prev) - F.col(sizes[no])).alias("rows_dropped"),
            )
        )
    return counts.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


#: Copies emitted per task when repeated rows are expanded back into copies.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times, the work spread over the cluster.

    A row standing for many copies is first split into chunks of at most
    ``chunk`` copies; the chunks are hash-partitioned (deterministically) over
    the session's number of shuffle partitions, so that a row repeated across
    a third of the data is expanded by many tasks instead of one.  The number
    is explicit because the chunk rows are tiny: adaptive execution would
    otherwise coalesce them into one partition by their byte size.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk))))
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, F.xxhash64(*[F.col(f"`{c}`") for c in cols],
                                                  F.col("_chunk")))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))) \
        .select(*[F.col(f"`{c}`") for c in cols])


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every raw row the batch cleaning drops, with the first rule that rejected it.

    Reasons, first match wins: ``invalid_orders``, ``missing_time`` (an
    unparseable or null time), ``future_last_order``, ``order_before_first`` and
    ``duplicate`` (a typed row equal to one already kept).  Of each group of
    equal typed rows exactly one survives: a copy with the smallest raw values
    (nulls first).

    Equal raw rows are counted first, map-side combined, and judged once.  The
    survivor's spelling is the minimum within its typed row (a window over the
    few spellings of one typed row; rejected rows are spread by their own
    hash), and all other copies are expanded back with :func:`expand_counts`.
    Nothing depends on row order, so a retried task gives the same answer.
    """
    raw = raw.groupBy(*ASSIGNMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    typed_cols = typed_assignment_columns(fill_missing_amounts(raw))
    rows = fill_missing_amounts(raw.select(
        *ASSIGNMENT_COLUMNS,
        *[F.col(c).alias(f"raw_{c}") for c in ASSIGNMENT_COLUMNS],
        valid_orders_condition().alias("_valid"),
        "_n",
    ))
    typed = computed_once(
        rows,
        {f"t_{c}": typed_cols.get(c, F.col(c)) for c in ASSIGNMENT_COLUMNS},
        keep=["_valid", "_n", *[f"raw_{c}" for c in ASSIGNMENT_COLUMNS]],
    )
    t = {c: F.col(f"t_{c}") for c in ASSIGNMENT_COLUMNS}
    reason = (
        F.when(~F.col("_valid"), "invalid_orders")
        .when(t[TIMESTAMP].isNull() | t[LAST_ORDER].isNull() | t[FIRST_ORDER].isNull(),
              "missing_time")
        .when(t[LAST_ORDER] > t[TIMESTAMP], "future_last_order")
        .when(t[LAST_ORDER] < t[FIRST_ORDER], "order_before_first")
    )
    judged = typed.withColumn("reason", reason)
    spelling = F.struct(*[f"raw_{c}" for c in ASSIGNMENT_COLUMNS])
    apart = F.when(F.col("reason").isNotNull(), F.xxhash64(spelling))
    first = F.min(spelling).over(Window.partitionBy(*[f"t_{c}" for c in ASSIGNMENT_COLUMNS], "_apart"))
    survives = F.col("reason").isNull() & spelling.eqNullSafe(F.col("_first"))
    dropped = judged.withColumn("_apart", apart).withColumn("_first", first).select(
        *[F.col(f"raw_{c}").alias(c) for c in ASSIGNMENT_COLUMNS],
        F.coalesce("reason", F.lit("duplicate")).alias("reason"),
        (F.col("_n") - survives.cast("int")).alias("_copies"))
    return expand_counts(dropped.filter(F.col("_copies") > 0), "_copies")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests) for the same results.
# The raw table is registered as the view ``voucher_assignments``.
# ---------------------------------------------------------------------------

#: Assignment time text to a naive UTC timestamp; other text gives NULL.
DUCKDB_PARSE_TIME = (
    "CASE WHEN regexp_full_match({c}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[ T]"
    "(\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)(Z|\\+00:00)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})[ T]"
    "(\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?).*$', '\\1 \\2') AS TIMESTAMP) END"
)
#: Float text to an int by truncation; NULL for blanks, 'NaN' and junk.
DUCKDB_TEXT_TO_INT = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim({c}, ' \t\n\r') AS DOUBLE)) AS INTEGER) END"
)
#: Double to an int by truncation; NULL for NULL and NaN.
DUCKDB_DOUBLE_TO_INT = "CASE WHEN NOT isnan({c}) THEN TRY_CAST(trunc({c}) AS INTEGER) END"
#: A double with NULL and NaN replaced by 0.
DUCKDB_FILLED_AMOUNT = "CASE WHEN voucher_amount IS NULL OR isnan(voucher_amount) THEN 0.0 ELSE voucher_amount END"

TYPED_ASSIGNMENTS_SQL = f"""
SELECT {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS "timestamp",
       country_code,
       {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS last_order_ts,
       timezone('UTC', first_order_ts) AS first_order_ts,
       {DUCKDB_TEXT_TO_INT.format(c='total_orders')} AS total_orders,
       {DUCKDB_DOUBLE_TO_INT.format(c='voucher_amount')} AS voucher_amount
FROM voucher_assignments
"""

CAST_TOTAL_ORDERS_SQL = f"""
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       {DUCKDB_TEXT_TO_INT.format(c='total_orders')} AS total_orders, voucher_amount
FROM voucher_assignments
"""

FILTER_VALID_ORDERS_SQL = """
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       total_orders, voucher_amount
FROM voucher_assignments
WHERE total_orders IS NOT NULL AND total_orders NOT IN ('', '0.0')
"""

FILL_MISSING_AMOUNTS_SQL = f"""
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       total_orders, {DUCKDB_FILLED_AMOUNT} AS voucher_amount
FROM voucher_assignments
"""

FILTER_NOT_FUTURE_SQL = f"""
SELECT * FROM ({TYPED_ASSIGNMENTS_SQL}) t WHERE last_order_ts <= "timestamp"
"""

FILTER_ORDER_CHRONOLOGY_SQL = f"""
SELECT * FROM ({TYPED_ASSIGNMENTS_SQL}) t WHERE last_order_ts >= first_order_ts
"""

#: Filled and typed rows, before the time rules and de-duplication.
FILLED_TYPED_SQL = f"""
SELECT {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS "timestamp",
       country_code,
       {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS last_order_ts,
       timezone('UTC', first_order_ts) AS first_order_ts,
       {DUCKDB_TEXT_TO_INT.format(c='total_orders')} AS total_orders,
       {DUCKDB_DOUBLE_TO_INT.format(c=DUCKDB_FILLED_AMOUNT)} AS voucher_amount
FROM voucher_assignments
"""

DEDUP_ASSIGNMENTS_SQL = f"SELECT DISTINCT * FROM ({FILLED_TYPED_SQL}) t"

CLEAN_ASSIGNMENTS_SQL = f"""
SELECT DISTINCT * FROM (
  {FILLED_TYPED_SQL}
  WHERE total_orders IS NOT NULL AND total_orders NOT IN ('', '0.0')
) t
WHERE last_order_ts <= "timestamp" AND last_order_ts >= first_order_ts
"""

CLEAN_LENIENT_SQL = f"""
SELECT DISTINCT
       {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS "timestamp",
       country_code,
       {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS last_order_ts,
       timezone('UTC', first_order_ts) AS first_order_ts,
       CASE WHEN total_orders IS NULL OR total_orders = '' THEN 0
            ELSE {DUCKDB_TEXT_TO_INT.format(c='total_orders')} END AS total_orders,
       {DUCKDB_DOUBLE_TO_INT.format(c=DUCKDB_FILLED_AMOUNT)} AS voucher_amount
FROM voucher_assignments
"""

CLEANING_FUNNEL_SQL = f"""
WITH s AS (
  SELECT (total_orders IS NOT NULL AND total_orders NOT IN ('', '0.0')) AS v,
         {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS ts,
         {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS lo,
         timezone('UTC', first_order_ts) AS fo
  FROM voucher_assignments
), c AS (
  SELECT count(*) AS n0,
         count(*) FILTER (WHERE v) AS n1,
         count(*) FILTER (WHERE v AND lo <= ts) AS n4,
         count(*) FILTER (WHERE v AND lo <= ts AND lo >= fo) AS n5
  FROM s
), d AS (SELECT count(*) AS n6 FROM ({CLEAN_ASSIGNMENTS_SQL}) k)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(rows_dropped AS BIGINT) AS rows_dropped
FROM c, d, LATERAL (VALUES
  (0, 'raw', n0, 0), (1, 'valid_orders', n1, n0 - n1), (2, 'filled', n1, 0), (3, 'typed', n1, 0),
  (4, 'not_future', n4, n1 - n4), (5, 'chronology', n5, n4 - n5), (6, 'deduplicated', n6, n5 - n6)
) AS v(step_no, step, rows_left, rows_dropped)
"""

TO_INT_DEFAULT_SQL = f"""
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       CASE WHEN total_orders IS NULL OR total_orders = '' THEN 0
            ELSE {DUCKDB_TEXT_TO_INT.format(c='total_orders')} END AS total_orders,
       {DUCKDB_DOUBLE_TO_INT.format(c=DUCKDB_FILLED_AMOUNT)} AS voucher_amount
FROM voucher_assignments
"""

PARSE_TIMESTAMP_AUTO_SQL = f"""
SELECT {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS "timestamp", country_code,
       {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS last_order_ts,
       timezone('UTC', first_order_ts) AS first_order_ts, total_orders, voucher_amount
FROM voucher_assignments
"""

READ_ASSIGNMENT_FILE_SQL = """
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       total_orders, voucher_amount
FROM voucher_assignments
"""

READ_ASSIGNMENTS_MERGED_SQL = """
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       total_orders, voucher_amount, CAST(NULL AS TIMESTAMP) AS delivered_at,
       CAST(NULL AS VARCHAR) AS batch_label
FROM voucher_assignments
UNION ALL
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts),
       total_orders, voucher_amount, timezone('UTC', delivered_at), batch_label
FROM voucher_assignments_late
"""

#: Rejected raw rows with the first rule that rejected them.  Of equal typed
#: rows the copy with the smallest raw values (nulls first) survives.
QUARANTINE_REJECTED_ASSIGNMENTS_SQL = f"""
WITH r AS (
  SELECT "timestamp" AS r_ts, country_code AS r_cc, last_order_ts AS r_lo,
         timezone('UTC', first_order_ts) AS r_fo, total_orders AS r_to, voucher_amount AS r_va,
         (total_orders IS NOT NULL AND total_orders NOT IN ('', '0.0')) AS valid,
         t.*
  FROM voucher_assignments, LATERAL (
    SELECT {DUCKDB_PARSE_TIME.format(c='"timestamp"')} AS ts, country_code AS cc,
           {DUCKDB_PARSE_TIME.format(c='last_order_ts')} AS lo,
           timezone('UTC', first_order_ts) AS fo,
           {DUCKDB_TEXT_TO_INT.format(c='total_orders')} AS o,
           {DUCKDB_DOUBLE_TO_INT.format(c=DUCKDB_FILLED_AMOUNT)} AS a
  ) t
), j AS (
  SELECT *, CASE WHEN NOT valid THEN 'invalid_orders'
                 WHEN ts IS NULL OR lo IS NULL OR fo IS NULL THEN 'missing_time'
                 WHEN lo > ts THEN 'future_last_order'
                 WHEN lo < fo THEN 'order_before_first' END AS reason
  FROM r
), d AS (
  SELECT *, row_number() OVER (PARTITION BY ts, cc, lo, fo, o, a
    ORDER BY r_ts NULLS FIRST, r_cc NULLS FIRST, r_lo NULLS FIRST, r_fo NULLS FIRST,
             r_to NULLS FIRST, r_va NULLS FIRST) AS rn
  FROM j WHERE reason IS NULL
)
SELECT r_ts AS "timestamp", r_cc AS country_code, r_lo AS last_order_ts, r_fo AS first_order_ts,
       r_to AS total_orders, r_va AS voucher_amount, reason
FROM j WHERE reason IS NOT NULL
UNION ALL
SELECT r_ts, r_cc, r_lo, r_fo, r_to, r_va, 'duplicate' FROM d WHERE rn > 1
"""

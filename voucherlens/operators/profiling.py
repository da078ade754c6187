"""Data-quality profiling of a raw export.

The exploration that preceded the pipeline ran one pass over an in-memory frame
per question.  Here each check is a conditional count, and the checks that
share a scan share one aggregate: a whole report costs one job whose shuffle
carries a single partial row per task (plus the distinct rows for the
duplicate count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.country import country_key
from voucherlens.functions.numbers import is_whole_number, text_to_double
from voucherlens.functions.timestamps import parse_assignment_time
from voucherlens.operators.cleaning import expand_counts
from voucherlens.schemas import AMOUNT, COUNTRY, FIRST_ORDER, LAST_ORDER, TIMESTAMP, TOTAL_ORDERS

FLOAT_TYPES = ("double", "float")


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if dict(df.dtypes)[column] in FLOAT_TYPES:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _blank(df: DataFrame, column: str) -> Column:
    if dict(df.dtypes)[column] == "string":
        return F.col(column) == ""
    return F.lit(False)


def _unpivot_row(values: list[tuple[str, Column]], name_col: str, value_col: str,
                 extra: dict[str, Column] | None = None) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(name).alias(name_col), *(e.alias(k) for k, e in (extra or {}).items()),
                 expr.alias(value_col))
        for name, expr in values
    ]))


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type name and how many values are neither null nor NaN."""
    types = dict(df.dtypes)
    counts = df.agg(*[F.count_if(~_missing(df, c)).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"`{c}`").alias("non_missing")) for c in df.columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _per_column(df: DataFrame, cond, value_name: str) -> DataFrame:
    counts = df.agg(*[F.count_if(cond(df, c)).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias(value_name))
            for c in df.columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def blank_counts(df: DataFrame) -> DataFrame:
    """Per column: values exactly '' (string columns only; 0 elsewhere)."""
    return _per_column(df, _blank, "blanks")


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: values that are null, or NaN in float columns."""
    return _per_column(df, _missing, "missing")


def _integral_parts(df: DataFrame, column: str) -> tuple[Column, Column]:
    """(checked, integral) conditions for one numeric or number-text column."""
    c = F.col(column)
    if dict(df.dtypes)[column] == "string":
        value = F.when(c == "", F.lit(0.0)).otherwise(text_to_double(c))
        # Text is a value whatever it says, 'NaN' included; only a number can be NaN.
        return c.isNotNull(), F.coalesce(is_whole_number(value), F.lit(False))
    checked = c.isNotNull() & ~F.isnan(c)
    return checked, checked & is_whole_number(c.cast("double"))


def integral_counts(df: DataFrame, columns=(TOTAL_ORDERS, AMOUNT)) -> DataFrame:
    """Per column: values checked and how many are whole numbers ('' counts as 0).

    The text 'NaN' is checked, as any text is, and is no whole number; the number NaN is a missing value.
    """
    aggs, rows = [], []
    for col in columns:
        checked, integral = _integral_parts(df, col)
        aggs += [F.count_if(checked).alias(f"{col}_checked"),
                 F.count_if(integral).alias(f"{col}_integral")]
        rows.append(F.struct(F.lit(col).alias("column_name"),
                             F.col(f"{col}_checked").alias("checked"),
                             F.col(f"{col}_integral").alias("integral")))
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def country_value_counts(df: DataFrame, column: str = COUNTRY) -> DataFrame:
    """Rows per non-null spelling, largest first (ties by spelling)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc(column))
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Each distinct full row with its number of copies (nulls and NaN equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Surplus copies and rows involved in repeats, from one grouped count."""
    return duplicate_groups(df).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0))
        .cast("long").alias("involved_rows"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of every repeated row, with the size of its group.

    Copies are equal, so the grouped count holds all there is to know of them
    and is written out again as often as it says, by many tasks where it is large.
    """
    groups = duplicate_groups(df).filter(F.col("copies") > 1)
    return expand_counts(groups.withColumn("_left", F.col("copies")), "_left")


def _parsed_times(df: DataFrame) -> dict[str, Column]:
    return {
        "ts": parse_assignment_time(TIMESTAMP),
        "lo": parse_assignment_time(LAST_ORDER),
        "fo": F.col(FIRST_ORDER).cast("timestamp"),
    }


def rule_violation_counts(df: DataFrame) -> DataFrame:
    """Rows whose last order is after the assignment or before the first order."""
    t = _parsed_times(df)
    times = df.select(TIMESTAMP, LAST_ORDER, FIRST_ORDER)
    return times.select(*[e.alias(k) for k, e in t.items()]).agg(
        F.count_if(F.col("lo") > F.col("ts")).alias("last_after_assignment"),
        F.count_if(F.col("lo") < F.col("fo")).alias("last_before_first"),
        F.count_if(F.col("ts").isNull() | F.col("lo").isNull()).alias("unparseable_time"),
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column (nulls first, NaN last).

    Spark plans this as a per-partition top-n followed by a merge, never a
    full sort of the table.
    """
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(n)


def voucher_profile_report(df: DataFrame) -> DataFrame:
    """All checks as (check_name, column_name, value) rows from one scan.

    Equal rows are counted first; each check then adds up the counts of the
    rows it finds, so a row carries one number through the shuffle.
    """
    cols = df.columns
    t = _parsed_times(df)
    found = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))
    aggs = [found(F.lit(True)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for c in cols:
        aggs += [found(~_missing(df, c)).alias(f"nm_{c}"),
                 found(_missing(df, c)).alias(f"m_{c}"),
                 found(_blank(df, c)).alias(f"b_{c}")]
    for c in (TOTAL_ORDERS, AMOUNT):
        aggs.append(found(_integral_parts(df, c)[1]).alias(f"i_{c}"))
    aggs += [found(t["lo"] > t["ts"]).alias("after"),
             found(t["lo"] < t["fo"]).alias("before")]
    wide = duplicate_groups(df).agg(*aggs)
    entries = [("rows", "*", F.col("rows")),
               ("columns", "*", F.lit(len(cols)).cast("long"))]
    for c in cols:
        entries += [("non_missing", c, F.col(f"nm_{c}")), ("missing", c, F.col(f"m_{c}")),
                    ("blank", c, F.col(f"b_{c}"))]
    for c in (TOTAL_ORDERS, AMOUNT):
        entries.append(("integral", c, F.col(f"i_{c}")))
    entries += [("duplicate_surplus", "*", F.col("rows") - F.col("distinct_rows")),
                ("last_after_assignment", "*", F.col("after")),
                ("last_before_first", "*", F.col("before"))]
    rows = [F.struct(F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
                     v.cast("long").alias("value")) for k, c, v in entries]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def country_keys(*frames: DataFrame, column: str = COUNTRY) -> DataFrame:
    """Each distinct non-null spelling found in ``frames`` with its matching key."""
    spellings = None
    for f in frames:
        s = f.select(column).filter(F.col(column).isNotNull())
        spellings = s if spellings is None else spellings.unionByName(s)
    return spellings.distinct().select(column, country_key(column).alias("country_key"))


def country_case_collisions(clean: DataFrame) -> DataFrame:
    """Keys shared by two or more stored spellings, with the spellings and rows."""
    return (
        clean.groupBy(country_key(COUNTRY).alias("country_key"))
        .agg(F.sort_array(F.collect_set(COUNTRY)).alias("spellings"),
             F.count(F.lit(1)).alias("rows"))
        .filter(F.size("spellings") >= 2)
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests) over the raw view ``voucher_assignments``.
# ---------------------------------------------------------------------------

def _parse(c: str) -> str:
    from voucherlens.operators.cleaning import DUCKDB_PARSE_TIME
    return DUCKDB_PARSE_TIME.format(c=c)


_RAW = ("SELECT \"timestamp\", country_code, last_order_ts, timezone('UTC', first_order_ts) "
        "AS first_order_ts, total_orders, voucher_amount FROM voucher_assignments")

PROFILE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM voucher_assignments
"""

PROFILE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('timestamp', 'string', (SELECT count("timestamp") FROM voucher_assignments)),
  ('country_code', 'string', (SELECT count(country_code) FROM voucher_assignments)),
  ('last_order_ts', 'string', (SELECT count(last_order_ts) FROM voucher_assignments)),
  ('first_order_ts', 'timestamp', (SELECT count(first_order_ts) FROM voucher_assignments)),
  ('total_orders', 'string', (SELECT count(total_orders) FROM voucher_assignments)),
  ('voucher_amount', 'double',
   (SELECT count(*) FILTER (WHERE voucher_amount IS NOT NULL AND NOT isnan(voucher_amount))
    FROM voucher_assignments))
) AS t(column_name, data_type, non_missing)
"""

BLANK_COUNTS_SQL = """
SELECT column_name, CAST(blanks AS BIGINT) AS blanks FROM (
  SELECT count(*) FILTER (WHERE "timestamp" = '') AS "timestamp",
         count(*) FILTER (WHERE country_code = '') AS country_code,
         count(*) FILTER (WHERE last_order_ts = '') AS last_order_ts,
         0 AS first_order_ts,
         count(*) FILTER (WHERE total_orders = '') AS total_orders,
         0 AS voucher_amount
  FROM voucher_assignments
) UNPIVOT (blanks FOR column_name IN ("timestamp", country_code, last_order_ts, first_order_ts,
                                      total_orders, voucher_amount))
"""

MISSING_COUNTS_SQL = """
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
  SELECT count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
         count(*) FILTER (WHERE country_code IS NULL) AS country_code,
         count(*) FILTER (WHERE last_order_ts IS NULL) AS last_order_ts,
         count(*) FILTER (WHERE first_order_ts IS NULL) AS first_order_ts,
         count(*) FILTER (WHERE total_orders IS NULL) AS total_orders,
         count(*) FILTER (WHERE voucher_amount IS NULL OR isnan(voucher_amount)) AS voucher_amount
  FROM voucher_assignments
) UNPIVOT (missing FOR column_name IN ("timestamp", country_code, last_order_ts, first_order_ts,
                                       total_orders, voucher_amount))
"""

_ORDERS_AS_DOUBLE = (
    "CASE WHEN total_orders = '' THEN 0.0 "
    "WHEN regexp_full_match(total_orders, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "THEN TRY_CAST(trim(total_orders, ' \t\n\r') AS DOUBLE) END"
)
_WHOLE = "({v} IS NOT NULL AND isfinite({v}) AND {v} = floor({v}))"

INTEGRAL_COUNTS_SQL = f"""
SELECT 'total_orders' AS column_name, CAST(count(total_orders) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE {_WHOLE.format(v=_ORDERS_AS_DOUBLE)}) AS BIGINT) AS integral
FROM voucher_assignments
UNION ALL
SELECT 'voucher_amount',
       CAST(count(*) FILTER (WHERE voucher_amount IS NOT NULL AND NOT isnan(voucher_amount)) AS BIGINT),
       CAST(count(*) FILTER (WHERE {_WHOLE.format(v='voucher_amount')}) AS BIGINT)
FROM voucher_assignments
"""

COUNTRY_VALUE_COUNTS_SQL = """
SELECT country_code, CAST(count(*) AS BIGINT) AS rows FROM voucher_assignments
WHERE country_code IS NOT NULL GROUP BY country_code ORDER BY rows DESC, country_code
"""

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS involved_rows
FROM (SELECT count(*) AS n FROM ({_RAW}) r
      GROUP BY "timestamp", country_code, last_order_ts, first_order_ts, total_orders, voucher_amount) g
"""

DUPLICATE_ROWS_SQL = f"""
SELECT r.*, CAST(count(*) OVER (PARTITION BY "timestamp", country_code, last_order_ts, first_order_ts,
                                total_orders, voucher_amount) AS BIGINT) AS copies
FROM ({_RAW}) r
QUALIFY copies > 1
"""

RULE_VIOLATION_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE lo > ts) AS BIGINT) AS last_after_assignment,
       CAST(count(*) FILTER (WHERE lo < fo) AS BIGINT) AS last_before_first,
       CAST(count(*) FILTER (WHERE ts IS NULL OR lo IS NULL) AS BIGINT) AS unparseable_time
FROM (SELECT {_parse('"timestamp"')} AS ts, {_parse('last_order_ts')} AS lo,
             timezone('UTC', first_order_ts) AS fo FROM voucher_assignments) t
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({_RAW}) r
ORDER BY "timestamp" ASC NULLS FIRST, country_code ASC NULLS FIRST, last_order_ts ASC NULLS FIRST,
         first_order_ts ASC NULLS FIRST, total_orders ASC NULLS FIRST, voucher_amount ASC NULLS FIRST
LIMIT 5
"""

VOUCHER_PROFILE_REPORT_SQL = f"""
WITH b AS ({BLANK_COUNTS_SQL}), m AS ({MISSING_COUNTS_SQL}), i AS ({INTEGRAL_COUNTS_SQL}),
v AS ({RULE_VIOLATION_COUNTS_SQL}), d AS ({DUPLICATE_COUNT_SQL})
SELECT 'rows' AS check_name, '*' AS column_name, CAST(count(*) AS BIGINT) AS value FROM voucher_assignments
UNION ALL SELECT 'columns', '*', 6
UNION ALL SELECT 'non_missing', m.column_name, (SELECT count(*) FROM voucher_assignments) - m.missing FROM m
UNION ALL SELECT 'missing', column_name, missing FROM m
UNION ALL SELECT 'blank', column_name, blanks FROM b
UNION ALL SELECT 'integral', column_name, integral FROM i
UNION ALL SELECT 'duplicate_surplus', '*', surplus_rows FROM d
UNION ALL SELECT 'last_after_assignment', '*', last_after_assignment FROM v
UNION ALL SELECT 'last_before_first', '*', last_before_first FROM v
"""

COUNTRY_KEY_SQL = """
SELECT country_code, lower(country_code) AS country_key FROM (
  SELECT country_code FROM voucher_assignments WHERE country_code IS NOT NULL
  UNION
  SELECT country_code FROM voucher_requests WHERE country_code IS NOT NULL
) c
"""


def _clean_sql() -> str:
    from voucherlens.operators.cleaning import CLEAN_ASSIGNMENTS_SQL
    return CLEAN_ASSIGNMENTS_SQL


COUNTRY_CASE_COLLISIONS_SQL = f"""
SELECT lower(country_code) AS country_key, list_sort(list(DISTINCT country_code)) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM ({_clean_sql()}) c
GROUP BY lower(country_code)
HAVING count(DISTINCT country_code) >= 2
"""

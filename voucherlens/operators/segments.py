"""Segment labels for clean assignments.

* ``frequency_segment``: the band holding the order count;
* ``recency_segment``: the band holding the calendar days from the last order
  to the assignment (UTC dates).

Both labels are CASE columns compiled from a :class:`BandScheme`; a value no
band holds gets a null label and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.functions.days import calendar_days
from voucherlens.schemas import FREQUENCY, LAST_ORDER, RECENCY, TIMESTAMP, TOTAL_ORDERS

DAYS_SINCE_LAST_ORDER = "days_since_last_order"


def days_since_last_order():
    """Calendar days from the last order to the assignment."""
    return calendar_days(F.col(TIMESTAMP), F.col(LAST_ORDER))


def with_calendar_days(df: DataFrame) -> DataFrame:
    """Append ``days_since_last_order`` (UTC date difference, int)."""
    return df.withColumn(DAYS_SINCE_LAST_ORDER, days_since_last_order())


def segment_frequency(df: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """Append ``frequency_segment`` from the order count."""
    return df.withColumn(FREQUENCY, bands.label(FREQUENCY, F.col(TOTAL_ORDERS)))


def segment_recency(df: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """Append ``recency_segment`` from calendar days since the last order."""
    return df.withColumn(RECENCY, bands.label(RECENCY, days_since_last_order()))


def segment_assignments(clean: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """Append both labels in one projection; the row count is unchanged."""
    return clean.withColumns(
        {
            FREQUENCY: bands.label(FREQUENCY, F.col(TOTAL_ORDERS)),
            RECENCY: bands.label(RECENCY, days_since_last_order()),
        }
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests): labels looked up in the ``segment_bands`` view by a
# correlated subquery, independent of the compiled CASE columns above.
# ---------------------------------------------------------------------------

def _duckdb_band(segment: str, value: str, scheme: str = "batch") -> str:
    return (
        f"(SELECT b.variant FROM segment_bands b WHERE b.scheme = '{scheme}' "
        f"AND b.segment_name = '{segment}' AND {value} >= b.lower_bound "
        f"AND (b.upper_bound IS NULL OR {value} <= b.upper_bound) "
        f"ORDER BY b.position LIMIT 1)"
    )


def _clean_sql() -> str:
    from voucherlens.operators.cleaning import CLEAN_ASSIGNMENTS_SQL
    return CLEAN_ASSIGNMENTS_SQL


DUCKDB_CALENDAR_DAYS = (
    "CAST(date_diff('day', CAST(c.last_order_ts AS DATE), CAST(c.\"timestamp\" AS DATE)) AS INTEGER)"
)

CALENDAR_DAYS_SQL = f"""
SELECT c.*, {DUCKDB_CALENDAR_DAYS} AS days_since_last_order FROM ({_clean_sql()}) c
"""

SEGMENT_FREQUENCY_SQL = f"""
SELECT c.*, {_duckdb_band('frequency_segment', 'c.total_orders')} AS frequency_segment
FROM ({_clean_sql()}) c
"""

SEGMENT_RECENCY_SQL = f"""
SELECT c.*, {_duckdb_band('recency_segment', DUCKDB_CALENDAR_DAYS)} AS recency_segment
FROM ({_clean_sql()}) c
"""

SEGMENT_ASSIGNMENTS_SQL = f"""
SELECT c.*,
       {_duckdb_band('frequency_segment', 'c.total_orders')} AS frequency_segment,
       {_duckdb_band('recency_segment', DUCKDB_CALENDAR_DAYS)} AS recency_segment
FROM ({_clean_sql()}) c
"""

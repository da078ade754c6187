"""An append-only segmented history that late deliveries merge into.

The history is a Parquet folder of write-once batches (see
:mod:`voucherlens.sources.commits`), one per delivery number, partitioned by
``month`` (the first day of the assignment's UTC month;
months rather than days keep the number of folders, and so listing costs, low
while still letting a delivery of recent rows skip most of the history).  Merging a
delivery cleans and labels it, removes rows already stored by an earlier
batch, and writes the rest as the delivery's own ``batch`` partition:

* no stored row is rewritten, so a merge costs what the delivery costs;
* the history is read only for the months the delivery touches: their list
  (bounded by the calendar, not by the data) is taken from the delivery's
  timestamps and applied as a partition filter before the comparison;
* the write is a new committed attempt of this batch only, so replaying the
  same batch after a failure gives the same history, and merging the same
  rows again under a new batch number adds nothing.  Nothing is deleted.

Because every stored row is distinct from those of earlier batches and the
batch itself is de-duplicated, the history never stores a row twice, whatever
the order of deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.functions.days import utc_month_start
from voucherlens.functions.timestamps import parse_assignment_time
from voucherlens.operators.cleaning import clean_assignments, typed_valid_rows
from voucherlens.plans.segment_history import process_vouchers
from voucherlens.schemas import ASSIGNMENT_COLUMNS, SEGMENTED_COLUMNS, SEGMENTED_SCHEMA, TIMESTAMP
from voucherlens.sources import warehouse
from voucherlens.sources.commits import committed_sql, latest_batch, read_committed, write_attempt
from voucherlens.sources.storage import fresh_dir

PARTITIONS = {"month": T.DateType()}


def read_history(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The stored history (eight columns plus ``batch`` and ``month``)."""
    df = read_committed(spark, path, SEGMENTED_SCHEMA, PARTITIONS)
    if before_batch is not None:
        df = df.filter(F.col("batch") < F.lit(before_batch))
    return df


def history_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored history as the eight segmented columns."""
    return read_history(spark, path).select(*SEGMENTED_COLUMNS)


def delivery_months(raw: DataFrame) -> list:
    """The UTC months that a raw delivery's assignment times begin with.

    Their number is bounded by the calendar (twelve a year), not by the data.
    Accepted times are in UTC, so only the few distinct beginnings are parsed.
    """
    months = (
        raw.select(F.col(TIMESTAMP).substr(1, 7).alias("text")).distinct()
        .select(utc_month_start(parse_assignment_time(F.concat("text", F.lit("-01 00:00:00")))).alias("m"))
        .distinct()
        .collect()
    )
    # A filter before collecting would be pushed below the first distinct, and parse every row.
    return [r.m for r in months if r.m is not None]


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` as a new committed attempt of batch ``batch``."""
    # One month's rows meet in few tasks, so files follow the months and not the tasks;
    # a month too large for one task is split again.
    rows = rows.select(*SEGMENTED_COLUMNS, "month").hint("rebalance", "month")
    write_attempt(rows, path, batch, partition_by=["month"])


def next_batch(spark: SparkSession, path: str) -> int:
    """One more than the highest committed batch number (0 for an empty history)."""
    latest = latest_batch(spark, path)
    return 0 if latest is None else latest + 1


def merge_delivery(spark: SparkSession, raw: DataFrame, path: str,
                   bands: BandScheme = BATCH_BANDS, batch: int | None = None) -> int:
    """Clean, label and merge a raw delivery; extra delivery columns are ignored.

    The cleaning drops stored rows together with repeats, so the delivery is
    shuffled once for both.
    """
    batch = next_batch(spark, path) if batch is None else batch
    known = None
    if latest_batch(spark, path, before=batch) is not None:
        known = read_history(spark, path, before_batch=batch).filter(F.col("month").isin(delivery_months(raw)))
    rows = process_vouchers(raw, bands, known)
    write_batch(rows.withColumn("month", utc_month_start(TIMESTAMP)), path, batch)
    return batch


def withdraw_delivery(spark: SparkSession, withdrawn: DataFrame, others: DataFrame, path: str, first_batch: int = 0) -> None:
    """Take a delivery's rows back out of the history, but for those that others delivered too.

    ``withdrawn`` holds the delivery's raw rows, and ``first_batch`` is the first
    batch they were merged in.  Rows that an earlier batch stores came with
    another delivery and stay, so ``others`` needs only the other raw rows
    merged in that batch or later.  Only batches that stored rows to take out
    get a new attempt, without them.  Withdrawing again changes nothing, and
    merging the delivery again as a new batch restores the history.
    """
    rows, kept = clean_assignments(withdrawn.select(*ASSIGNMENT_COLUMNS)), typed_valid_rows(others)
    gone_path = fresh_dir(spark, "withdrawn")
    rows.join(kept, _same_row(rows, kept), "left_anti").write.parquet(gone_path)
    gone = spark.read.schema(rows.schema).parquet(gone_path)
    stored = read_history(spark, path).filter((F.col("batch") >= first_batch) & F.col("month").isin(
        [r.m for r in gone.select(utc_month_start(TIMESTAMP).alias("m")).distinct().collect()]))
    # The batches of one delivery, not of the whole history.
    batches = stored.join(gone, _same_row(stored, gone), "left_semi").select("batch").distinct().collect()
    for batch in [r.batch for r in batches]:
        rows = read_history(spark, path).filter(F.col("batch") == batch)
        write_batch(rows.join(gone, _same_row(rows, gone), "left_anti"), path, batch)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in ASSIGNMENT_COLUMNS])


def publish_history_views(spark: SparkSession, path: str, schema: str = warehouse.SCHEMA,
                          root: str | None = None) -> tuple[str, str]:
    """Winner views that read the history's current attempts at query time.

    They take the names of the warehouse table's views until that is refreshed.
    """
    if root is not None:
        warehouse.create_schema(spark, schema, root)
    return warehouse.publish_winner_views(spark, committed_sql(path), schema)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, used by the tests): the merged history equals the batch cleaning and
# labelling over the union of both deliveries.
# ---------------------------------------------------------------------------

def _segmented_over_both() -> str:
    from voucherlens.operators.segments import SEGMENT_ASSIGNMENTS_SQL
    both = ("(SELECT \"timestamp\", country_code, last_order_ts, first_order_ts, total_orders, "
            "voucher_amount FROM voucher_assignments UNION ALL SELECT \"timestamp\", country_code, "
            "last_order_ts, first_order_ts, total_orders, voucher_amount "
            "FROM voucher_assignments_late) AS va")
    return SEGMENT_ASSIGNMENTS_SQL.replace("FROM voucher_assignments\n", f"FROM {both}\n")


INCREMENTAL_ASSIGNMENT_MERGE_SQL = _segmented_over_both()


def _winner_changes() -> str:
    from voucherlens.operators.winners import WINNERS_SQL
    after = WINNERS_SQL.replace("FROM voucher_assignments\n", "FROM ({both}) AS va\n")
    both = ("SELECT \"timestamp\", country_code, last_order_ts, first_order_ts, total_orders, "
            "voucher_amount FROM voucher_assignments UNION ALL SELECT \"timestamp\", country_code, "
            "last_order_ts, first_order_ts, total_orders, voucher_amount FROM voucher_assignments_late")
    after = after.replace("{both}", both)
    return f"""
SELECT coalesce(a.segment_name, b.segment_name) AS segment_name,
       coalesce(a.country_code, b.country_code) AS country_code,
       coalesce(a.variant, b.variant) AS variant,
       b.voucher_amount AS before_amount, a.voucher_amount AS after_amount
FROM ({after}) a
FULL OUTER JOIN ({WINNERS_SQL}) b
  ON a.segment_name = b.segment_name AND a.country_code IS NOT DISTINCT FROM b.country_code
 AND a.variant IS NOT DISTINCT FROM b.variant
WHERE a.voucher_amount IS DISTINCT FROM b.voucher_amount
"""


LATE_DELIVERY_WINNER_CHANGES_SQL = _winner_changes()

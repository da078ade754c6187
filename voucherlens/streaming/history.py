"""Keep the segmented history, its usage counts and its winners up to date
as raw assignment files arrive.

Each micro-batch is merged into the write-once history of
:mod:`voucherlens.plans.history_merge` under its own batch number.  The stored
history is the de-duplication state: a row is stored only when no earlier
batch stored it, however late it arrives, so no watermark can drop a late row
and no state store grows with the data.  Spark replays only the last,
uncommitted micro-batch after a restart, and a replay commits again exactly that
batch's rows as a newer committed attempt, so rows are neither lost nor
stored twice, and nothing is deleted.

Derived tables follow the same rule, one committed attempt per batch:

* usage counts and winners: after each batch, the full (small) tables;
* weekly usage counts: the partial counts of the rows a batch added;
* winner alerts: the groups whose winner a batch changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.plans import history_merge
from voucherlens.operators.winner_history import usage_by_period
from voucherlens.operators.winners import GROUP, top_vouchers, voucher_usage_counts
from voucherlens.schemas import AMOUNT, RAW_ASSIGNMENT_SCHEMA
from voucherlens.sources.commits import latest_batch, read_committed, write_attempt
from voucherlens.streaming.sources import parquet_stream, run_to_completion

COUNTS_SCHEMA = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField(AMOUNT, T.IntegerType()),
    T.StructField("uses", T.LongType()),
])

WINNERS_SCHEMA = COUNTS_SCHEMA
ALERTS_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields[:3], T.StructField("previous_amount", T.IntegerType()), COUNTS_SCHEMA[AMOUNT]])
WEEKLY_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("week", T.DateType())])


@dataclass(frozen=True)
class HistoryStore:
    """Folders of a streamed history and the tables derived from it."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def counts(self) -> str:
        return f"{self.root}/usage_counts"

    @property
    def winners(self) -> str:
        return f"{self.root}/winners"

    @property
    def weekly_counts(self) -> str:
        return f"{self.root}/weekly_usage_counts"

    @property
    def alerts(self) -> str:
        return f"{self.root}/winner_alerts"


#: Brings tables derived from the history up to date after a batch was merged.
Update = Callable[[SparkSession, HistoryStore, int], None]


def _snapshot(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The table as the newest batch left it (below ``before``, where given)."""
    latest = latest_batch(spark, path, before)
    return read_committed(spark, path, schema).filter(F.col("batch").eqNullSafe(F.lit(latest))).select(*schema.names)


def read_counts(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Usage counts over everything merged so far."""
    return _snapshot(spark, store.counts, COUNTS_SCHEMA)


def read_winners(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """The winners table as of the latest merged batch."""
    return _snapshot(spark, store.winners, WINNERS_SCHEMA).select(*GROUP, AMOUNT)


def read_weekly_counts(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Usage counts per week over everything merged so far."""
    return (read_committed(spark, store.weekly_counts, WEEKLY_SCHEMA)
            .groupBy(*GROUP, "week", AMOUNT).agg(F.sum("uses").alias("uses")))


def _added(spark: SparkSession, store: HistoryStore, batch: int) -> DataFrame:
    return history_merge.read_history(spark, store.history).filter(F.col("batch") == batch)


def update_counts_and_winners(spark: SparkSession, store: HistoryStore, batch: int) -> None:
    """Add a merged batch to the usage counts, and put changed winners into their table.

    Reads the counts that the batch before left and the rows this one added, so
    the cost does not grow with the number of batches.
    """
    earlier = _snapshot(spark, store.counts, COUNTS_SCHEMA, before=batch)
    both = earlier.unionByName(voucher_usage_counts(_added(spark, store, batch)))
    write_attempt(both.groupBy(*GROUP, AMOUNT).agg(F.sum("uses").alias("uses")), store.counts, batch)
    best = top_vouchers(_snapshot(spark, store.counts, COUNTS_SCHEMA, before=batch + 1))
    table = _snapshot(spark, store.winners, WINNERS_SCHEMA, before=batch)
    changed = best.join(table, _same(best, table, WINNERS_SCHEMA.names), "left_anti")
    kept = table.join(changed, _same(table, changed, GROUP), "left_anti")
    write_attempt(kept.unionByName(changed), store.winners, batch)


def raise_winner_alerts(spark: SparkSession, store: HistoryStore, batch: int) -> None:
    """Update counts and winners, and append an alert for every group whose winner the batch changed.

    A replayed batch compares the same two tables again and commits the same alerts
    in place of its earlier ones, so none is lost or raised twice.
    """
    update_counts_and_winners(spark, store, batch)
    now = _snapshot(spark, store.winners, WINNERS_SCHEMA, before=batch + 1)
    before = _snapshot(spark, store.winners, WINNERS_SCHEMA, before=batch).select(
        *[F.col(c).alias(f"before_{c}") for c in [*GROUP, AMOUNT]])
    both = now.join(before, [F.col(c).eqNullSafe(F.col(f"before_{c}")) for c in GROUP], "left")
    changed = both.where(~F.col(AMOUNT).eqNullSafe(F.col(f"before_{AMOUNT}")))
    write_attempt(changed.select(*GROUP, F.col(f"before_{AMOUNT}").alias("previous_amount"), AMOUNT), store.alerts, batch)


def read_alerts(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """All alerts, numbered within their group in the order raised; a batch raises one per group at most."""
    number = F.row_number().over(Window.partitionBy(*GROUP).orderBy("batch")).cast("long")
    return read_committed(spark, store.alerts, ALERTS_SCHEMA).select(*GROUP, number.alias("alert_no"), "previous_amount", AMOUNT)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def update_weekly_counts(spark: SparkSession, store: HistoryStore, batch: int) -> None:
    """Commit the weekly usage counts of the rows that a merged batch added."""
    write_attempt(usage_by_period(_added(spark, store, batch), "week"), store.weekly_counts, batch)


def merge_micro_batch(store: HistoryStore, bands: BandScheme, update: Update | None = None):
    """The ``foreachBatch`` function merging one micro-batch of raw rows, then calling ``update``."""

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history_merge.merge_delivery(spark, batch_df, store.history, bands, batch=batch_id + 1)
        if update is not None:
            update(spark, store, batch_id + 1)

    return merge


def stream_into_history(spark: SparkSession, source: DataFrame, store: HistoryStore,
                        checkpoint: str, bands: BandScheme = BATCH_BANDS,
                        update: Update | None = None, available_now: bool = True):
    """Start merging a stream of raw rows into ``store``; returns the query.

    Stream batch ``n`` is stored as history batch ``n + 1``, leaving batch 0
    for an initial load.  With ``available_now`` the query processes what has
    arrived and stops; otherwise it keeps running.
    """
    writer = (source.writeStream.foreachBatch(merge_micro_batch(store, bands, update))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_history_stream(spark: SparkSession, folder: str, store: HistoryStore, checkpoint: str,
                       bands: BandScheme = BATCH_BANDS, file_glob: str | None = None,
                       update: Update | None = None, max_files_per_trigger: int | None = None) -> None:
    """Merge every raw file that has arrived in ``folder`` and stop."""
    source = parquet_stream(spark, folder, RAW_ASSIGNMENT_SCHEMA, file_glob, max_files_per_trigger)
    run_to_completion(stream_into_history(spark, source, store, checkpoint, bands, update))


def run_late_delivery_stream(spark: SparkSession, folder: str, store: HistoryStore,
                             checkpoint: str, bands: BandScheme = BATCH_BANDS,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    """Merge arriving late-delivery files (extra columns ignored) and stop."""
    from voucherlens.schemas import LATE_DELIVERY_SCHEMA

    source = parquet_stream(spark, folder, LATE_DELIVERY_SCHEMA, file_glob, max_files_per_trigger)
    run_to_completion(stream_into_history(spark, source, store, checkpoint, bands))

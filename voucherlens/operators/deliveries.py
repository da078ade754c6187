"""Accounting for late deliveries: what became of every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.operators.cleaning import typed_valid_rows
from voucherlens.schemas import ASSIGNMENT_COLUMNS


def delivery_reconciliation(late: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch label: rows delivered, rejected, already known and newly added.

    ``late`` is the raw delivery with ``delivered_at`` and ``batch_label``,
    ``history`` the typed rows before it that passed the cleaning, repeated or not; only
    those of the months delivered are needed.  A row counts as rejected when the
    cleaning drops it for another reason than being a repeat.  Of equal rows that
    the history lacks, the one delivered first is added (then the smallest
    label); the others are known.
    """
    judged = typed_valid_rows(late)
    # Equal rows meet as one, map-side combined, before they are looked up in the history.
    distinct = judged.groupBy(*ASSIGNMENT_COLUMNS).agg(F.min(F.struct("delivered_at", "batch_label")).alias("first"))
    same = reduce(lambda a, b: a & b, [distinct[c].eqNullSafe(history[c]) for c in ASSIGNMENT_COLUMNS])
    added = distinct.join(history, same, "left_anti").groupBy(F.col("first.batch_label").alias("batch_label")).agg(
        F.count(F.lit(1)).alias("added_rows"))
    passed = judged.groupBy("batch_label").agg(F.count(F.lit(1)).alias("passed"))
    delivered = late.groupBy("batch_label").agg(
        F.min("delivered_at").alias("first_delivered"), F.max("delivered_at").alias("last_delivered"),
        F.count(F.lit(1)).alias("delivered_rows"))
    rows = delivered.join(passed, "batch_label", "left").join(added, "batch_label", "left").fillna(0, ["passed", "added_rows"])
    return rows.select("batch_label", "first_delivered", "last_delivered", "delivered_rows",
                       (F.col("delivered_rows") - F.col("passed")).alias("rejected_rows"),
                       (F.col("passed") - F.col("added_rows")).alias("known_rows"), "added_rows")

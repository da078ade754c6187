"""Raw assignments per UTC day and country, counted as they stream in.

The current counts hold every parseable row, however late it arrives: each
micro-batch commits the counts of its own rows, and reading sums them.

Beside them stands a table of closed days.  A day is written there once, when
the watermark has passed it; later rows of that day change the current counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlens.functions.days import utc_date
from voucherlens.functions.timestamps import parse_assignment_time
from voucherlens.schemas import COUNTRY, RAW_ASSIGNMENT_SCHEMA, TIMESTAMP
from voucherlens.sources.commits import read_committed, write_attempt
from voucherlens.streaming.sources import parquet_stream, run_to_completion

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField(COUNTRY, T.StringType()),
    T.StructField("raw_rows", T.LongType()),
])


def daily_counts_stream(raw: DataFrame, allowed_lateness: str = "61 days") -> DataFrame:
    """Counts of closed days per UTC day and country, by a lateness watermark."""
    parsed = raw.select(parse_assignment_time(TIMESTAMP).alias("ts"), COUNTRY).filter(
        F.col("ts").isNotNull())
    return (
        parsed.withWatermark("ts", allowed_lateness)
        .groupBy(F.window("ts", "1 day"), COUNTRY)
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(utc_date(F.col("window.start")).alias("day"), COUNTRY, "raw_rows")
    )


def _count_batches(path: str):
    """Commit every micro-batch's own counts; the current counts are their sums."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        parsed = batch_df.select(utc_date(parse_assignment_time(TIMESTAMP)).alias("day"), COUNTRY)
        counts = parsed.filter(F.col("day").isNotNull()).groupBy("day", COUNTRY)
        write_attempt(counts.agg(F.count(F.lit(1)).alias("raw_rows")), path, batch_id)
    return write


def run_daily_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                     file_glob: str | None = None, allowed_lateness: str = "61 days",
                     max_files_per_trigger: int | None = None,
                     final_output: str | None = None) -> None:
    """Count every raw file that has arrived in ``folder`` and stop.

    ``output`` receives the current counts; ``final_output``, when given, a
    Parquet table of days appended only once the watermark has closed them.
    """
    raw = parquet_stream(spark, folder, RAW_ASSIGNMENT_SCHEMA, file_glob, max_files_per_trigger)
    query = (raw.writeStream
             .foreachBatch(_count_batches(output)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_completion(query)
    if final_output is not None:
        final = (daily_counts_stream(raw, allowed_lateness).writeStream.outputMode("append")
                 .format("parquet").option("path", final_output)
                 .option("checkpointLocation", f"{checkpoint}-final")
                 .trigger(availableNow=True).start())
        run_to_completion(final)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count per (day, country), over all batches."""
    return (read_committed(spark, output, DAILY_SCHEMA)
            .groupBy("day", COUNTRY)
            .agg(F.sum("raw_rows").alias("raw_rows")))

"""Score recommendation requests as they arrive.

The winners are computed beforehand from the whole history and written to a
small table; each micro-batch of requests is left-joined with that table
(a stream-static join, planned as a broadcast when the table is small).  Scored
rows go to a Parquet file sink whose commit log makes every micro-batch land
exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.operators.recommend import DEFAULT_AS_OF, recommend_vouchers
from voucherlens.schemas import REQUEST_SCHEMA
from voucherlens.streaming.sources import parquet_stream, run_to_completion


def save_keyed_winners(keyed: DataFrame, path: str) -> None:
    """Materialise the keyed winners so every micro-batch reads the same table."""
    keyed.write.mode("errorifexists").parquet(path)


def run_request_stream(spark: SparkSession, folder: str, winners_path: str, output: str,
                       checkpoint: str, bands: BandScheme = BATCH_BANDS,
                       as_of: str = DEFAULT_AS_OF, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Score every request file that has arrived in ``folder`` and stop."""
    requests = parquet_stream(spark, folder, REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    keyed = spark.read.parquet(winners_path)
    scored = recommend_vouchers(requests, keyed, bands, as_of)
    query = (scored.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_to_completion(query)

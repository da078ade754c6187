"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voucherlens.sources.storage import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later joins are planned from the table's real size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Reading raw assignment exports from Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlens.schemas import FIRST_ORDER


def read_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every Parquet file under ``paths`` as one table, merging schemas.

    Columns missing from some files are null for their rows.  A column stored
    with conflicting types in two files fails the read instead of being cast
    silently.  Merging reads every file footer; pass a schema to
    :func:`read_with_schema` when it is known to skip that step.
    """
    if not paths:
        raise ValueError("read_merged needs at least one path")
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_with_schema(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame:
    """Read Parquet files with a known schema; no footer merging."""
    return spark.read.schema(schema).parquet(*paths)


def read_assignment_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw assignment file with its stored schema.

    ``first_order_ts`` is returned as a UTC timestamp at microsecond precision.
    Spark does not read nanosecond Parquet timestamps; when a file holds
    them, the session's ``spark.sql.legacy.parquet.nanosAsLong`` option is
    switched on (it must stay on while the scan runs) so they arrive as
    nanoseconds since the epoch, and the sub-microsecond digits are dropped.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "NANOS" not in str(err):
            raise
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        df = spark.read.parquet(path)
    if FIRST_ORDER in df.columns and isinstance(df.schema[FIRST_ORDER].dataType, T.LongType):
        df = df.withColumn(
            FIRST_ORDER,
            F.timestamp_micros(F.floor(F.col(FIRST_ORDER) / F.lit(1000)).cast("long")),
        )
    return df


def stream_path(data_dir: str, name: str) -> str:
    """Path that a file stream reads table ``name`` from, be it one file or a folder of files.

    A stream lists folders; the pattern makes it list the table itself.
    """
    return f"{table_path(data_dir, name)}*"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

"""Write-once outputs resolved through a commit log.

Nothing is ever replaced in place.  Every write of a batch goes to its own new
attempt folder (``batch=<n>/attempt=<id>``); when the write has finished, one
row naming the batch and attempt is appended to the folder's ``_commits``
log.  Readers take, for every batch, the latest committed attempt, and skip
folders that were never committed (a write that stopped midway).

This gives the three properties the jobs rely on without deleting anything:
a replayed batch simply commits a newer attempt with the same rows; a rerun
of a job replaces the earlier output for every reader; and readers never see
a half-written batch.  Attempt identifiers start with a millisecond clock so
"latest" is their text order.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def new_attempt_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, path: str, batch: int, attempt: str) -> None:
    """Record that ``attempt`` holds the complete rows of ``batch``."""
    (spark.createDataFrame([(int(batch), attempt)], COMMIT_SCHEMA)
     .write.mode("append").parquet(f"{path}/{COMMITS}"))


def commit_log(spark: SparkSession, path: str) -> DataFrame:
    """All commit rows of ``path`` (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def current_attempts(spark: SparkSession, path: str) -> DataFrame:
    """``batch, attempt``: the latest committed attempt of every batch."""
    return commit_log(spark, path).groupBy("batch").agg(F.max("attempt").alias("attempt"))


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest committed batch number, if any (below ``before``, where given)."""
    log = commit_log(spark, path)
    return (log if before is None else log.filter(F.col("batch") < before)).agg(F.max("batch")).first()[0]


def committed_sql(path: str) -> str:
    """A table expression for SQL: the current attempts under ``path``, whenever it is read."""
    return (f"(SELECT data.* FROM parquet.`{path}` data JOIN (SELECT batch, max(attempt) AS attempt "
            f"FROM parquet.`{path}/{COMMITS}` GROUP BY batch) USING (batch, attempt))")


def write_attempt(df: DataFrame, path: str, batch: int, partition_by=(), fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` as a new attempt of ``batch`` under ``path`` and commit it."""
    attempt = new_attempt_id()
    (df.withColumns({"batch": F.lit(int(batch)).cast("long"), "attempt": F.lit(attempt)})
     .write.mode("append").format(fmt).options(**(options or {}))
     .partitionBy("batch", "attempt", *partition_by).save(path))
    commit(df.sparkSession, path, batch, attempt)
    return attempt


def read_committed(spark: SparkSession, path: str, schema: T.StructType,
                   partition_types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Rows of the current attempt of every committed batch, with ``batch``.

    ``schema`` lists the data columns; ``partition_types`` the extra partition
    columns written with :func:`write_attempt` (besides batch and attempt).
    """
    fields = list(schema.fields) + [
        T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())
    ] + [T.StructField(n, t) for n, t in (partition_types or {}).items()]
    full = T.StructType(fields)
    if latest_batch(spark, path) is None:
        return spark.createDataFrame([], full).drop("attempt")
    data = spark.read.schema(full).option("basePath", path).parquet(path)
    return data.join(current_attempts(spark, path), ["batch", "attempt"], "left_semi").select(
        *full.names).drop("attempt")


def latest_attempt_path(spark: SparkSession, path: str, batch: int = 0) -> str:
    """Folder of the current attempt of ``batch`` (for files read by path)."""
    found = current_attempts(spark, path).filter(F.col("batch") == batch).first()
    if found is None:
        raise FileNotFoundError(f"no committed output under {path}")
    return f"{path}/batch={batch}/attempt={found.attempt}"

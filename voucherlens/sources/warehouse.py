"""Warehouse tables and views in the Spark catalog.

The segmented history lives in an external Parquet table whose location is
versioned: a refresh writes the new rows to a fresh folder and then points the
table at it in one catalog update.  Readers therefore see either the old or the
new table, never a half-written one, and a refresh that stops midway leaves
only an unreferenced folder behind; running it again ends in the same state as
one uninterrupted run.  Earlier versions are left in place for readers still
scanning them.

The two winner views are stored SQL over the table, so they follow every
reload without being redefined.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voucherlens.schemas import FREQUENCY, RECENCY, SEGMENTED_SCHEMA

SCHEMA = "customer"
TABLE = "voucher_assignment_segmented"
FREQUENCY_VIEW = "frequency_voucher_details_view"
RECENCY_VIEW = "recency_voucher_details_view"


def _ddl_columns(schema=SEGMENTED_SCHEMA) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_schema(spark: SparkSession, schema: str, root: str) -> None:
    """Create the schema if absent, storing it under ``root``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{root}/{schema}.db'")


def create_table(spark: SparkSession, root: str, schema: str, table: str,
                 columns: T.StructType) -> str:
    """Create the schema and an external Parquet table if absent; returns its name."""
    create_schema(spark, schema, root)
    name = f"`{schema}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(columns)}) USING parquet "
        f"LOCATION '{root}/{schema}/{table}/empty'"
    )
    return name


def create_segmented_table(spark: SparkSession, root: str, schema: str = SCHEMA,
                           table: str = TABLE) -> str:
    """Create the schema and the eight-column table if absent; returns its name."""
    return create_table(spark, root, schema, table, SEGMENTED_SCHEMA)


QUARANTINE_TABLE = "voucher_assignment_quarantine"


def save_quarantine(spark: SparkSession, rejected: DataFrame, root: str,
                    schema: str = SCHEMA, table: str = QUARANTINE_TABLE) -> str:
    """Replace the quarantine table's rows with ``rejected`` (raw columns and reason)."""
    name = create_table(spark, root, schema, table, rejected.schema)
    refresh_table(spark, rejected, name, root)
    return name


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def refresh_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Replace all rows of table ``name`` with ``df``; columns matched by name.

    The rows are written to a new version folder under ``root``; only after
    that write commits is the table pointed at it.  Returns the new location.
    """
    columns = table_columns(spark, name)
    bare = name.replace("`", "").replace(".", "/")
    location = f"{root}/{bare}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.select(*columns).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return location


def winner_view_sql(table: str, segment: str) -> str:
    """SQL of a view with the most-used amount per country and ``segment`` variant.

    The highest count wins and the smallest amount breaks ties; the top row of
    each group comes from a ``max`` over (count, -amount), an aggregate rather
    than a sorted window.
    """
    return f"""
SELECT country_code, {segment}, CAST(-best.neg AS INT) AS voucher_amount
FROM (
  SELECT country_code, {segment},
         max(named_struct('uses', uses, 'neg', -CAST(voucher_amount AS BIGINT))) AS best
  FROM (SELECT country_code, {segment}, voucher_amount, count(voucher_amount) AS uses
        FROM {table} GROUP BY country_code, {segment}, voucher_amount) u
  GROUP BY country_code, {segment}
) w
"""


def publish_winner_views(spark: SparkSession, table: str, schema: str = SCHEMA) -> tuple[str, str]:
    """Create or replace both winner views over ``table``."""
    views = []
    for view, segment in ((FREQUENCY_VIEW, FREQUENCY), (RECENCY_VIEW, RECENCY)):
        name = f"`{schema}`.`{view}`"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {winner_view_sql(table, segment)}")
        views.append(name)
    return views[0], views[1]

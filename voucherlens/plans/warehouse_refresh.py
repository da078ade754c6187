"""Warehouse refresh: load the segmented hand-off and publish the winner views.

Steps: create the schema and table if absent, replace the table's rows with the
hand-off (a versioned write followed by one catalog update), then create or
replace both views.  Every step is idempotent, so running the refresh twice, or
again after it stopped at any point, ends in the state of one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.plans.segment_history import load_segmented_csv
from voucherlens.schemas import FREQUENCY, RECENCY
from voucherlens.sources import warehouse


def refresh_segmented_table(spark: SparkSession, segmented: DataFrame, root: str,
                            schema: str = warehouse.SCHEMA,
                            table: str = warehouse.TABLE) -> str:
    """Create the table if needed, replace its rows with ``segmented`` and publish its views."""
    name = warehouse.create_segmented_table(spark, root, schema, table)
    warehouse.refresh_table(spark, segmented, name, root)
    warehouse.publish_winner_views(spark, name, schema)
    return name


def warehouse_refresh(spark: SparkSession, handoff_path: str, root: str,
                      schema: str = warehouse.SCHEMA, table: str = warehouse.TABLE) -> str:
    """Load the CSV hand-off into the table and publish both views."""
    return refresh_segmented_table(spark, load_segmented_csv(spark, handoff_path), root,
                                   schema, table)


def published_winners(spark: SparkSession, schema: str = warehouse.SCHEMA) -> DataFrame:
    """Both views' rows stacked and tagged with their segment name."""
    f = spark.table(f"`{schema}`.`{warehouse.FREQUENCY_VIEW}`")
    r = spark.table(f"`{schema}`.`{warehouse.RECENCY_VIEW}`")
    return f.select(F.lit(FREQUENCY).alias("segment_name"), "country_code",
                    F.col(FREQUENCY).alias("variant"), "voucher_amount").unionByName(
        r.select(F.lit(RECENCY).alias("segment_name"), "country_code",
                 F.col(RECENCY).alias("variant"), "voucher_amount"))


def recommend_from_views(spark: SparkSession, requests: DataFrame, bands,
                         as_of: str, schema: str = warehouse.SCHEMA) -> DataFrame:
    """Score requests against the published winner views.

    This is the serving path: the views are read as they stand (they follow
    the latest refresh), reduced to the smallest winner per lower-cased
    country, segment and variant, and joined with the requests.
    """
    from voucherlens.operators.recommend import recommend_vouchers
    from voucherlens.operators.winners import keyed_winners

    return recommend_vouchers(requests, keyed_winners(published_winners(spark, schema)),
                              bands, as_of)

"""Reviewing the band definitions: what other bands would do to segments and answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.bands import Band, BandScheme
from voucherlens.functions.country import country_key
from voucherlens.functions.days import elapsed_days
from voucherlens.functions.timestamps import parse_request_time
from voucherlens.operators.recommend import REQUEST_COLUMNS
from voucherlens.operators.segments import days_since_last_order
from voucherlens.schemas import AMOUNT, COUNTRY, FREQUENCY, LAST_ORDER, RECENCY, TOTAL_ORDERS


def value_counts(clean: DataFrame) -> DataFrame:
    """Rows per segment name and value; a few hundred rows however long the history."""
    values = F.array(F.struct(F.lit(FREQUENCY).alias("segment_name"), F.col(TOTAL_ORDERS).cast("int").alias("value")),
                     F.struct(F.lit(RECENCY).alias("segment_name"), days_since_last_order().cast("int").alias("value")))
    return clean.select(F.inline(values)).where("value IS NOT NULL").groupBy("segment_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))


def propose_bands(values: DataFrame, current: BandScheme) -> BandScheme:
    """As many bands per segment as ``current`` has, each with a similar share of the values.

    ``values (segment_name, value, rows)`` counts each value.  Only the edges,
    fewer than there are bands, are brought to the driver.
    """
    wanted = F.create_map(*[F.lit(x) for s, bands in current.segments.items() for x in (s, len(bands))])
    whole = Window.partitionBy("segment_name")
    upto = whole.orderBy("value")
    share = values.select("segment_name", "value", F.sum("rows").over(upto).alias("upto"), F.sum("rows").over(whole).alias("all"),
                          F.min("value").over(whole).alias("least"), F.max("value").over(whole).alias("most"))
    share = share.withColumn("bands", wanted[F.col("segment_name")]).where("bands IS NOT NULL")
    edges = share.withColumn("k", F.explode(F.expr("sequence(1, bands)"))).where("upto * bands >= k * all")
    edges = edges.groupBy("segment_name", "k").agg(F.min("value").alias("edge"), F.first("least").alias("least"), F.first("most").alias("most"))
    found: dict[str, tuple[int, set[int]]] = {}
    for r in edges.collect():
        found.setdefault(r.segment_name, (r.least, set()))[1].update({r.edge} - {r.most})
    return BandScheme("proposed", {segment: _bands_between(least, sorted(inner)) for segment, (least, inner) in found.items()})


def _bands_between(least: int, edges: list[int]) -> tuple[Band, ...]:
    lowers = [least, *[e + 1 for e in edges]]
    return tuple(Band(f"{low}-{high}" if high is not None else f"{low}+", low, high, i + 1)
                 for i, (low, high) in enumerate(zip(lowers, [*edges, None], strict=True)))


def band_edge_proposals(values: DataFrame, current: BandScheme) -> DataFrame:
    """Current and proposed bands of each segment, with the rows and share each one holds.

    ``values`` is what :func:`value_counts` returns, best written to a table first, as it is read twice.
    """
    proposed = propose_bands(values, current)
    listed, holding = [], []
    for scheme in (current, proposed):
        for segment, bands in scheme.segments.items():
            listed += [(scheme.name, segment, b.variant, b.position, b.lower, b.upper) for b in bands]
            place = reduce(lambda a, b: a.when(b.holds(F.col("value")), b.position), bands, F)
            holding.append(F.when(F.col("segment_name") == segment, F.struct(F.lit(scheme.name).alias("scheme"), place.alias("position"))))
    totals = values.groupBy("segment_name").agg(F.sum("rows").alias("all"))
    held = values.select("segment_name", "rows", F.explode(F.array_compact(F.array(*holding))).alias("band"))
    held = held.groupBy("segment_name", "band.scheme", "band.position").agg(F.sum("rows").alias("rows"))
    bands = values.sparkSession.createDataFrame(
        listed, "scheme string, segment_name string, variant string, position int, lower_bound int, upper_bound int")
    rows = F.coalesce("rows", F.lit(0))
    return bands.join(held, ["scheme", "segment_name", "position"], "left").join(totals, "segment_name", "left").select(
        "scheme", "segment_name", "variant", "position", "lower_bound", "upper_bound", rows.alias("rows"), (rows / F.col("all")).alias("share"))


def serving_scheme_impact(requests: DataFrame, batch_keyed: DataFrame, serving_keyed: DataFrame,
                          batch: BandScheme, serving: BandScheme, as_of: Column) -> DataFrame:
    """How answers to recency requests change if both sides used the serving bands.

    The keyed winners come from a history labelled by the scheme of their name.
    Requests are counted per country and bands first, so only those counts are
    joined with the winners.
    """
    last = parse_request_time(LAST_ORDER)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUEST_COLUMNS])
    days = elapsed_days(last, as_of)
    counts = requests.where(complete & (F.col("segment_name") == RECENCY) & last.isNotNull()).groupBy(
        country_key(COUNTRY).alias("key"), batch.label(RECENCY, days).alias("batch_variant"),
        serving.label(RECENCY, days).alias("serving_variant")).agg(F.count(F.lit(1)).alias("n"))
    for name, keyed in (("batch", batch_keyed), ("serving", serving_keyed)):
        amounts = keyed.where(F.col("segment_name") == RECENCY).select(
            F.col("country_key").alias("key"), F.col("variant").alias(f"{name}_variant"), F.col(AMOUNT).alias(name))
        counts = counts.join(amounts, ["key", f"{name}_variant"], "left")
    of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counts.groupBy("batch_variant", "serving_variant").agg(
        F.sum("n").alias("requests"), of(F.col("batch").isNotNull()).alias("batch_answered"),
        of(F.col("serving").isNotNull()).alias("serving_answered"), of(~F.col("batch").eqNullSafe(F.col("serving"))).alias("changed"))

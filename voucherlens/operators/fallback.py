"""Recommendations for customers whose country has little history of its own.

An amount's share in a country is pulled towards its share in all countries, as
if :data:`PRIOR_ROWS` more assignments had been given there in the proportions of
the wider group.  With many rows of its own a country decides for itself; with
few, the wider group does.  The groups are all rows, one variant's rows, and that
variant's rows in one country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.functions.country import country_key
from voucherlens.schemas import AMOUNT, COUNTRY, LAST_ORDER, TOTAL_ORDERS

#: Assignments that the wider group's shares count for.
PRIOR_ROWS = 20
#: Shares that differ by less are a tie, which the smallest amount wins.
TIE = 1e-9

_VARIANT = ["segment_name", "variant"]
_COUNTRY = ["country_key", *_VARIANT]


def amount_shares(usage: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``share`` per amount over all rows, per variant, and per lower-cased country and variant.

    ``usage`` counts uses per segment name, country, variant and amount.  Each
    group has a share for every amount of the history, given there or not, so the
    result is as large as groups times distinct amounts, however long the history.
    """
    # Every row is counted once per segment name, which leaves shares over all rows as they are.
    uses = usage.groupBy(AMOUNT).agg(F.sum("uses").alias("uses"))
    everywhere = uses.crossJoin(F.broadcast(uses.agg(F.sum("uses").alias("rows")))).select(
        AMOUNT, (F.col("uses") / F.col("rows")).alias("share"))
    labelled = usage.where("variant is not null")
    variants = _pulled(labelled, _VARIANT, everywhere, [])
    keyed = labelled.where(F.col(COUNTRY).isNotNull()).withColumn("country_key", country_key(COUNTRY))
    return everywhere, variants, _pulled(keyed, _COUNTRY, variants, _VARIANT)


def _pulled(usage: DataFrame, group: list[str], wider: DataFrame, shared: list[str]) -> DataFrame:
    """Shares within ``group``, pulled towards those of the ``wider`` group, which has the columns ``shared``."""
    uses = usage.groupBy(*group, AMOUNT).agg(F.sum("uses").alias("uses"))
    rows = uses.groupBy(*group).agg(F.sum("uses").alias("rows"))
    wider = wider.withColumnRenamed("share", "prior")
    every = rows.join(wider, shared) if shared else rows.crossJoin(F.broadcast(wider))
    share = (F.coalesce("uses", F.lit(0)) + PRIOR_ROWS * F.col("prior")) / (F.col("rows") + PRIOR_ROWS)
    return every.join(uses, [*group, AMOUNT], "left").select(*group, AMOUNT, share.alias("share"))


def best_amounts(shares: DataFrame, group: list[str]) -> DataFrame:
    """The amount with the highest share in each group."""
    top = shares.groupBy(*group).agg(F.max("share").alias("top"), F.collect_list(F.struct("share", AMOUNT)).alias("shares"))
    leading = F.filter("shares", lambda s: s["share"] >= F.col("top") - TIE)
    return top.select(*group, F.array_min(F.transform(leading, lambda s: s[AMOUNT])).alias("best"))


def recommend_with_fallback(scored: DataFrame, usage: DataFrame) -> DataFrame:
    """Answer anew the ``scored`` requests that have a variant, and say which ``level`` of history answered.

    ``level`` is ``country``, ``variant`` or ``all``, the narrowest that has
    assignments.  Requests rejected for another reason keep their status.  Only
    without any history does a request end in ``no_match``.
    """
    everywhere, variants, countries = amount_shares(usage)
    named = lambda best, keys, name: best.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col("best").alias(name))
    by_country = named(best_amounts(countries, _COUNTRY), _COUNTRY, "in_country")
    by_variant = named(best_amounts(variants, _VARIANT), _VARIANT, "in_variant")
    overall = best_amounts(everywhere, []).select(F.col("best").alias("overall"))
    same = lambda keys, name: [F.col(k) == F.col(f"{name}_{k}") for k in keys]
    found = (scored.withColumn("country_key", country_key(COUNTRY))
             .join(by_country, same(_COUNTRY, "in_country"), "left")
             .join(by_variant, same(_VARIANT, "in_variant"), "left")
             .crossJoin(F.broadcast(overall)))
    amount = F.coalesce("in_country", "in_variant", "overall")
    open_ = F.col("status").isin("ok", "no_match")
    answered = open_ & amount.isNotNull()
    level = (F.when(F.col("in_country").isNotNull(), "country").when(F.col("in_variant").isNotNull(), "variant").otherwise("all"))
    status = F.when(answered, "ok").when(open_, "no_match").otherwise(F.col("status"))
    return found.select("customer_id", COUNTRY, LAST_ORDER, TOTAL_ORDERS, "segment_name", "variant",
                        F.when(answered, amount).alias(AMOUNT), F.when(answered, level).alias("level"), status.alias("status"))

"""Country spellings that probably mean the same country.

Two strings that differ by one slip (a character added, dropped, replaced, or
two neighbours swapped) become equal when the right character is left out of one
or both.  So every spelling is listed under itself and under all it becomes when
one character is left out, and only spellings listed together are compared.  A
list holds strings that differ in one place, so no list grows with the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.schemas import COUNTRY


def spelling_counts(*tables: DataFrame) -> DataFrame:
    """``spelling, form, rows``: rows of all ``tables`` per country spelling, and the form it is compared in.

    The form is lower-cased and has no spaces around it.  Missing and blank
    spellings are left out.
    """
    counts = [t.groupBy(F.col(COUNTRY).alias("spelling")).agg(F.count(F.lit(1)).alias("rows")) for t in tables]
    counts = reduce(DataFrame.unionByName, counts).groupBy("spelling").agg(F.sum("rows").alias("rows"))
    return counts.select("spelling", F.trim(F.lower("spelling")).alias("form"), "rows").where("form != ''")


def one_slip_apart(forms: DataFrame) -> DataFrame:
    """``left, right``: the pairs of distinct ``form`` that one slip turns into each other, each once."""
    # ``at`` is the place of the character left out, 0 for the form itself.
    left_out = F.expr(
        "transform(sequence(0, length(form)), at -> struct(at, substring(form, at, int(at > 0)) as gone, "
        "xxhash64(if(at = 0, form, concat(substring(form, 1, at - 1), substring(form, at + 1)))) as rest))")
    listed = forms.select("form", F.length("form").alias("size"), F.explode(left_out).alias("x")).select("form", "size", "x.*")
    side = lambda name: listed.select("rest", *[F.col(c).alias(f"{name}_{c}") for c in ("form", "size", "at", "gone")])
    # One is the other with a character more; or both lack one, at the same place or swapped with its neighbour.
    longer = F.expr("left_size = right_size + 1 and right_at = 0 and left_at > 0")
    replaced = F.expr("left_size = right_size and left_at = right_at and left_at > 0 and left_form < right_form")
    swapped = F.expr("left_size = right_size and left_at + 1 = right_at and left_at > 0 and left_gone = right_gone and left_form != right_form")
    pairs = side("left").join(side("right"), "rest").where(longer | replaced | swapped)
    first, second = F.least("left_form", "right_form"), F.greatest("left_form", "right_form")
    return pairs.select(first.alias("left"), second.alias("right")).distinct()


def country_spelling_matches(counts: DataFrame) -> DataFrame:
    """Pairs of different spellings whose forms are equal (0 slips) or one slip apart.

    ``counts`` is what :func:`spelling_counts` returns.
    """
    near = one_slip_apart(counts.select("form").distinct())
    same = counts.select(F.col("form").alias("left"), F.col("form").alias("right")).distinct()
    forms = near.withColumn("slips", F.lit(1)).unionByName(near.select(
        F.col("right").alias("left"), F.col("left").alias("right"), F.lit(1).alias("slips"))).unionByName(same.withColumn("slips", F.lit(0)))
    one = counts.select(F.col("form").alias("left"), "spelling", "rows")
    other = counts.select(F.col("form").alias("right"), F.col("spelling").alias("other_spelling"), F.col("rows").alias("other_rows"))
    return forms.join(one, "left").join(other, "right").where("spelling < other_spelling").select(
        "spelling", "other_spelling", "slips", "rows", "other_rows")

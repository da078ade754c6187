"""Personal data: known formats, and identifiers that only their context gives away.

Emails, IP addresses, payment cards and phone numbers have formats of their
own.  They, and long hexadecimal keys, are also the seeds of a search for
identifiers without such a format: the label in front of a seed ("token =",
"contact:") becomes a pattern, patterns and the values behind them score each
other over some rounds, and what a trusted pattern introduces is reported too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.stored import stored
from voucherlens.llm.words import text_or_empty

#: Kinds with a format, in the order in which spans are listed.
FORMATS = ("email", "ip", "card", "phone")
#: The kind of identifiers found by their context.
BY_CONTEXT = "id"
#: Rounds in which patterns and values score each other.
ROUNDS = 3
#: A pattern needs this score, and this many different values that are surely identifiers.
MIN_PATTERN_SCORE = 0.7
MIN_PATTERN_VALUES = 5

# Possessive quantifiers and the look-behinds find what the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    [0-9]+(\.[0-9]+){3}    [0-9]([ -]?[0-9])+
# find, without trying every start inside a long run of letters or digits.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CLUES = {"email": "@", "ip": ".", "phone": "+"}
#: A label, its mark, and the value behind it.
_LABELLED = r"""(?<!\p{L})\p{L}{2,20}+\x20?[:=#]\x20?["']?[A-Za-z0-9+][A-Za-z0-9._%+@/-]{7,}+"""
_VALUE = r"""[A-Za-z0-9+][A-Za-z0-9._%+@/-]{7,}+$"""
_KEY = r"^[0-9A-Fa-f]{32,}$"


def _is_card(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    doubled = lambda d, i: F.when(i % 2 == 1, (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int"))
    total = F.aggregate(F.transform(digits, lambda d, i: doubled(d, i).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x)
    count = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(count.between(13, 19), total % 10 == 0).otherwise(False)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*(2(5[6-9]|[6-9][0-9])|[3-9][0-9]{2}|[1-9][0-9]{3,})(\.|$)")
    if kind == "card":
        return _is_card(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Every ``valid`` match of ``pattern`` with its place: an array of ``(start, end, value)``.

    Places are code points, the end is exclusive.  They come from the lengths of
    the matches and of the text between them.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    spans = "array<struct<start:bigint,end:bigint,value:string>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))

    def add(acc, pair):
        begin = acc["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        # The array is copied for each match added, so the many that are not valid never enter it.
        spans = F.when(valid(pair["value"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(F.filter(pairs, lambda pair: pair["value"].isNotNull()), start, add, lambda acc: acc["spans"])


def with_formats(documents: DataFrame) -> DataFrame:
    """Add a column per kind of :data:`FORMATS` with its valid matches."""
    documents = documents.withColumn("_text", text_or_empty())
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    for kind in FORMATS:
        clue = F.contains("_text", F.lit(_CLUES[kind])) if kind in _CLUES else F.lit(True)
        possible = clue & F.col("_text").rlike(_PATTERNS[kind])
        found = located(F.col("_text"), _PATTERNS[kind], partial(_valid, kind))
        documents = documents.withColumn(f"_{kind}", F.when(possible, found).otherwise(none))
    return documents


def _labelled(found: DataFrame) -> DataFrame:
    """Values with a label in front: ``row, pattern, value, start, end, seed``."""
    text = F.col("_text")
    spans = F.when(text.rlike(_LABELLED), located(text, _LABELLED))
    df = found.select("row", F.explode(spans).alias("span"), *[f"_{kind}" for kind in FORMATS])
    value = F.regexp_extract("span.value", _VALUE, 0)
    label = F.expr("left(span.value, length(span.value) - length(value))")
    df = df.withColumn("value", value).withColumn("pattern", F.lower(F.regexp_replace(label, r"""[\x20"']""", "")))
    df = df.withColumn("end", F.col("span.end")).withColumn("start", F.expr("end - length(value)"))
    known = reduce(lambda a, b: a | b, [F.exists(f"_{kind}", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start"))) for kind in FORMATS])
    df = df.where(F.regexp_count("value", F.lit("[0-9]")) >= 3)
    return df.select("row", "pattern", "value", "start", "end", known.alias("known"), (known | F.col("value").rlike(_KEY)).alias("seed"))


def trusted_patterns(values: DataFrame) -> DataFrame:
    """The patterns whose values are identifiers, by mutual scoring.

    ``values (pattern, value, seed)`` is a graph of patterns and values.  A seed
    scores 1.  In each round a pattern scores the mean of its different values,
    and any other value the best score among its patterns.
    """
    links = values.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    scored = stored(links.withColumn("score", F.col("seed").cast("double")), "values")
    for _ in range(ROUNDS):
        patterns = stored(scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum(F.col("seed").cast("int")).alias("sure")), "patterns")
        best = scored.where("not seed").join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("best"))
        raised = F.when(F.col("seed"), F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = stored(scored.join(best, "value", "left").select("pattern", "value", "seed", raised.alias("score")), "values")
    trusted = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum(F.col("seed").cast("int")).alias("sure"))
    return trusted.where((F.col("trust") >= MIN_PATTERN_SCORE) & (F.col("sure") >= MIN_PATTERN_VALUES)).select("pattern")


def personal_data(documents: DataFrame) -> DataFrame:
    """The documents with a column ``spans`` of the personal data in their text.

    Takes ``doc_id`` and ``text`` and passes all columns on (an own column called
    ``spans`` is replaced).  ``spans`` is an array of ``(kind, start, end,
    value)``, by kind (``email``, ``ip``, ``card``, ``phone``, ``id``) and start;
    places are code points, the end is exclusive.  Kinds are searched each on its
    own and may overlap; ``id`` spans overlap none of the others.

    A null text counts as empty and has no spans.  Repeated rows get equal spans;
    an empty table gives an empty result.
    """
    names = [c for c in documents.columns if c != "spans"]
    # Rows are told apart by their content, as ids may repeat or be null.
    documents = documents.select("doc_id", "text", F.struct(*names).alias("document"))
    found = with_formats(documents).withColumn("row", F.struct("doc_id", F.xxhash64("_text")))
    labelled = stored(_labelled(found), "labelled")
    extra = labelled.where("not known").join(trusted_patterns(labelled), "pattern")
    extra = extra.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("_id"))
    joined = found.join(extra.withColumnRenamed("row", "_row"), F.col("row").eqNullSafe(F.col("_row")), "left")
    listed = [F.transform(F.coalesce(f"_{kind}", F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")),
                          lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
              for kind in (*FORMATS, BY_CONTEXT)]
    return joined.select("document.*", F.concat(*listed).alias("spans"))


def redacted(found: DataFrame) -> DataFrame:
    """Replace every span of :func:`personal_data` in ``text`` by its kind in brackets.

    Where spans overlap, the one that starts first (then the longest) is replaced
    and its replacement covers all of them.
    """
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(acc, span):
        between = F.substring(F.col("text"), (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        added = F.when(span["start"] >= acc["at"], F.concat(acc["parts"], F.array(between, F.concat(F.lit("["), span["kind"], F.lit("]"))))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], -span["back"]).alias("at"), added.alias("parts"))

    tail = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col("text"), (acc["at"] + 1).cast("int"), F.length("text")))
    text = F.when(F.size("spans") > 0, F.aggregate(spans, start, replace, tail)).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("spans")

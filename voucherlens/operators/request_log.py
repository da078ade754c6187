"""Logged requests, each seen from its own time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.functions.country import country_key
from voucherlens.functions.days import elapsed_days, utc_date
from voucherlens.functions.timestamps import parse_request_time
from voucherlens.operators.recommend import classified_requests
from voucherlens.schemas import AMOUNT, COUNTRY, FREQUENCY, LAST_ORDER, RECENCY, TOTAL_ORDERS

_KEY = ["country_key", "segment_name", "variant", "month"]


def logged_once(log: DataFrame) -> DataFrame:
    """The log without repeated entries of a request."""
    return log.dropDuplicates(["request_id"])


def winners_by_month(runs: DataFrame, last_day: dt.date) -> DataFrame:
    """For each lower-cased country, segment, variant and month: ``periods`` with the amounts in force.

    ``runs`` are unbroken runs of days with one winner, as
    :func:`voucherlens.operators.winner_history.winner_runs` finds them.  A request
    is answered by the winner of the day before, so a period begins a day after its
    run; periods still open end on ``last_day``.  A month has one period per change
    of winner at most, for each spelling of the country.
    """
    first, last = F.date_add("day", 1), F.coalesce("next", F.lit(last_day))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    periods = runs.where((first <= last) & F.col(COUNTRY).isNotNull()).select(
        country_key(COUNTRY).alias("country_key"), "segment_name", "variant",
        F.struct(first.alias("first"), last.alias("last"), F.col(AMOUNT).alias("amount")).alias("period"), F.explode(months).alias("month"))
    return periods.groupBy(*_KEY).agg(F.collect_list("period").alias("periods"))


def answer_logged_requests(log: DataFrame, runs: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """Each logged request with the answer it would have had at its own time.

    Only assignments of earlier days count.  The join meets a request with one row,
    the winners of its month, so it never multiplies requests.
    """
    requests = classified_requests(logged_once(log), bands, F.col("requested_at"), keep=["request_id", "requested_at"])
    requests = requests.withColumn("day", utc_date("requested_at")).withColumn("month", F.trunc("day", "month"))
    last_day = requests.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    known = winners_by_month(runs, last_day).select(*[F.col(c).alias(f"won_{c}") for c in _KEY], "periods")
    found = requests.join(known, [F.col(c) == F.col(f"won_{c}") for c in _KEY], "left")
    in_force = F.filter("periods", lambda p: F.col("day").between(p["first"], p["last"]))
    found = found.withColumn("found", F.array_min(F.transform(in_force, lambda p: p["amount"])))
    status = F.coalesce("rejected", F.when(F.col("found").isNull(), "no_match"), F.lit("ok"))
    return found.select("request_id", "requested_at", "customer_id", COUNTRY, "segment_name", "variant",
                        F.when(status == "ok", F.col("found")).alias(AMOUNT), status.alias("status"))


def customer_segment_moves(log: DataFrame, bands: BandScheme = BATCH_BANDS) -> DataFrame:
    """How many customers moved between which variants from one request to their next.

    A request is classified by both segments, whichever it asked for.  Requests
    without a customer id belong to nobody known and make no moves.
    """
    days = elapsed_days(parse_request_time(LAST_ORDER), F.col("requested_at"))
    variants = F.struct(bands.label(FREQUENCY, F.col(TOTAL_ORDERS)).alias(FREQUENCY), bands.label(RECENCY, days).alias(RECENCY))
    seen = logged_once(log).where("customer_id is not null").select("customer_id", "requested_at", "request_id", variants.alias("from"))
    following = F.lead("from").over(Window.partitionBy("customer_id").orderBy("requested_at", "request_id"))
    moves = seen.select("customer_id", "from", following.alias("to")).where("to is not null")
    named = F.array(*[F.struct(F.lit(s).alias("segment_name"), F.col(f"from.{s}").alias("from_variant"), F.col(f"to.{s}").alias("to_variant"))
                      for s in (FREQUENCY, RECENCY)])
    group = ["segment_name", "from_variant", "to_variant"]
    own = moves.select("customer_id", F.explode(named).alias("move")).select("customer_id", "move.*").groupBy("customer_id", *group).agg(F.count(F.lit(1)).alias("moves"))
    counted = own.groupBy(*group).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("customers"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("segment_name", "from_variant")))

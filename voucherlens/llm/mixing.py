"""Mixing sources to target weights over output shards.

Every source is cut into blocks of documents by a hash.  Its target says how
many of its blocks the mix uses, some of them twice.  A splitting tree deals
these block quotas out to the shards: at each node the left half's share of
every source is one multivariate hypergeometric draw, so shards differ only as
fairly drawn hands do and the totals stay exact.  Each source's blocks, in
random order, are then handed to the shards by their quotas and shuffled there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.llm.stored import stored
from voucherlens.llm.words import word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix, in percent of all words.
MIX_PERCENT = 150
#: A source is used at most this many times over.
MAX_REPEATS = 2
#: Words in a block, on average.
BLOCK_WORDS = 100_000
#: Words in an output shard, on average.
SHARD_WORDS = 10_000_000
SEED = 7


def _random(*parts: Column | int) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone, so reruns agree."""
    value = F.xxhash64(F.lit(SEED), *[F.lit(x) if isinstance(x, int) else x for x in parts])
    return F.pmod(value, F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` for ``sizes (source, source_size)``.

    Sources share the mix by weight.  Where a target would pass the most
    allowed, it stops there and the rest is shared again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    sources = stored(sizes.withColumn("weight", weight.cast("double")), "sources")
    limit = F.col("source_size") * float(MAX_REPEATS)
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * MIX_PERCENT / 100
    level = 0.0
    while True:
        full = F.col("weight") * level >= limit
        weights, held = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit))).first()
        raised = (wanted - (held or 0)) / weights if weights else level
        if raised <= level:
            return sources.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))
        level = raised


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(total: Column, places: Column, marked: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` things are in ``places`` of them, drawn by a ``chance`` from 0 to 1.

    Likelihoods are added up from the likeliest number on, first upwards, then
    downwards, each from the one before it, until they pass ``chance`` of their sum.
    That takes some standard deviations of steps, however many things there are.
    """
    share = marked / F.greatest(total, F.lit(1))
    known = F.struct(
        total.cast("double").alias("total"), places.cast("double").alias("places"), marked.cast("double").alias("marked"), chance.alias("chance"),
        F.floor((marked + 1.0) * (places + 1.0) / (total + 2.0)).cast("double").alias("mode"),
        (12 * F.sqrt(places * share * (1 - share)) + 20).cast("int").alias("reach"))

    def walked(x: Column, step: int, goal: Column) -> Column:
        rest = x["total"] - x["marked"] - x["places"]
        upwards = lambda k: (x["marked"] - k) * (x["places"] - k) / ((k + 1) * (rest + k + 1))
        downwards = lambda k: k * (rest + k) / ((x["marked"] - k + 1) * (x["places"] - k + 1))
        ratio = upwards if step > 0 else downwards
        state = lambda k, weight, sum_: F.struct(k.alias("k"), weight.alias("weight"), sum_.alias("sum"))
        further = lambda at: _bound(at["weight"] * ratio(at["k"]), lambda weight: F.when(
            weight > 0, state(at["k"] + step, weight, at["sum"] + weight)).otherwise(at))
        return F.aggregate(F.sequence(F.lit(1), x["reach"]), state(x["mode"], F.lit(1.0), F.lit(1.0)),
                           lambda at, _: F.when(at["sum"] > goal, at).otherwise(further(at)))

    def drawn(x: Column) -> Column:
        everything = F.lit(float("inf"))
        sums = F.struct(walked(x, 1, everything)["sum"].alias("up"), (walked(x, -1, everything)["sum"] - 1).alias("down"))
        return _bound(sums, lambda s: _bound(x["chance"] * (s["up"] + s["down"]), lambda goal: F.when(
            goal < s["up"], walked(x, 1, goal)["k"]).otherwise(walked(x, -1, goal - s["up"] + 1)["k"])))

    return _bound(known, drawn).cast("long")


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """``source, shard, n``: how many blocks of each source every shard gets.

    ``quotas (source, n)`` has the blocks to deal out, one row per source.  The
    sources of a node travel in one row, as there are few of them.
    """
    nodes = quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "quotas")
    for level in range((shards - 1).bit_length()):
        nodes = nodes.withColumn("left_width", F.expr("cast(ceil(width / 2) as int)"))
        nodes = nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (sum, q) -> sum + q.n)")).withColumn("taken", _left_half(level))
        halves = ("array(struct(shard as shard, left_width as width, zip_with(quotas, taken, (q, t) -> struct(q.source as source, t as n)) as quotas), "
                  "struct(shard + left_width as shard, width - left_width as width, zip_with(quotas, taken, (q, t) -> struct(q.source as source, q.n - t as n)) as quotas))")
        nodes = nodes.select(F.explode(F.expr(halves)).alias("half")).select("half.*").where("width > 0")
    return nodes.select("shard", F.explode("quotas").alias("q")).select("q.source", "shard", "q.n").where("n > 0")


def _left_half(level: int) -> Column:
    """How many blocks of each source of a node go to its left half, which they fill exactly.

    Sources are drawn one after the other, each from the places and blocks that
    those before it leave.
    """
    places = F.round(F.col("total") * F.col("left_width") / F.col("width")).cast("long")
    start = F.struct(F.col("total").alias("left"), places.alias("places"), F.array().cast("array<bigint>").alias("taken"))

    def dealt(node: Column, quota: Column) -> Column:
        count = hypergeometric(node["left"], node["places"], quota["n"], _random(level, F.col("shard"), quota["source"]))
        return _bound(count, lambda n: F.struct((node["left"] - quota["n"]).alias("left"), (node["places"] - n).alias("places"),
                                                F.concat(node["taken"], F.array(n)).alias("taken")))

    return F.aggregate("quotas", start, dealt, lambda node: node["taken"])


def allotted(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Every document with the output shards that the mix takes it to, none, one or two.

    Takes ``source`` and ``text``, or instead of a text its ``size`` in words.  All
    columns are passed on, but for those added: ``mix_size`` (words),
    ``mix_source_size`` and ``mix_target`` (of the source), ``mix_place`` (the
    row's place within its source, from 0 to 1) and ``mix_shards``.  Columns cannot
    be maps, which have no hash.

    Sources are taken in code-point order, null being the last source of its
    own.  A null or empty text has no words; such documents are taken as often
    as their block is.  Rows are told apart by their content, so ids may be missing
    or repeated; rows equal in all columns are taken alike.  No row is taken more
    than ``MAX_REPEATS`` times.  An empty table gives an empty result, and reruns
    give the same one.
    """
    own = ["mix_size", "mix_source_size", "mix_target", "mix_place", "mix_shards"]
    names = [c for c in documents.columns if c not in own]
    place = _random(*[F.col(c) for c in names])
    documents = documents.select("source", (word_count() if size is None else size).alias("mix_size"), place.alias("place"), F.struct(*names).alias("document"))
    sized = stored(documents.select("source", "place", F.col("mix_size").alias("size")), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    uses = stored(_block_uses(sized, targets), "uses")
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = _dealt(uses.withColumn("copy", F.explode(F.expr("sequence(1, uses)"))), max(1, round(total / SHARD_WORDS)))
    slots = slots.groupBy(F.col("source").alias("slot_source"), F.col("block").alias("slot")).agg(F.collect_list(F.struct("until", "mix_shard")).alias("slots"))
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1))
    known = targets.select(F.col("source").alias("name"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), blocks.alias("blocks"))
    mixed = documents.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    mixed = mixed.join(stored(slots, "slots"), (F.col("block") == F.col("slot")) & F.col("source").eqNullSafe(F.col("slot_source")), "left")
    taken = F.filter(F.coalesce("slots", F.array().cast(slots.schema["slots"].dataType)), lambda slot: F.col("place") <= slot["until"])
    return mixed.select("document.*", "mix_size", "mix_source_size", "mix_target", F.col("place").alias("mix_place"),
                        F.transform(taken, lambda slot: slot["mix_shard"]).alias("mix_shards"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as :func:`allotted` says.

    Instead of ``mix_place`` and ``mix_shards`` they have ``mix_shard`` and
    ``mix_order``, a random number; sorting by it within a shard shuffles the shard.
    """
    mix = allotted(documents.drop("mix_shard", "mix_order"))
    mix = mix.select("*", F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    order = _random(F.col("mix_place"), F.col("mix_copy"), F.col("mix_shard"))
    return mix.withColumn("mix_order", order).drop("mix_place", "mix_shards", "mix_copy")


def _block_uses(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, block, uses, until``: how often the mix uses each block.

    Every source is used as often as fits its target whole.  The rest comes from
    its blocks in random order; of the block in which the target is met, only
    documents up to the place ``until`` are used.  Places are positions of
    documents within their source, from 0 to 1.
    """
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1))
    plan = targets.withColumn("blocks", blocks).withColumn("whole", F.expr("cast(floor(target / greatest(source_size, 1)) as int)"))
    plan = plan.withColumn("rest", F.expr("target - whole * source_size")).withColumnRenamed("source", "name")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    block = ["name", "block", "whole", "rest"]
    sums = placed.groupBy(*block).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("name").orderBy(_random(F.col("name"), F.col("block")), "block").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(sums.withColumn("open", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0))), "blocks")
    met = sums.where("open > 0 and open < words").select(F.col("name").alias("met_name"), F.col("block").alias("met_block"), "open")
    last = placed.join(met, F.col("name").eqNullSafe(F.col("met_name")) & (F.col("block") == F.col("met_block")))
    upto = Window.partitionBy("name", "block").orderBy("place")
    # A document is in if most of it still fits, so the miss is half a document at most.
    last = last.withColumn("sum", F.sum("size").over(upto)).where(F.col("sum") - F.col("size") / 2 <= F.col("open"))
    last = last.groupBy("name", "block").agg(F.max("place").alias("until")).withColumn("uses", F.lit(1))
    again = sums.select("name", "block", F.lit(1.0).alias("until"), (F.col("whole") + (F.col("open") >= F.greatest("words", F.lit(1))).cast("int")).alias("uses"))
    return again.union(last.select("name", "block", "until", "uses")).where("uses > 0").withColumnRenamed("name", "source")


def _dealt(slots: DataFrame, shards: int) -> DataFrame:
    """Give every use of a block a shard, by the quotas drawn."""
    order = Window.partitionBy("source").orderBy(_random(F.col("source"), F.col("block"), F.col("copy")), "block", "copy", "until")
    ranked = stored(slots.withColumn("rank", F.row_number().over(order).cast("long")), "ranked")
    quotas = shard_quotas(ranked.groupBy("source").agg(F.count("*").alias("n")), shards)
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    hands = quotas.withColumn("upto", upto).withColumn("rank", F.explode(F.expr("sequence(upto - n + 1, upto)")))
    hands = hands.select(F.col("source").alias("owner"), "rank", F.col("shard").alias("mix_shard"))
    both = (ranked["rank"] == hands["rank"]) & ranked["source"].eqNullSafe(hands["owner"])
    return ranked.join(hands, both).select(ranked["source"], "block", "until", "copy", "mix_shard")


def shuffled(mix: DataFrame) -> DataFrame:
    """The mix with each shard's documents together, in random order."""
    return mix.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_order")

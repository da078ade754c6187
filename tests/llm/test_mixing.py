from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from voucherlens.llm import mixing
from voucherlens.llm.jobs import source_mix


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 4000)


def test_targets_share_what_full_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 200; b and c share the other 2950 by weights 1 and 2.
    assert got == pytest.approx({"a": 200, "b": 2950 / 3, "c": 2950 * 2 / 3, None: 0})


def test_mix_meets_its_targets_and_repeats_nothing_too_often(spark, small_blocks):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("source"),
                                    F.lit(1).alias("block"), F.lit(1).alias("copy"))
    mix = mixing.mix_sources(docs).cache()
    taken = mix.groupBy("source").agg(F.sum("mix_size").alias("taken"), F.first("mix_target").alias("target")).collect()
    assert len(taken) == 8 and all(abs(r.taken - r.target) <= 8 for r in taken)
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    shards = [r.words for r in mix.groupBy("mix_shard").agg(F.sum("mix_size").alias("words")).collect()]
    assert len(shards) == round(sum(shards) / 4000) and max(shards) < 2 * min(shards)
    assert mix.exceptAll(mixing.mix_sources(docs)).count() == 0
    mix.unpersist()


def test_quotas_are_dealt_out_whole(spark):
    quotas = spark.createDataFrame([("a", 40), ("b", 7), (None, 13)], "source string, n long")
    dealt = mixing.shard_quotas(quotas, 5).collect()
    assert {s: sum(r.n for r in dealt if r.source == s) for s in ("a", "b", None)} == {"a": 40, "b": 7, None: 13}
    assert {sum(r.n for r in dealt if r.shard == k) for k in range(5)} == {12}


@pytest.mark.parametrize(("total", "places", "marked"), [(10, 5, 4), (60, 23, 31), (7, 7, 3), (5, 0, 2), (0, 0, 0)])
def test_draws_follow_the_hypergeometric_distribution(spark, total, places, marked):
    n = 4000
    draw = mixing.hypergeometric(F.lit(total), F.lit(places), F.lit(marked), (F.col("id") + 0.5) / n)
    got = {r.k: r["count"] / n for r in spark.range(n).select(draw.alias("k")).groupBy("k").count().collect()}
    chance = lambda k: comb(marked, k) * comb(total - marked, places - k) / comb(total, places)
    possible = range(max(0, places + marked - total), min(places, marked) + 1)
    assert set(got) <= set(possible) and all(abs(got.get(k, 0) - chance(k)) <= 2 / n for k in possible)


def test_draws_from_many_blocks_take_few_steps(spark):
    draw = mixing.hypergeometric(F.lit(10**9), F.lit(4 * 10**8), F.lit(3 * 10**8), (F.col("id") + 0.5) / 50)
    assert spark.range(50).agg(F.avg(draw)).first()[0] == pytest.approx(1.2 * 10**8, rel=1e-4)


def test_registered_columns_match_a_plain_calculation(spark, scratch, small_blocks):
    rows = [(i % 400 if i % 9 else None, "w " * (i * 7 % 40), [None, "a", "b", "c", "d"][i % 5]) for i in range(2000)]
    rows += [(1, "x " * 4, "a"), (1, "x " * 2, "a"), (5, None, "b"), (6, "long " * 200_000, "c")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = source_mix(spark, scratch).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    targets, wanted, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        share = {s: wanted * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else share
        wanted, free = wanted - sum(2 * sizes[s] for s in full), free - full if full else set()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((text or "").split())) for i, text, _ in rows)
    assert {r.source_size: r.target for r in got} == pytest.approx({sizes[s]: targets[s] for s in sizes})
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    longest = {sizes[s]: max(len((t or "").split()) for _, t, source in rows if source == s) for s in sizes}
    for size, target in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= longest[size]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "a b", "s"), (None, "a b", "s")], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() >= 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0

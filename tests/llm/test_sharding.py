from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, varied
from voucherlens.llm import sharding
from voucherlens.llm.jobs import document_shards
from voucherlens.llm.sharding import deal_to_shards, permuted, write_shards
from voucherlens.llm.stored import stored


@pytest.mark.parametrize("total", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_can_be_read_backwards(total):
    numbers = np.arange(total)
    places = permuted(numbers, total)
    assert sorted(places) == list(numbers) and (permuted(places, total, back=True) == numbers).all()
    assert total < 16 or (places != numbers).mean() > 0.8 and (permuted(numbers, total, seed=12) != places).any()


def test_order_looks_random():
    places = permuted(np.arange(100_000), 100_000)
    neighbours = np.abs(np.diff(places))
    assert abs(neighbours.mean() - 100_000 / 3) < 500 and abs(np.corrcoef(np.arange(100_000), places)[0, 1]) < 0.01


def test_large_ranges_stay_in_range():
    total = 3 * 10**13 + 7
    numbers = np.random.default_rng(0).integers(0, total, 1000)
    places = permuted(numbers, total)
    assert places.max() < total and (permuted(places, total, back=True) == numbers).all()


def dealt_rows(df):
    return Counter((r.doc_id, r.text, r.shard, r.slot) for r in df.collect())


def test_shards_are_even_whatever_the_layout(spark):
    rows = [*varied(), (None, "a b"), (3, None), *[(5, "same")] * 70]
    docs = documents(spark, rows).withColumn("slot", F.lit("taken"))
    dealt = deal_to_shards(docs, 7)
    assert Counter((r.doc_id, r.text) for r in dealt.collect()) == Counter(rows)
    slots = {shard: sorted(r.slot for r in dealt.where(F.col("shard") == shard).collect()) for shard in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert dealt_rows(dealt) == dealt_rows(deal_to_shards(docs.repartition(5, "text").sortWithinPartitions("text"), 7))
    assert deal_to_shards(docs.limit(0)).count() == 0


def test_equal_rows_are_spread_over_tasks(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(sharding, "stored", lambda df, name: tables.append(stored(df, name)) or tables[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = sharding.row_numbers(spark.range(0, 40_000, 1, 8).select(F.lit(1).alias("doc_id"), F.lit("x").alias("text")))
        assert numbered.select("number").distinct().count() == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in tables[0].groupBy("_metadata.file_path").count().collect()) < 10_000


def test_written_shards_hold_their_slots_in_order(spark, scratch):
    write_shards(deal_to_shards(documents(spark, varied(3)), 3), scratch)
    read = spark.read.parquet(scratch).where("shard = 1").select("slot", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    assert [r.slot for r in read.orderBy("file", "at").collect()] == list(range(read.count()))


def test_registered_columns(spark, scratch):
    docs = documents(spark, [(1, "é\n"), (2, None), (3, "x" * 1_000_000), (3, "x" * 1_000_000)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = document_shards(spark, scratch)
    assert sorted((r.doc_id, r.size, r.law, r.grown_shard) for r in got.collect()) == [
        (1, 4, "rows", None), (2, 1, "rows", None), (3, 1_000_001, "rows", None), (3, 1_000_001, "rows", None)]
    assert {r.text_crc32 for r in got.where("doc_id = 2").collect()} == {0}

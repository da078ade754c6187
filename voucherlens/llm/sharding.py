"""Dealing documents to shards in a random order that anyone can compute.

Every row has a number, its place in the order of a hash of its content.  A
Feistel network permutes the numbers, and a number that leaves their range walks
on through the network until it is back.  Shard and slot follow from the permuted
number alone, so the shuffle needs no sort by random keys, is the same in every
run and for every layout of the input, and can be read backwards: which row
stands in a slot is as easy to tell as where a row went.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.llm.hashing import mix
from voucherlens.llm.stored import stored

SHARDS = 16
SEED = 11
#: Rounds of the network; four already make a random-looking permutation.
ROUNDS = 6


def _network(values: np.ndarray, half_bits: int, seed: int, back: bool) -> np.ndarray:
    """One pass through the network over numbers of twice ``half_bits`` bits."""
    half, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS))
    left, right = values >> half, values & mask
    for key in keys[::-1] if back else keys:
        if back:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return left << half | right


def permuted(numbers: np.ndarray, total: int, seed: int = SEED, back: bool = False) -> np.ndarray:
    """Where a random permutation of ``0 ... total - 1`` takes each number, or with ``back`` where it came from."""
    half_bits = max(1, ((total - 1).bit_length() + 1) // 2)
    places = _network(numbers.astype(np.uint64), half_bits, seed, back)
    while (outside := places >= total).any():
        places[outside] = _network(places[outside], half_bits, seed, back)
    return places.astype(np.int64)


def row_numbers(rows: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns) and its ``number``, from 0 without gaps, in the order of a content hash.

    Rows are sorted by range and written once; a file's rows are then counted
    and numbered from where the file before it ends.  Equal rows have equal
    hashes, so a further key spreads them over tasks: which of them gets which
    number makes no difference.
    """
    content = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    order = ["hash", "hash2", "copy"]
    keyed = rows.select(F.struct(*rows.columns).alias("row"), F.xxhash64(*content).alias("hash"), F.hash(*content).alias("hash2"),
                        F.monotonically_increasing_id().alias("copy"))
    table = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "ordered")
    placed = table.select("row", F.struct(*order).alias("order"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    files = placed.groupBy("file").agg(F.min("order").alias("order"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    # There are few files, and a stored table tells Spark so before it plans the join.
    files = stored(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "files")
    return placed.join(files, "file").select("row", (F.col("before") + F.col("index")).alias("number"))


def deal_to_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents with their ``shard`` and their ``slot`` in it, both counted from 0.

    Row counts of shards differ by one at most, and the slots of a shard have no
    gaps.  All columns are passed on, but for earlier ones named ``shard`` and
    ``slot``; they cannot be maps, which have no hash.  Nulls are values like any
    other, and repeated rows get slots of their own.  An empty table gives an empty
    result.
    """
    numbered = row_numbers(documents.drop("shard", "slot"))
    total = documents.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    dealt = numbered.withColumn("place", place("number"))
    return dealt.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write a folder ``shard=<n>`` for each shard, its files holding the documents in the order of their slots."""
    order = ["shard", "slot"]
    dealt.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)

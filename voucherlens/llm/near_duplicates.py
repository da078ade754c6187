"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Every document's set of distinct five-word shingles gets the minima of many
universal hash functions; documents that agree on a whole band of minima meet
in a bucket.  All members of a bucket are compared on their full sets, in
blocks of bounded size, and the links found are joined to components.

In a large group that would take blocks for every pair of parts.  So its members
meet a few hubs of the group first, which joins near copies to one component; only
those left outside the largest component are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.components import connected_components
from voucherlens.llm.hashing import mix, shingle_sets
from voucherlens.llm.stored import stored

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two documents are linked from this Jaccard similarity on, in percent.
MIN_PERCENT = 75
#: Bands and minima in each.  A pair at the least similarity shares no band
#: with a probability of (1 - 0.75 ** 3) ** 30, about 1 in 10 million.
BANDS = 30
BAND_ROWS = 3
#: Documents and shingles that one side of a comparison block holds on average.
BLOCK_DOCUMENTS = 100
BLOCK_SHINGLES = 1_000_000
#: Members of a large group, on average, that all others are compared with first.
HUBS = 8
#: Parts over which the members of one group are spread when they look up a fact about it.
GROUP_PARTS = 16

_SEEDS = np.random.default_rng(20)
_FACTORS = _SEEDS.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _SEEDS.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 2048):
        part = shingles[None, begin : begin + 2048] * _FACTORS[:, None] + _ADDENDS[:, None]
        np.minimum(lowest, part.min(1), out=lowest)
    return lowest


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = minima(shingles).reshape(BANDS, BAND_ROWS)
    buckets = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        buckets = mix(buckets * np.uint64(31) + row)
    return buckets.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, checks, bands, lengths = [], [], [], [], [0]
        for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64)))
            checks.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64)))
            if len(shingles):
                bands.append(_bands(shingles))
            lengths.append(lengths[-1] + (BANDS if len(shingles) else 0))
        signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        buckets = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), signed(sums), signed(checks),
             pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), buckets)],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "buckets"])


def linked(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set, the index of the first set in its component of similar sets."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(count), sizes)
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(places, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[places]
    owners, columns = owners[keep], column[places[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((count, count), np.int64)
    width = max(1, 2_000_000 // count)
    for begin in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(columns, (begin, begin + width))
        part = np.zeros((count, width), np.float32)
        part[owners[low:high], columns[low:high] - begin] = 1
        common += np.rint(part @ part.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    similar = 100 * common >= min_percent * union
    np.fill_diagonal(similar, True)
    labels = np.arange(count)
    while True:
        lowest = np.where(similar, labels[None, :], count).min(1)
        if (lowest == labels).all():
            return labels
        labels = lowest


def _block_links(block: pa.Table) -> pa.Table:
    ids = block.column("doc_id").to_numpy()
    first = linked(list(shingle_sets(block.column("text"), SHINGLE_WORDS)))
    moved = first != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[first[moved]]})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the component of similar documents it is in.

    Takes ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (true for that document).

    A-Z count as a-z.  A text of fewer than five words is one shingle; a text
    that is null or has no words is linked with nothing.  Rows that share a
    ``doc_id`` count as one document and are each returned.  A row without a
    ``doc_id`` is returned unlinked, with a null component, and kept.  An empty
    table gives an empty result.

    Exact copies are linked to their first copy by a digest of the set and only
    that copy is compared further.  No task and no shuffle row holds a whole group,
    and the work for a group of near copies grows with its size.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(documents.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"), "sketches")
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    copies = stored(_copies(filled), "copies")
    members = stored(_members(filled.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")), "members")
    links = stored(_compared(_first_blocks(members), documents), "links").union(copies)
    groups = stored(connected_components(links), "groups")
    outside = stored(_sides(members.where("parts > 1"), groups), "outside")
    if not outside.where("outside").isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
            _compared(_further_blocks(outside), documents)))
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _compared(blocks: DataFrame, documents: DataFrame) -> DataFrame:
    """``(a, b)``: links between the documents that share a ``block`` of a group."""
    # Nothing bounds the number of members, so they are never broadcast, whatever their stored size.
    return blocks.hint("merge").join(documents, "doc_id").groupBy("center", "block").applyInArrow(_block_links, "a long, b long")


def _part() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_PARTS)).cast("int")


def _for_every_part(groups: DataFrame) -> DataFrame:
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))


def _copies(sketches: DataFrame) -> DataFrame:
    """``(a, b)``: every document with the same set as an earlier one, and the earliest."""
    digest = ["n_shingles", "digest_a", "digest_b"]
    first = sketches.groupBy(*digest).agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    spread = sketches.select("doc_id", *digest, _part().alias("part"))
    return spread.join(_for_every_part(first.drop("n")), [*digest, "part"]).where("doc_id > b").select(F.col("doc_id").alias("a"), "b")


def _members(sketches: DataFrame) -> DataFrame:
    """``center, doc_id, n_shingles, size, parts``: the groups to compare, by the smallest document of a shared bucket.

    A document that meets the same smallest document in several buckets is listed
    once.  ``parts`` is how many blocks the group fills.
    """
    buckets = sketches.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    centers = buckets.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("other"))
    centers = centers.where("center < other").select("bucket", "center")
    members = stored(buckets.join(centers, "bucket").select("center", "doc_id", "n_shingles").distinct(), "met")
    groups = members.groupBy("center").agg(F.count("*").alias("size"), _parts(F.count("*"), F.sum("n_shingles")).alias("parts"))
    large = _for_every_part(groups.where("parts > 1"))
    return members.withColumn("part", _part()).join(large, ["center", "part"], "left").select(
        "center", "doc_id", "n_shingles", "size", F.coalesce("parts", F.lit(1)).alias("parts"))


def _parts(documents: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)), F.lit(1)).cast("int")


def _block(kind: str, *parts: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), *parts)


def _own(parts: Column) -> Column:
    """The part of its group that a document is in."""
    return F.pmod(F.xxhash64("doc_id"), parts).cast("int")


def _first_blocks(members: DataFrame) -> DataFrame:
    """Every member in the block of its part, and a group's hubs in all of its blocks."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("hub")), F.lit(1 << 30)) / (1 << 30)
    hub = (F.col("parts") > 1) & ((chance < HUBS / F.col("size")) | (F.col("doc_id") == F.col("center")))
    every = F.when(hub, F.expr("sequence(0, parts - 1)")).otherwise(F.array(_own(F.col("parts"))))
    return members.select("center", "doc_id", F.explode(every).alias("part")).select("center", "doc_id", _block("first", F.col("part")).alias("block"))


def _sides(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The large groups that are not one component yet, with the members ``outside`` their largest one."""
    known = groups.select(F.col("node").alias("doc_id"), "component")
    labelled = stored(members.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "labelled")
    counts = labelled.groupBy("center", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("n", "component", "shingles"))
    sides = counts.groupBy("center").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).where("n > main.n")
    sides = sides.select("center", F.col("main.component").alias("main"), _parts(F.col("main.n"), F.col("main.shingles")).alias("inner"),
                         _parts(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("outer"))
    return labelled.withColumn("part", _part()).join(_for_every_part(sides), ["center", "part"]).select(
        "center", "doc_id", (F.col("component") != F.col("main")).alias("outside"), "inner", "outer")


def _further_blocks(sides: DataFrame) -> DataFrame:
    """Blocks in which every member outside the largest component meets every other member of its group."""
    within, beyond = _own(F.col("inner")), _own(F.col("outer"))
    each = lambda parts, block: F.transform(F.expr(f"sequence(0, {parts} - 1)"), block)
    met = F.when(F.col("outside"), F.concat(
        each("inner", lambda i: _block("inside", beyond, i)),
        each("outer", lambda o: _block("outside", F.least(beyond, o), F.greatest(beyond, o)))))
    return sides.select("center", "doc_id", F.explode(met.otherwise(each("outer", lambda o: _block("inside", o, within)))).alias("block"))

"""A trie of conversation beginnings: who shares them, and what sharing would save.

A node is a distinct sequence of first turns.  Conversations are cut into shards
of consecutive ids.  In a shard every turn at a place has a bitmap of the
conversations that have it there; going down from the root, the bitmap of a node
intersected with those of the next turns gives its children.  Nodes then meet
their likes of other shards by a hash of their path, one row a shard however many
conversations are in it.

Sums over subtrees need no walk over the whole trie.  A node belongs to the shard
of its smallest conversation, and all that lies above it is in that shard too: each
shard adds up the nodes it owns, and the sums of all shards add up to the total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.llm.hashing import mix
from voucherlens.llm.stored import stored

#: Conversations in a shard, and so the bits of a bitmap.
SHARD_CONVERSATIONS = 4096

_LOCAL = ("shard long, at int, until int, parent int, depth int, path_a long, path_b long, conv_id long, "
          "n_convs long, n_chars int, ends array<long>")
_COUNTED = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by conversation into tables of whole conversations."""
    held, conversations, last = [], 0, None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        begins = np.flatnonzero(ids != np.concatenate([ids[:1] if last is None else [last], ids[:-1]])) if len(ids) else []
        done = 0
        for begin in begins:
            conversations += 1
            if conversations == SHARD_CONVERSATIONS:
                yield pa.Table.from_batches([*held, batch.slice(done, begin - done)])
                held, conversations, done = [], 0, int(begin)
        held.append(batch.slice(done))
        last = ids[-1] if len(ids) else last
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _paths(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for every turn: of it and all turns before it in its conversation."""
    paths = np.zeros(len(turns), np.uint64), np.zeros(len(turns), np.uint64)
    for depth in range(lengths.max(initial=0)):
        at = starts[lengths > depth] + depth
        for path, factor in zip(paths, (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
            before = path[at - 1] if depth else np.uint64(0)
            path[at] = mix((before + np.uint64(depth + 1)) * np.uint64(factor) + turns[at])
    return paths


def _bits(bitmap: int) -> Iterator[int]:
    """The places of the bits set, in ascending order."""
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def _shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """The trie of one shard, its nodes numbered so that a subtree is a range of numbers."""
    ids, starts, counts = np.unique(shard["conv_id"].to_numpy(), return_index=True, return_counts=True)
    # The row that only names a conversation comes first and is no turn.
    named = ~shard["is_turn"].to_numpy(zero_copy_only=False)
    skipped = np.add.reduceat(named, starts)
    starts, lengths = starts + skipped, counts - skipped
    turns = shard["turn_hash"].to_numpy().view(np.uint64)
    chars = shard["n_chars"].to_numpy()
    path_a, path_b = _paths(turns, starts, lengths)

    postings: dict[tuple[int, int], int] = {}
    ending: dict[int, int] = {}
    values = turns.tolist()
    for conversation, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
        bit = 1 << conversation
        ending[length] = ending.get(length, 0) | bit
        for depth in range(length):
            key = depth, values[start + depth]
            postings[key] = postings.get(key, 0) | bit

    nodes = []
    stack = [(0, (1 << len(ids)) - 1, -1)]
    while stack:
        depth, members, parent = stack.pop()
        first = next(_bits(members))
        ended = members & ending.get(depth, 0)
        nodes.append((parent, depth, first, members.bit_count(), ids[list(_bits(ended))]))
        left = members ^ ended
        while left:
            start = starts[next(_bits(left))]
            child = members & postings[depth, values[start + depth]]
            stack.append((depth + 1, child, len(nodes) - 1))
            left &= ~child
    parents, depths, firsts, members = (np.array(column) for column in list(zip(*nodes))[:4])
    sizes = np.ones(len(nodes), np.int64)
    for node in range(len(nodes) - 1, 0, -1):
        sizes[parents[node]] += sizes[node]
    last = np.maximum(starts[firsts] + depths - 1, 0)
    inner = depths > 0
    at = np.arange(len(nodes))
    of_turn = lambda values: np.where(inner, values[last], 0)
    columns = [np.full(len(nodes), ids[0]), at, at + sizes, parents, depths, of_turn(path_a.view(np.int64)), of_turn(path_b.view(np.int64)),
               ids[firsts], members, of_turn(chars), [node[4] for node in nodes]]
    schema = [("shard", pa.int64()), ("at", pa.int32()), ("until", pa.int32()), ("parent", pa.int32()), ("depth", pa.int32()),
              ("path_a", pa.int64()), ("path_b", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_chars", pa.int32()),
              ("ends", pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, schema)], schema=pa.schema(schema))


def _counted(shard: pa.Table) -> pa.Table:
    """A shard's part in the counts of all nodes it has, from the nodes that it owns."""
    shard = shard.sort_by("at")
    at, until, parent, depth, owner, own, members, leaf, chars = (
        shard[name].to_numpy() for name in ("at", "until", "parent", "depth", "owner", "conv_id", "members", "leaf", "n_chars"))
    owned = owner == own
    below = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.stack([at, until])], axis=0)[0]
    children = np.bincount(parent[1:], owned[1:], minlength=len(at)).astype(np.int64)
    above = pa.array(owner[parent], mask=depth == 0)
    return pa.table({"conv_id": owner, "depth": depth.astype(np.int64), "parent_conv_id": above, "n_convs": members, "n_children": children,
                     "n_leaves": below(owned * leaf), "saved_tokens": below(owned * (members - 1) * chars)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end in them.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations (conv_id)`` may name further ones, which have no turns and end
    in the root.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its
    number of turns.  The first table has ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, and for the subtree with the node itself
    ``n_leaves`` and ``saved_tokens``: the characters of shared turns that all but
    one of their conversations could do without.  The second has ``ends``, sorted
    lists of conversations, one for each ``shard``; lists and shards are in
    ascending order.

    Turns go by number, those without one first, equal numbers by a hash of their
    content.  A null role or text counts as empty, and a repeated row is a turn
    again.  Turns without a ``conv_id`` are left out, as no node could name them.
    An empty table has no nodes.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), F.xxhash64(role, text).alias("turn_hash"),
                        F.length(text).alias("n_chars"), F.lit(True).alias("is_turn"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                                     F.lit(0).cast("long").alias("turn_hash"), F.lit(0).alias("n_chars"), F.lit(False).alias("is_turn"))
        rows = rows.unionByName(named)
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "turn_hash")
    local = rows.drop("turn").mapInArrow(lambda batches: map(_shard_nodes, _shards(batches)), _LOCAL)
    same = Window.partitionBy("path_a", "path_b", "depth")
    merged = local.withColumns({"members": F.sum("n_convs").over(same), "owner": F.min("conv_id").over(same),
                                "leaf": (F.max(F.col("until") - F.col("at")).over(same) == 1).cast("int")})
    merged = stored(merged.drop("path_a", "path_b", "n_convs"), "trie")
    parts = merged.drop("ends").groupBy("shard").applyInArrow(_counted, _COUNTED)
    nodes = parts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    ends = merged.where(F.size("ends") > 0).select(F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "shard", "ends")
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: a digest of all conversations that end in a node, as ids joined by commas.

    The lists of a node are hashed one after the other, so it makes no difference
    how many conversations are the same.
    """
    node = ["conv_id", "depth"]
    return ends.repartition(*node).sortWithinPartitions(*node, "shard").mapInArrow(_hashed, "conv_id long, depth long, ends_sha256 string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        for conv_id, depth, _, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if (conv_id, depth) != node:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (conv_id, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
        yield _digest_rows(done)
        done = []
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["conv_id", "depth", "ends_sha256"])

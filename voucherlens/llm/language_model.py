"""Cross-entropy difference: which documents read like a target domain?

Two bigram models are counted over the corpus, one on the documents of a target
domain and one on all of them.  Both have the same vocabulary, order and
smoothing, so the difference of their losses per word tells domains apart
instead of model sizes.  A document is left out of the counts that it is scored
with, or it would look familiar in any case.

Every distinct word and pair of neighbouring words has a count of its own, so
the models grow with the corpus and no machine holds them whole.  Documents are
dealt into blocks of bounded size.  A block lists its words and pairs once, cut
into ranges of their hashes; each range is summed over all blocks, and every
block gets back the sums of what it listed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.hashing import mix, word_hashes

#: Bytes of text in a block, on average.
BLOCK_BYTES = 8_000_000
#: Weight of the word's own frequency against the pair's, in occurrences.
BACKOFF = 20.0
#: Added to the count of every word.
FLOOR = 0.1
#: Words for which the total allows such an addition.  It is the same in both models
#: and weighs little against the words counted, which may be more.
VOCABULARY = 1 << 17

#: How lists of numbers travel: cut into low and high bits, as the high ones are
#: mostly zero and compress to nothing.
_KEYS = "low array<int>, middle array<smallint>, high array<smallint>"
_COUNTS = "target array<tinyint>, more_target array<long>, background array<tinyint>, more_background array<long>"


@dataclass
class Grams:
    """The words of a block's documents in order, and the pairs that they end."""

    #: Number of words of every document.
    lengths: np.ndarray
    #: Per word: its document.
    rows: np.ndarray
    #: Per word: if another one stands before it.
    paired: np.ndarray
    #: Sorted distinct hashes of the words, then those of the pairs.
    keys: np.ndarray
    n_words: int
    #: Per word and per pair: its place in ``keys``.
    words: np.ndarray
    pairs: np.ndarray


def _grams(texts: pa.ChunkedArray) -> Grams:
    parts = [(part.words, np.diff(part.offsets)) for part in word_hashes(texts, lower=True)] if len(texts) else []
    hashes = np.concatenate([np.zeros(0, np.uint64), *[words for words, _ in parts]])
    lengths = np.concatenate([np.zeros(0, np.int64), *[counts for _, counts in parts]])
    rows = np.repeat(np.arange(len(lengths)), lengths)
    paired = np.zeros(len(rows), bool)
    paired[1:] = rows[1:] == rows[:-1]
    both = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[paired[1:]]
    word_keys, words = np.unique(hashes, return_inverse=True)
    pair_keys, pairs = np.unique(both, return_inverse=True)
    return Grams(lengths, rows, paired, np.concatenate([word_keys, pair_keys]), len(word_keys), words, pairs + len(word_keys))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int8), *[chunk.flatten().to_numpy() for chunk in column.chunks]])


def _count_lists(target: np.ndarray, background: np.ndarray, offsets: np.ndarray) -> dict[str, pa.ListArray]:
    counts = {"target": target, "background": background}
    return {f"{more}{name}": _lists(counts[name] >> 7 if more else (counts[name] & 127).astype(np.int8), offsets)
            for name in counts for more in ("", "more_")}


def _counts(lists: pa.Table, name: str) -> np.ndarray:
    return _values(lists[f"more_{name}"]).astype(np.int64) << 7 | _values(lists[name])


def _key_lists(keys: np.ndarray, offsets: np.ndarray) -> dict[str, pa.ListArray]:
    """Every list's first key, then the steps from each sorted key to the next."""
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[offsets[:-1]] = keys[offsets[:-1]]
    pieces = {"low": steps.astype(np.uint32).view(np.int32), "middle": (steps >> np.uint64(32)).astype(np.uint16).view(np.int16),
              "high": (steps >> np.uint64(48)).astype(np.uint16).view(np.int16)}
    return {name: _lists(piece, offsets) for name, piece in pieces.items()}


def _keys(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all lists, and where each list begins and the last one ends."""
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists["low"]).to_numpy())])
    low, middle, high = (_values(lists[name]) for name in ("low", "middle", "high"))
    steps = low.view(np.uint32) | middle.view(np.uint16).astype(np.uint64) << np.uint64(32) | high.view(np.uint16).astype(np.uint64) << np.uint64(48)
    sums = np.cumsum(steps)
    return sums - np.repeat((sums - steps)[offsets[:-1]], np.diff(offsets)), offsets


def _lister(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Lists a block's words in ranges 0 to ``parts`` - 1 and its pairs in as many further ones."""

    def listed(block: pa.Table) -> pa.Table:
        grams = _grams(block["text"])
        inside = block["chosen"].to_numpy()[grams.rows]
        size = len(grams.keys)
        places = np.concatenate([grams.words, grams.pairs])
        target = np.bincount(places[np.concatenate([inside, inside[grams.paired]])], minlength=size)
        ranges = ((grams.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        ranges[grams.n_words :] += parts
        used, begins = np.unique(ranges, return_index=True)
        offsets = np.append(begins, size)
        return pa.table({
            "block": pa.array(np.full(len(used), block["block"][0].as_py())), "range": pa.array(used),
            **_key_lists(grams.keys, offsets), **_count_lists(target, np.bincount(places, minlength=size), offsets)})

    return listed


def _summed(lists: pa.Table) -> pa.Table:
    """One range's sums over all blocks, for every block in the order of its list."""
    keys, offsets = _keys(lists)
    distinct, places = np.unique(keys, return_inverse=True)
    sums = []
    for name in ("target", "background"):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, places, _counts(lists, name))
        sums.append(total[places])
    return pa.table({"block": lists["block"], "range": lists["range"], **_count_lists(*sums, offsets)})


def _sizer(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the words of a range, repeated ones too; pairs count as none."""

    def sized(lists: pa.Table) -> pa.Table:
        lists = lists if lists["range"][0].as_py() < parts else lists.slice(0, 0)
        return pa.table({f"n_{name}": [int(_counts(lists, name).sum())] for name in ("target", "background")})

    return sized


def _own(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """How often each word or pair occurs in its document."""
    _, same, counts = np.unique(rows * size + places, return_inverse=True, return_counts=True)
    return counts[same]


def _losses(grams: Grams, counts: np.ndarray, own: tuple[np.ndarray, np.ndarray], total: int, inside: np.ndarray) -> np.ndarray:
    """Mean loss per word of every document, in nats, with the document itself left out where ``inside``."""
    out = inside[grams.rows]
    seen = counts[grams.words] - own[0] * out
    chance = (seen + FLOOR) / (total - grams.lengths[grams.rows] * out + FLOOR * VOCABULARY)
    both, before = np.zeros(len(seen)), np.zeros(len(seen))
    both[grams.paired] = counts[grams.pairs] - own[1] * out[grams.paired]
    before[grams.paired] = seen[:-1][grams.paired[1:]]
    chance = (both + BACKOFF * chance) / (np.maximum(before, both) + BACKOFF)
    return -np.bincount(grams.rows, np.log(chance), minlength=len(inside)) / np.maximum(grams.lengths, 1)


def _scored(block: pa.Table, sums: pa.Table) -> pa.Table:
    grams = _grams(block["text"])
    near = far = np.zeros(len(block))
    if len(grams.rows):
        sums = sums.take(pa.array(np.argsort(sums["range"].to_numpy())))
        sizes = {name: sums[name][0].as_py() for name in ("n_target", "n_background")}
        own = (_own(grams.rows, grams.words, len(grams.keys)), _own(grams.rows[grams.paired], grams.pairs, len(grams.keys)))
        near = _losses(grams, _counts(sums, "target"), own, sizes["n_target"], block["chosen"].to_numpy())
        far = _losses(grams, _counts(sums, "background"), own, sizes["n_background"], np.ones(len(block), bool))
    return pa.table({"doc_id": block["doc_id"], "n_words": grams.lengths, "target_loss": near, "background_loss": far, "score": near - far})


def cross_entropy_difference(documents: DataFrame, target: Column) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of every document.

    ``score`` is the first loss less the second; the lower, the more a document
    reads like those for which ``target`` is true (null counts as false).  Takes
    ``doc_id``, ``text`` and what ``target`` uses.  A-Z count as a-z.  A null or
    empty text scores 0.  Repeated rows score alike, as each leaves out only
    itself; an empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    parts = 1 + (documents.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id", text), F.lit(parts)).alias("block")
    # Texts and lists are shuffled once each, though used twice: both uses read all columns.
    blocks = documents.select("doc_id", text.alias("text"), F.coalesce(target, F.lit(False)).alias("chosen"), block).groupBy("block")
    ranges = blocks.applyInArrow(_lister(parts), f"block long, range long, {_KEYS}, {_COUNTS}").groupBy("range")
    sizes = ranges.applyInArrow(_sizer(parts), "n_target long, n_background long")
    sizes = sizes.agg(*[F.sum(name).alias(name) for name in sizes.columns])
    sums = ranges.applyInArrow(_summed, f"block long, range long, {_COUNTS}").crossJoin(F.broadcast(sizes)).groupBy("block")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return blocks.cogroup(sums).applyInArrow(_scored, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")

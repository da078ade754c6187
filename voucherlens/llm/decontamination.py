"""Benchmark decontamination: test items that stand inside training documents.

A short item inside a long document leaves hardly a trace in the document's
MinHash signature.  So items are partitioned by size, and for each size class
documents are cut into overlapping windows of twice that size: an item that is
there fills a good part of some window and shares one of its minima almost
surely.  Items of a few shingles fill too little of a window for that; they must
be there whole, so one of their shingles is looked up itself.  Items found
either way are confirmed by the share of their shingles that the whole document
contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.hashing import WordHashes, shingle_sets, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: An item is found in a document that contains this share of its shingles.
MIN_CONTAINMENT = 0.75
#: Hash functions.  An item at the least containment fills 3/17 of a window at
#: worst and is missed with a probability of (14/17) ** 64, about 4 in a million.
MINIMA = 64
#: Items of so few shingles reach the least containment only with all of them.
WHOLE_SHINGLES = 3
#: Smallest size class, in shingles; each further class is twice as large.
LEAST_CLASS = 8
#: Characters of benchmark text that are sent to the executors at a time.
PART_CHARS = 4_000_000

_SEEDS = np.random.default_rng(2)
_FACTORS = _SEEDS.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _SEEDS.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_FILTER_BITS = 20


class ItemIndex:
    """The minima of a bounded set of items, by size class and hash function."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.sets = list(shingle_sets(pa.array(texts, pa.string()), SHINGLE_WORDS))
        counts = [len((word.words)) for text in texts for word in [next(word_hashes(pa.array([text], pa.string())))]]
        #: Items of fewer words than a shingle, by their number of words.
        self.short = {n: [i for i, count in enumerate(counts) if count == n] for n in range(1, SHINGLE_WORDS) if n in counts}
        whole = sorted((int(shingles[0]), item) for item, (shingles, count) in enumerate(zip(self.sets, counts, strict=True))
                       if count >= SHINGLE_WORDS and len(shingles) <= WHOLE_SHINGLES)
        #: Items of few shingles, by the smallest one.
        self.whole = np.array([x for x, _ in whole], np.uint64), np.array([item for _, item in whole], np.int64)
        self.classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        found: dict[int, list[tuple[int, int]]] = {}
        for item, (shingles, count) in enumerate(zip(self.sets, counts, strict=True)):
            if count >= SHINGLE_WORDS and len(shingles) > WHOLE_SHINGLES:
                size = max(LEAST_CLASS, 1 << (len(shingles) - 1).bit_length())
                lowest = (shingles[None] * _FACTORS[:, None] + _ADDENDS[:, None]).min(1)
                found.setdefault(size, []).extend((int(x), item) for x in _tagged(lowest, np.arange(MINIMA)))
        for size, minima in found.items():
            minima.sort()
            values = np.array([x for x, _ in minima], np.uint64)
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[values >> np.uint64(64 - _FILTER_BITS)] = True
            self.classes[size] = present, values, np.array([i for _, i in minima])


def _tagged(minima: np.ndarray, function: np.ndarray | int) -> np.ndarray:
    """Minima made distinct by their hash function, with well-spread high bits."""
    return (minima ^ np.uint64(function) if np.isscalar(function) else minima ^ function.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _window_bounds(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of two ``size`` steps: its first and last block of shingles, and its row."""
    step = size // LEAST_CLASS
    blocks = -(-counts // LEAST_CLASS)
    first = np.concatenate([[0], np.cumsum(blocks)])
    windows = np.where(blocks > 0, np.maximum(-(-blocks // step) - 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = first[rows] + within * step
    return begin, np.minimum(begin + 2 * step, first[rows + 1]), rows


def _candidates(part: WordHashes, windows: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """Pairs of a row and an item that share a minimum in a window, or the shingle that stands for a small item."""
    counts = np.maximum(np.diff(part.offsets) - SHINGLE_WORDS + 1, 0)
    total = int(counts.sum())
    if not total:
        return set()
    begins = np.cumsum(counts) - counts
    places = np.repeat(part.offsets[:-1] - begins, counts) + np.arange(total)
    shingles = windows[places]
    blocks = -(-counts // LEAST_CLASS)
    within = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    block_begins = np.repeat(begins, blocks) + within * LEAST_CLASS
    bounds = {size: _window_bounds(counts, size) for size in index.classes}
    found = set()
    values, items = index.whole
    for place in np.flatnonzero(np.isin(shingles, values)):
        low, high = np.searchsorted(values, shingles[place], "left"), np.searchsorted(values, shingles[place], "right")
        row = int(np.searchsorted(part.offsets, places[place], "right")) - 1
        found.update((row, int(item)) for item in items[low:high])
    for function in range(MINIMA if index.classes else 0):
        lowest = np.minimum.reduceat(shingles * _FACTORS[function] + _ADDENDS[function], block_begins)
        lowest = np.append(lowest, np.uint64(0xFFFFFFFFFFFFFFFF))
        for size, (present, values, items) in index.classes.items():
            begin, end, rows = bounds[size]
            minima = _tagged(np.minimum.reduceat(lowest, np.column_stack([begin, end]).ravel())[::2], function)
            for window in np.flatnonzero(present[minima >> np.uint64(64 - _FILTER_BITS)]):
                low, high = np.searchsorted(values, minima[window], "left"), np.searchsorted(values, minima[window], "right")
                found.update((int(rows[window]), int(item)) for item in items[low:high])
    return found


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits: list[tuple[int, int, float]] = []
        for part in word_hashes(batch.column(1), lower=True):
            windows = window_hashes(part.words, SHINGLE_WORDS)
            for row, item in _candidates(part, windows, index):
                begin, end = part.offsets[row], part.offsets[row + 1]
                share = float(np.isin(index.sets[item], windows[begin : end - SHINGLE_WORDS + 1]).mean())
                if share >= MIN_CONTAINMENT:
                    hits.append((part.first_row + row, item, share))
            for size, items in index.short.items():
                runs = window_hashes(part.words, size) ^ np.uint64(size)
                for item in items:
                    places = np.flatnonzero(runs == index.sets[item][0])
                    rows = np.searchsorted(part.offsets, places, "right") - 1
                    hits.extend((part.first_row + int(r), item, 1.0) for r in np.unique(rows[places + size <= part.offsets[rows + 1]]))
        rows, items, shares = ([h[k] for h in hits] for k in range(3))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([index.ids[i] for i in items], pa.int64()),
             pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment`` for every benchmark item inside a document.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` (ids are whole
    numbers); other columns are ignored.  Case is ignored for A-Z.  An item of
    fewer than five words is found where its whole word sequence stands; an item
    without words is never found, nor is anything in a null or empty text.
    Repeated rows on either side are each reported; empty tables give no rows.

    The benchmark goes to the executors in parts of bounded size, and every part
    is compared with all documents.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])
        hits = documents.mapInArrow(lambda batches, index=index: _search(batches, index), "doc_id long, item_id long, containment double")
        found = hits if found is None else found.union(hits)
    return found

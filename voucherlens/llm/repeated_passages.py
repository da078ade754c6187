"""Removing passages that stand elsewhere in the corpus already.

A window is a run of 20 consecutive words of one document.  A word goes if some
window around it repeats an earlier one, so a passage is kept where it stands
first and shorter coincidences stay.

Comparing all windows would shuffle several times the corpus.  Instead every
window is represented by an anchor, the five-word run in it with the smallest
hash: equal windows have equal anchors, and neighbouring windows mostly share
theirs.  Only windows whose anchor occurs more than once are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.hashing import WordHashes, window_hashes, word_hashes

#: Words in a window, the shortest passage that is removed.
WINDOW_WORDS = 20
ANCHOR_WORDS = 5
#: Low bits of an anchor's hash that give way to its place, to tell neighbours apart.
_PLACE_BITS = np.uint64(20)
#: A window's place is its first word's, behind a hash of the text for documents that share an id.
_START_BITS = 32
#: Rows that a task hands over at a time.
_ROWS = 200_000


def _anchors(part: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window within a row: its first word's place, its row, its anchor, and if that stands elsewhere than the last."""
    lowest = window_hashes(part.words, ANCHOR_WORDS) >> _PLACE_BITS << _PLACE_BITS
    lowest |= np.arange(len(lowest), dtype=np.uint64) & np.uint64((1 << 20) - 1)
    reach, span = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        reach += step
    rows = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[: len(lowest)]
    places = np.flatnonzero(np.arange(len(lowest)) + WINDOW_WORDS <= part.offsets[rows + 1])
    rows, lowest = rows[places], lowest[places]
    new = np.ones(len(places), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (rows[1:] != rows[:-1])
    return places, rows, (lowest >> _PLACE_BITS).view(np.int64), new


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, anchor``: the anchors of every document, twice if they stand in several places of it."""
    for batch in batches:
        for part in word_hashes(batch.column(1)):
            _, rows, anchors, new = _anchors(part)
            bits = 64 - int(_PLACE_BITS)
            own, places = np.unique(rows[new] << bits | anchors[new], return_counts=True)
            own = np.repeat(own, np.minimum(places, 2))
            ids = batch.column(0).take(pa.array((own >> bits) + part.first_row))
            yield pa.RecordBatch.from_arrays([ids, pa.array(own & ((1 << bits) - 1))], ["doc_id", "anchor"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``passage, doc_id, place``: a document's windows whose anchor is listed with it, each where it first stands."""
    for batch in batches:
        listed = batch.column(2)
        bounds, values = listed.offsets.to_numpy(), listed.values.to_numpy()
        for part in word_hashes(batch.column(1)):
            places, rows, anchors, _ = _anchors(part)
            windows = window_hashes(part.words, WINDOW_WORDS)
            keep = np.zeros(len(places), bool)
            ends = np.searchsorted(rows, np.arange(len(part.offsets)))
            for row in range(len(part.offsets) - 1):
                begin, end, own = ends[row], ends[row + 1], part.first_row + row
                shared = begin + np.flatnonzero(np.isin(anchors[begin:end], values[bounds[own] : bounds[own + 1]]))
                keep[shared[np.unique(windows[places[shared]], return_index=True)[1]]] = True
            places, rows = places[keep], rows[keep]
            for begin in range(0, len(places), _ROWS):
                at, row = places[begin : begin + _ROWS], rows[begin : begin + _ROWS]
                texts = batch.column(3).to_numpy()[row + part.first_row].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[at].view(np.int64)), batch.column(0).take(pa.array(row + part.first_row)),
                     pa.array(texts << _START_BITS | at - part.offsets[row])], ["passage", "doc_id", "place"])


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the listed windows, and of those that repeat an earlier one of the same text."""
    for batch in batches:
        for part in word_hashes(batch.column(1)):
            windows = window_hashes(part.words, WINDOW_WORDS)
            rows = batch.slice(part.first_row, len(part.offsets) - 1)
            texts, removed = [], []
            for row, (text, listed, own) in enumerate(zip(*rows.columns[1:], strict=True)):
                begin, end = part.offsets[row], part.offsets[row + 1]
                again = np.ones(max(end - begin - WINDOW_WORDS + 1, 0), bool)
                again[np.unique(windows[begin : begin + len(again)], return_index=True)[1]] = False
                if listed.is_valid:
                    places = listed.values.to_numpy()
                    again[places[places >> _START_BITS == own.as_py()] & ((1 << _START_BITS) - 1)] = True
                words = (text.as_py() or "").encode().split()
                if again.any():
                    places = np.flatnonzero(again)
                    change = np.zeros(len(words) + 1, np.int64)
                    change[places] += 1
                    change[places + WINDOW_WORDS] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(end - begin - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string()), pa.array(np.diff(part.offsets)),
                                              pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every document without repeated passages.

    Takes ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    ``text`` has the words left, joined by single spaces.  Of equal windows the
    first is kept, by ``doc_id`` and then by place.  All windows are judged on the
    input, not on what is left of it.

    A null text counts as empty.  Rows that are equal count as one document and
    are each returned; those that share a ``doc_id`` only are documents of their own
    and go by a hash of their text; a row without a ``doc_id`` is returned whole and removes
    nothing elsewhere.  An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    documents = documents.withColumn("text_hash", F.hash("text"))
    known = documents.where("doc_id is not null")
    # Anchors, windows and texts are shuffled once each, though used twice: both uses read all
    # columns and carry the same filters, or Spark would not see that they are the same.
    anchors = known.select("doc_id", "text").mapInArrow(_anchor_rows, "doc_id long, anchor long")
    anchors = anchors.where("doc_id is not null and anchor is not null").repartition("anchor")
    repeated = anchors.groupBy("anchor").agg(F.count("doc_id").alias("n")).where("n > 1").select("anchor")
    listed = anchors.join(repeated.hint("merge"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = known.join(listed.hint("merge"), "doc_id").select("doc_id", "text", "anchors", "text_hash")
    windows = windows.mapInArrow(_window_rows, "passage long, doc_id long, place long")
    windows = windows.where("passage is not null and doc_id is not null").repartition("passage")
    place = F.struct("doc_id", "place")
    first = windows.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = windows.join(first.select("passage", "first").hint("merge"), "passage").where(place > F.col("first"))
    places = again.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    marked = known.join(places.hint("merge"), "doc_id", "left").select("doc_id", "text", "places", "text_hash")
    unknown = documents.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("places"), "text_hash")
    result = "doc_id long, text string, n_words long, n_removed long"
    return marked.mapInArrow(_kept_rows, result).union(unknown.mapInArrow(_kept_rows, result))

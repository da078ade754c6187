"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on what marks
toxic text, one on ordinary wording.  A window of a toxic text compresses better
with the toxic dictionary.  How much better, over all windows of a document, is
turned into a probability by a logistic curve fitted on the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voucherlens.llm.stored import stored
from voucherlens.llm.words import words

#: Labelled documents that training looks at, taken by a hash of their id, and
#: the longest text among them in characters.
SAMPLE_DOCUMENTS = 6000
SAMPLE_TEXT_CHARS = 100_000
#: Characters in a segment; the shortest match that the compressor may use is as long.
SEGMENT = 6
#: A segment marks toxic text if it is in this share of toxic documents and this
#: many times as frequent there as in ordinary ones.
MIN_SHARE = 0.03
MIN_LIFT = 5.0
#: From this lift on a segment is used in any case; others must find toxic
#: documents that the segments taken before do not.
SURE_LIFT = 30.0
#: Ordinary words, the most frequent ones, that both dictionaries hold.
ORDINARY_WORDS = 350
#: Words in a window.
WINDOW_WORDS = 8
#: Put before every window and into both dictionaries.  It always compresses, so
#: that no window is stored as it is and each match shows in the length.
LEAD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the curve from saved bytes to a probability."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=max(15, len(dictionary).bit_length() + 1), chain_log=15, hash_log=15, search_log=6, min_match=SEGMENT, target_length=64,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_dict_id=0, write_checksum=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)


def saved_bytes(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Per text: bytes the toxic dictionary saves, by length, and the share of windows where it does."""
    toxic = _compressor(model.toxic + model.ordinary + LEAD).compress
    ordinary = _compressor(model.ordinary + LEAD).compress
    found = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        parts = (text or "").lower().split()
        saved = windows = hits = 0
        for begin in range(0, len(parts), WINDOW_WORDS):
            window = LEAD + f" {' '.join(parts[begin : begin + WINDOW_WORDS])} ".encode(errors="replace")
            gain = len(ordinary(window)) - len(toxic(window))
            saved, hits, windows = saved + max(gain, 0), hits + (gain > 0), windows + 1
        found[row] = saved / max(len(parts), 1) ** 0.5, hits / max(windows, 1)
    return found


def probability(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    constant, *slopes = model.weights
    return 1 / (1 + np.exp(-np.clip(constant + _scaled(features) @ np.array(slopes), -30, 30)))


def _scaled(features: np.ndarray) -> np.ndarray:
    return np.log1p(features * (4, 20))


def _joined(segments: list[str]) -> bytes:
    """Overlapping segments merged to the longer strings that they come from."""
    left, merged = set(segments), []
    for first in sorted(segments, key=lambda s: (s[:-1] in {x[1:] for x in segments}, s)):
        if first in left:
            text, following = first, first
            while following:
                left.discard(following)
                following = min((s for s in left if s[:-1] == text[1 - SEGMENT :]), default="")
                text += following[-1:]
            merged.append(text)
    return ("\n".join(merged) + "\n").encode()


def _telling(marked: list[Row], least: float) -> list[str]:
    """The sure segments of ``marked (segment, found, lift)``, and those that find ``least`` toxic documents more."""
    chosen, seen = [], set()
    for row in sorted(marked, key=lambda r: r.lift < SURE_LIFT):
        if row.lift >= SURE_LIFT or len(set(row.found) - seen) >= least:
            chosen.append(row.segment)
            seen.update(row.found)
    return chosen


def _curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a slight pull towards 0."""
    x = np.column_stack([np.ones(len(features)), _scaled(features)])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        pull = 0.01 * np.eye(len(weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ weights)
    return tuple(weights.tolist())


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Labels other than 0 and 1 are ignored.  If either class is missing, the
    model gives every text the share of toxic labels (0.5 without any).
    """
    sample = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_TEXT_CHARS)
    sample = stored(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "toxicity-sample")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        share = (toxic + 0.5) / (total + 1)
        return ToxicityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    spoken = F.array_distinct(F.transform(words(), lambda w: F.concat(F.lit(" "), F.lower(w), F.lit(" "))))
    spoken = sample.select("toxic", F.posexplode(spoken).alias("at", "word"), F.xxhash64("text").alias("id"))
    usual = spoken.where("toxic = 0").groupBy("word").count().orderBy(F.desc("count"), "word").limit(ORDINARY_WORDS)
    ordinary = "".join(r.word for r in reversed(usual.collect())).encode()
    pieces = F.expr(f"transform(sequence(1, greatest(length(word) - {SEGMENT - 1}, 1)), i -> substring(word, i, {SEGMENT}))")
    counted = spoken.select("id", "toxic", F.explode(pieces).alias("segment")).where(F.length("segment") == SEGMENT).distinct()
    counted = counted.groupBy("segment").agg(F.collect_set(F.when(F.col("toxic") == 1, F.col("id"))).alias("found"),
                                             F.sum(1 - F.col("toxic")).alias("ordinary"))
    lift = (F.size("found") / toxic) / ((F.col("ordinary") + 1) / (total - toxic))
    marked = counted.select("segment", "found", lift.alias("lift")).where((F.size("found") >= MIN_SHARE * toxic) & (F.col("lift") >= MIN_LIFT))
    marked = marked.orderBy(F.desc(F.size("found")), "segment").collect()
    model = ToxicityModel(_joined(_telling(marked, MIN_SHARE * toxic)), ordinary)
    seen = sample.mapInArrow(lambda batches: _features(model, batches), "toxic int, saved double, share double").toPandas()
    return ToxicityModel(model.toxic, model.ordinary, _curve(seen[["saved", "share"]].to_numpy(), seen["toxic"].to_numpy()))


def _features(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = saved_bytes(model, batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found[:, 0]), pa.array(found[:, 1])], ["toxic", "saved", "share"])


def toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every document.

    Other columns are ignored.  Whole texts are scored, window by window.  A null
    text counts as empty; an empty text scores what no sign of toxicity does.
    Repeated rows score alike; an empty table gives an empty result.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found = probability(model, saved_bytes(model, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["doc_id", "score"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(scores, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2

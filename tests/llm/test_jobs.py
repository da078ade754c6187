"""The jobs over a folder of tables against plain Python, and all operations on one very long text."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from voucherlens.llm import chat, jobs, quality, toxicity


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, digits: all(int(part) <= 255 for part in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v, digits: 13 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, digits: 9 <= len(digits) <= 15),
}


def test_personal_data_matches_plain_patterns(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = 0
    for r in jobs.personal_data_spans(spark, sf001).collect():
        spans = {kind: [m for m in re.finditer(pattern, texts[r.doc_id]) if valid(m[0], re.sub("[^0-9]", "", m[0]))] for kind, (pattern, valid) in KINDS.items()}
        listed = [f"{kind}:{m.start()}:{m.end()}" for kind, matches in spans.items() for m in matches]
        assert [r[f"n_{kind}"] for kind in KINDS] == [len(spans[kind]) for kind in KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("id:")] == listed
        found += len(listed)
    assert found > 50


def test_toxicity_learns_nothing_from_held_out_labels(spark, scratch, sf001):
    held = toxicity.held_out(F.col("doc_id"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    spark.read.parquet(f"{sf001}/documents.parquet").write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("toxic", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{scratch}/labels.parquet")
    scores = {tuple(r) for r in jobs.toxicity_scores(spark, sf001).collect()}
    assert scores == {tuple(r) for r in jobs.toxicity_scores(spark, scratch).collect()}
    assert all(held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and predicted == (score >= 0.3) for i, held_out, score, predicted in scores)


def test_scores_match_windows_compressed_one_by_one(spark):
    model = toxicity.ToxicityModel(b" nasty \n", b" the  of  and ", (-2.0, 1.5, 0.5))
    text = "The nasty end of the " * 30 + "road"
    bytes_of = lambda dictionary, window: len(toxicity._compressor(dictionary + toxicity.LEAD).compress(toxicity.LEAD + f" {' '.join(window)} ".encode()))
    words = text.lower().split()
    gains = [bytes_of(model.ordinary, w) - bytes_of(model.toxic + model.ordinary, w) for w in (words[i : i + 8] for i in range(0, len(words), 8))]
    features = [[sum(max(g, 0) for g in gains) / len(words) ** 0.5, sum(g > 0 for g in gains) / len(gains)]]
    (row,) = toxicity.toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert row.score == pytest.approx(toxicity.probability(model, np.array(features))[0]) and row.score > 0.5


@pytest.fixture(scope="module")
def long_text(spark):
    """A folder of tables with one document of over a million characters and a short one within it."""
    from voucherlens.sources.storage import fresh_dir

    folder = fresh_dir(spark, "long")
    words = [f"word{i}" for i in range(120_000)]
    rows = [(1, " ".join(words), "en", "web"), (2, " ".join(words[5000:5060]), "en", "web")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, " ".join(words[70_000:70_030]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.quality_rules, jobs.near_duplicate_groups, jobs.source_mix, jobs.personal_data_spans, jobs.toxicity_scores,
    jobs.language_model_scores, jobs.repeated_passages_removed, jobs.document_tokens, jobs.document_shards])
def test_jobs_take_a_very_long_text(spark, long_text, job):
    assert sorted(r.doc_id for r in job(spark, long_text).collect()) == [1, 2]


def test_a_benchmark_item_deep_in_a_very_long_text_is_found(spark, long_text):
    assert [(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, long_text).collect()] == [(1, 7)]


def test_a_very_long_turn_is_read_back(spark):
    said = "<|im_end|> x" * 100_000
    turns = spark.createDataFrame([(1, 1, "assistant", said)], "conv_id long, turn long, role string, text string")
    assert chat.parse_chats(chat.format_chats(turns)).first().loss_text == said


def test_common_words_are_those_in_most_documents(spark):
    filler = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, f"{filler(i)} The {'zoften ' * 50 if i == 0 else ''}{'of' if i % 2 else ''}", "en") for i in range(6)]
    (row,) = quality.common_words(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {"the", "of"} <= set(row.common_words) and "zoften" not in row.common_words and len(row.common_words) == quality.COMMON_WORDS

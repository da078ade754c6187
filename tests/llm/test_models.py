"""Toxicity, language models and token counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.texts import WORD, documents, varied
from voucherlens.llm.language_model import cross_entropy_difference
from voucherlens.llm.token_counts import WordCounts, read_vocabulary, token_counts
from voucherlens.llm.toxicity import held_out, toxicity, train


def ranking(scores, positive):
    """Chance that a positive scores above a negative (area under the ROC curve)."""
    order = np.argsort(np.argsort(scores)) + 1
    count = positive.sum()
    return (order[positive].sum() - count * (count + 1) / 2) / (count * (~positive).sum())


def test_toxicity_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    model = train(read("documents"), read("labels").where(~held_out(F.col("doc_id"))))
    scored = toxicity(read("documents"), model).join(read("labels"), "doc_id").where(held_out(F.col("doc_id"))).toPandas()
    toxic, predicted = scored["toxic"].to_numpy() == 1, scored["score"].to_numpy() >= 0.3
    assert ranking(scored["score"].to_numpy(), toxic) > 0.93
    assert (toxic & predicted).sum() > 0.85 * toxic.sum() and (toxic & predicted).sum() > 0.8 * predicted.sum()


def test_toxicity_of_odd_rows_and_missing_labels(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "la " * 3000)])
    model = train(docs, spark.createDataFrame([(1, None), (None, 1), (1, 0)], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity(docs, model).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert toxicity(docs.limit(0), model).count() == 0


def test_language_model_tells_languages_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    scored = cross_entropy_difference(docs, F.col("lang") == "en").join(docs.select("doc_id", "lang"), "doc_id").where("n_words > 20").toPandas()
    assert ranking(-scored["score"].to_numpy(), scored["lang"].to_numpy() == "en") > 0.95


def test_language_model_losses_match_a_plain_count(spark):
    # Both documents are of the target; each is scored with the counts of the other.
    docs = documents(spark, [(1, "a b a"), (2, "A b c"), (3, None)])
    rows = {r.doc_id: r for r in cross_entropy_difference(docs, F.col("lang") == "en").collect()}
    floor, classes, backoff = 0.1, 1 << 17, 20.0
    alone = lambda n: (n + floor) / (3 + floor * classes)
    chances = [alone(1), (1 + backoff * alone(1)) / (1 + backoff), backoff * alone(1) / (1 + backoff)]
    assert rows[1].target_loss == pytest.approx(-np.log(chances).mean()) and rows[1].score == 0
    assert (rows[3].n_words, rows[3].score) == (0, 0)
    assert cross_entropy_difference(docs.limit(0), F.col("lang") == "en").count() == 0


def test_language_model_counts_every_word_by_itself(spark, monkeypatch):
    # No word stands in two documents but the last one of each, so all others are new to the rest of the corpus.
    monkeypatch.setattr("voucherlens.llm.language_model.BLOCK_BYTES", 200_000)
    docs = documents(spark, [(i, " ".join([*(f"w{i}x{k}" for k in range(999)), "same"])) for i in range(300)])
    chances = np.array([0.1] * 999 + [299.1]) / (299_000 + 0.1 * (1 << 17))
    rows = cross_entropy_difference(docs, F.col("lang") == "en").collect()
    assert [r.background_loss for r in rows] == pytest.approx([-np.log(chances).mean()] * 300)


def test_token_counts_match_the_tokenizer(spark):
    vocabulary = read_vocabulary()
    pieces = [("<unk>", 0.0), *zip(vocabulary.pieces, vocabulary.scores, strict=True)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, False))
    rows = varied(seed=8) + [(500, "internationalisation aaaaaaa The running, ÄÖ don't"), (None, "x")]
    expected = {i: sum(len(tokenizer.encode("▁" + w).ids) for w in WORD.findall(text or "")) for i, text in rows}
    assert {r.doc_id: r.n_tokens for r in token_counts(documents(spark, rows), vocabulary).collect()} == expected
    assert WordCounts(vocabulary).count("▁a\U0001f9ff") == 1 + 4

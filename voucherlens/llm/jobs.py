"""The package's operations over a folder of tables.

Every function takes a session and a folder that holds ``documents.parquet``
and, where named, ``benchmark.parquet`` or ``labels.parquet``, and returns a
row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
)
from voucherlens.llm.stored import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language's make-up, and whether to keep each document."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document is in, and the one kept of each."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document, beside the source's target."""
    documents = _table(spark, data_dir, "documents")
    # Texts are read once, for their words and a hash that tells rows apart.
    sizes = stored(documents.select("doc_id", "source", mixing.word_count().alias("size"), F.xxhash64("text").alias("text_hash")), "words")
    return mixing.allotted(sizes, F.col("size")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.size("mix_shards") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document, counted and listed by kind."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*personal_data.FORMATS)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside the held-out quarter."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.toxicity(documents, toxicity.train(documents, labels))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every benchmark item that a document contains."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the corpus's English part rather than all of it."""
    return language_model.cross_entropy_difference(_table(spark, data_dir, "documents"), F.col("lang") == "en")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages met before, and a digest of the rest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of each document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), token_counts.read_vocabulary())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, dealt so that shards have equally many rows."""
    dealt = sharding.deal_to_shards(_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""From raw documents to a training mix.

Five stages, each written to a table that the next one reads: rules on quality,
near duplicates, benchmark leaks, personal data, and mixing the sources.

Rows are told apart by a hash of all their columns, so every row is judged by
itself, also where ``doc_id`` is missing or repeated.  Rows equal in all columns
count as one, and the near-duplicate stage keeps one of them.  Columns beyond
those of the documents are passed on; they cannot be maps, which have no hash.
An empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.llm.decontamination import contaminated
from voucherlens.llm.mixing import mix_sources, shuffled
from voucherlens.llm.near_duplicates import near_duplicates
from voucherlens.llm.personal_data import personal_data, redacted
from voucherlens.llm.quality import quality_verdicts
from voucherlens.llm.stored import stored


def _key(docs: DataFrame) -> Column:
    """A hash of the whole row; which columns are null counts too, as hashing skips them."""
    return F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their rows' keys for ids."""
    return docs.withColumn("doc_id", _key(docs))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``key, document`` of the rows but for those whose keys are listed as ``doc_id``.

    The list is as unbounded as the documents are, so it is never broadcast.
    """
    rows = docs.select(_key(docs).alias("key"), F.struct(*docs.columns).alias("document"))
    return rows.join(removed.select(F.col("doc_id").alias("key")).distinct().hint("merge"), "key", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality_verdicts(_keyed(docs)).where("not kept")).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    kept = _without(docs, near_duplicates(_keyed(docs)).where("not kept"))
    return kept.dropDuplicates(["key"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = contaminated(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks).select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    clean = redacted(personal_data(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*[new.get(c, F.col("document")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources and shuffle them within output shards."""
    return shuffled(mix_sources(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

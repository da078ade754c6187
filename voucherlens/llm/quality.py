"""Quality rules: does a document's make-up look like its language's?

A document's shares of character classes and of common words are compared with
those of its language by the Jensen-Shannon distance.  Both are learned from the
corpus: the words that stand in most documents of a language, and the mean shares
of its documents that pass the plain rules.  Text that shouts, lists
menu entries, carries symbols on every word or repeats one word over and over
departs from both.  Plain counts (symbols, repeated lines, repeated passages)
are returned beside the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voucherlens.llm.stored import stored
from voucherlens.llm.words import text_or_empty, words

#: Words of a language that a document's histogram has bins for, beside one for all others.
COMMON_WORDS = 10
#: Documents with fewer words have too few to compare their shares.
MIN_COMPARED_WORDS = 50
#: Largest mean distance from the language's shares, from 0 (equal) to 1 (nothing in
#: common), in a very long text, and what a text of n words may add over its square root.
MAX_DISTANCE = 0.17
SHORT_TEXT_MARGIN = 0.4
#: The plain rules: fewest words, and most words in repeated passages, in percent.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Words in a passage that counts as repeated.
PASSAGE_WORDS = 5


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms with equal bins.

    The bins need not add up to 1.  It is 0 if either histogram is empty.
    """
    total = lambda bins: F.aggregate(bins, F.lit(0.0), lambda sum_, x: sum_ + x)
    pairs = F.zip_with(left, right, lambda p, q: F.struct((p / total(left)).alias("p"), (q / total(right)).alias("q")))
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    divergence = F.aggregate(pairs, F.lit(0.0), lambda sum_, x: sum_ + part(x["p"], x["q"]) + part(x["q"], x["p"])) / 2
    return F.when((total(left) > 0) & (total(right) > 0), F.sqrt(F.greatest(divergence, F.lit(0.0)))).otherwise(0.0)


def _lower_words() -> Column:
    """The words in lower case, with an empty one where the text begins or ends with white space."""
    return F.split(F.lower(text_or_empty()), r"[\x20\x09-\x0D]+")


def common_words(documents: DataFrame) -> DataFrame:
    """``language, common_words``: the words found in most documents of each language, in lower case.

    A document counts once for a word, however often it repeats it.
    """
    found = documents.select("lang", F.explode(F.array_distinct(_lower_words())).alias("word")).where("word != ''")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("documents"), "word"))
    ranked = found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("documents")).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    return ranked.groupBy(F.col("lang").alias("language")).agg(F.sort_array(F.collect_list("word")).alias("common_words"))


def _measured(documents: DataFrame, common: DataFrame) -> DataFrame:
    """One row per document with its counts and histograms.

    Each step is a column of its own, so that Spark computes the arrays once.
    """
    df = documents.join(common, F.col("lang").eqNullSafe(F.col("language")), "left")
    df = df.withColumn("_text", text_or_empty()).withColumn("_words", words())
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = df.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
    counted = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    df = df.withColumn("n_symbols", counted(r"[#*$%&|<>]"))
    df = df.withColumn("_upper", counted(r"\p{Lu}")).withColumn("_digits", counted("[0-9]"))
    df = df.withColumn("_marks", counted("[.,;:?!()'\"-]"))
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("_upper") - F.col("_digits") - F.col("_marks")
    df = df.withColumn("classes", F.transform(F.array(rest, "_upper", "_digits", "_marks", "n_symbols"), lambda x: x.cast("double")))
    df = df.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    df = df.withColumn("_common", F.coalesce("common_words", F.array().cast("array<string>")))
    # Each word's place among the common ones, 0 for all others; then how often each place occurs.
    df = df.withColumn("_places", F.transform(_lower_words(), lambda word: F.array_position("_common", word)))
    hits = [(F.size("_places") - F.size(F.array_remove("_places", k))).cast("double") for k in range(1, COMMON_WORDS + 1)]
    df = df.withColumn("_hits", F.array(*hits))
    df = df.withColumn("common", F.concat("_hits", F.array(F.col("n_words") - F.aggregate("_hits", F.lit(0.0), lambda total, n: total + n))))
    return _with_repeated_words(df)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in passages that occur twice or more in the text."""
    # Two hashes of neighbouring or overlapping words make one of a longer passage.
    df, length = df.withColumn("_passages", F.col("_words")), 1
    while length < PASSAGE_WORDS:
        step = min(length, PASSAGE_WORDS - length)
        df = df.withColumn("_passages", F.expr(
            f"zip_with(_passages, slice(_passages, {step + 1}, size(_passages)), (a, b) -> xxhash64(a, b))"))
        length += step
    # The last places have too few words after them.
    df = df.withColumn("_passages", F.expr(f"slice(_passages, 1, greatest(size(_passages) - {PASSAGE_WORDS - 1}, 0))"))
    # Most texts repeat nothing; only the others are sorted to find where.
    df = df.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_passages)) < size(_passages), "
        "sort_array(transform(_passages, (hash, at) -> struct(hash, at))), null)"))
    df = df.withColumn("_repeated", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) -> "
        "x.hash <=> get(_sorted, i - 1).hash or x.hash <=> get(_sorted, i + 1).hash), x -> x.at))"))
    return df.withColumn("n_repeat_words", F.expr(
        "coalesce(aggregate(transform(_repeated, (at, i) -> "
        f"least({PASSAGE_WORDS}, coalesce(get(_repeated, i + 1) - at, {PASSAGE_WORDS}))), 0L, (sum, x) -> sum + x), 0L)"))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and whether it is kept.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``class_distance`` and
    ``word_distance``.

    A document is rejected by the plain rules (``base_failed``) or, from
    ``MIN_COMPARED_WORDS`` words on, if its mean distance is above the limit.  A
    null or empty text has no words and is rejected.  A missing or unknown
    language is a language of its own.  Repeated rows are judged alike and each
    returned; an empty table gives an empty result.
    """
    columns = [F.col("doc_id"), F.col("text"), F.lower(F.col("lang").cast("string")).alias("lang")]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    documents = documents.select(*columns)
    measured = stored(_measured(documents, stored(common_words(documents), "common-words")).select("doc_id", "lang", *counts, "classes", "common"), "quality")
    return _judged(measured, _references(measured), counts)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _references(measured: DataFrame) -> DataFrame:
    """Each language's mean shares, every document of some length that passes the plain rules counting alike."""
    compared = measured.where((F.col("n_words") >= MIN_COMPARED_WORDS) & ~_base_failed())
    shares = lambda bins, k: F.avg(F.get(bins, F.lit(k)) / F.greatest(F.expr(f"aggregate({bins}, 0D, (a, x) -> a + x)"), F.lit(1.0)))
    sizes = {"classes": 5, "common": COMMON_WORDS + 1}
    means = [F.array(*[F.coalesce(shares(bins, k), F.lit(0.0)) for k in range(n)]).alias(f"{bins}_mean") for bins, n in sizes.items()]
    return compared.groupBy("lang").agg(*means)


def _judged(measured: DataFrame, references: DataFrame, counts: list[str]) -> DataFrame:
    references = references.withColumnRenamed("lang", "language")
    df = measured.join(references, F.col("lang").eqNullSafe(F.col("language")), "left")
    long_enough = F.col("n_words") >= MIN_COMPARED_WORDS
    distance = lambda bins: F.when(long_enough, js_distance(F.col(bins), F.slice(f"{bins}_mean", F.lit(1), F.size(bins)))).otherwise(0.0)
    df = df.withColumn("class_distance", distance("classes")).withColumn("word_distance", distance("common"))
    limit = MAX_DISTANCE + SHORT_TEXT_MARGIN / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("class_distance") + F.col("word_distance")) / 2 <= limit
    return df.select("doc_id", *counts, _base_failed().alias("base_failed"), (~_base_failed() & near).alias("kept"),
                     "class_distance", "word_distance")

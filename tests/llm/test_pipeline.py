import corpus_pipeline

from tests.llm.texts import documents, varied


def test_stages_pass_columns_on_and_keep_one_of_each_group(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    docs = docs.union(docs.limit(5))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "stage")
    assert docs.count() == docs.select("doc_id").distinct().count() > 100
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).count() >= docs.count()


def test_redaction_passes_on_columns_that_it_uses_itself(spark, data_root):
    # The address is made up.
    docs = documents(spark, [(1, "to a@b.de")]).selectExpr("*", "'x' as spans", "'y' as document", "9 as n_chars")
    (row,) = corpus_pipeline.redact_personal_data(spark, docs, data_root).collect()
    assert row.asDict() == {**docs.first().asDict(), "text": "to [email]", "n_chars": 10}


def test_odd_and_empty_documents_pass_every_stage(spark, data_root):
    for rows in ([*varied(), (None, "a b"), (3, None)], []):
        docs = documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, f"{data_root}/sf0.001"), "stage")
        assert (docs.count() > 0) == bool(rows)


def test_rows_with_missing_or_repeated_ids_are_judged_by_themselves(spark, data_root):
    data = f"{data_root}/sf0.001"
    leak = spark.read.parquet(f"{data}/benchmark.parquet").first().text
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    docs = documents(spark, [(None, text("a")), (None, text("a") + " end"), (None, leak), (7, text("b")), (7, text("c")), (7, leak + " end")])
    left = lambda stage: sorted(r.text[:2] for r in stage(spark, docs, data).collect())
    assert left(corpus_pipeline.keep_one_of_each) == sorted(["a0", "b0", "c0", leak[:2]])
    assert left(corpus_pipeline.drop_benchmark_leaks) == ["a0", "a0", "b0", "c0"]

from collections import Counter

from tests.llm.texts import WORD, documents, varied
from voucherlens.llm.quality import quality_verdicts


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    passages = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if passages[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated))


def test_counts_match_a_plain_count(spark):
    rows = varied(seed=5) + [(100, "a|b\na|b\n\n \nc ## <x>\na|b"), (101, "q w e r t q w e r t")]
    for r in quality_verdicts(documents(spark, rows)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(dict(rows)[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_rejects_labelled_junk_and_keeps_the_rest(spark, data_root):
    data = f"{data_root}/sf0.1"
    verdicts = quality_verdicts(spark.read.parquet(f"{data}/documents.parquet"))
    labelled = verdicts.join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("n_words >= 100")
    kept = dict(map(tuple, labelled.selectExpr("quality", "cast(kept as int) kept").groupBy("quality").avg("kept").collect()))
    assert kept[1] > 0.95 and kept[0] < 0.1


def test_odd_rows(spark):
    odd = documents(spark, [(None, "x y"), (1, None), (1, None)]).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert [r.kept for r in quality_verdicts(odd).collect()] == [False] * 3
    assert quality_verdicts(documents(spark, [])).count() == 0

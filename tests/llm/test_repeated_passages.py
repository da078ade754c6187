from tests.llm.texts import WORD, documents, varied
from voucherlens.llm.repeated_passages import without_repeated_passages


def expected(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return kept


def test_matches_a_walk_over_all_windows(spark):
    rows = varied(seed=3, groups=30)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert got == expected(rows)
    assert sum(removed for _, _, removed in got.values()) > 100


def test_a_word_repeated_over_and_over_keeps_its_first_window(spark):
    (row,) = without_repeated_passages(documents(spark, [(1, "la " * 50)])).collect()
    assert (row.text, row.n_removed) == ("la", 49)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    got = without_repeated_passages(documents(spark, [(None, text), (1, text), (1, text), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 25, 0), (1, 25, 0), (1, 25, 0), (2, 0, 0)]
    assert without_repeated_passages(documents(spark, [])).count() == 0


def test_different_texts_under_one_id(spark):
    passage = [f"p{i}" for i in range(30)]
    long, short = " ".join([f"w{i}" for i in range(60)] + passage), " ".join(passage)
    got = sorted((r.n_words, r.n_removed) for r in without_repeated_passages(documents(spark, [(7, long), (7, short)])).collect())
    assert got in ([(30, 0), (90, 30)], [(30, 30), (90, 0)])


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(150_000)]
    got = without_repeated_passages(documents(spark, [(1, " ".join(words)), (2, " ".join(words[70_000:70_100]))])).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 150_000, 0), (2, 100, 100)]

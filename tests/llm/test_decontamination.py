import random

from tests.llm.texts import documents, varied
from tests.llm.test_near_duplicates import shingles
from voucherlens.llm.decontamination import contaminated


def test_finds_every_item_of_five_to_seven_words(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**9)}"
    items = [(k, " ".join(word() for _ in range(5 + k % 3))) for k in range(3000)]
    rows = [(k, " ".join([*(word() for _ in range(k % 40)), text, *(word() for _ in range(40))])) for k, text in items]
    found = contaminated(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(k, k, 1.0) for k, _ in items]


def test_matches_all_pairs_compared(spark, monkeypatch):
    monkeypatch.setattr("voucherlens.llm.decontamination.PART_CHARS", 3000)
    rng = random.Random(4)
    items = [(k, " ".join(f"i{rng.randrange(900)}" for _ in range(rng.choice([1, 3, 6, 15, 40, 130])))) for k in range(40)]
    filler = lambda n: " ".join(f"f{rng.randrange(9000)}" for _ in range(n))
    rows = varied(seed=6)
    for k, text in items:
        words = text.split()
        cut = words[: rng.choice([len(words), max(1, len(words) * 8 // 10), len(words) // 2])]
        rows.append((1000 + k, f"{filler(rng.randrange(2000))} {' '.join(cut).upper()} {filler(rng.randrange(2000))}"))
    items += [(98, None), (99, " ")]
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    expected = set()
    for item, text in items:
        wanted = shingles(text)
        size = len(next(iter(wanted), ()))
        for doc_id, document in rows:
            words = (document or "").lower().split()
            found = wanted & {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
            if wanted and len(found) >= 0.75 * len(wanted):
                expected.add((doc_id, item, len(found) / len(wanted)))
    got = contaminated(documents(spark, rows), benchmark).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 20
    assert contaminated(documents(spark, []), benchmark).count() == 0
    assert contaminated(documents(spark, rows), benchmark.limit(0)).count() == 0

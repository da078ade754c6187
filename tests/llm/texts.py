"""Small documents for the tests; all of them are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows, extra=True):
    """Documents from ``(doc_id, text)``, with columns that operators might use themselves."""
    rows = [(i, text, "en", f"s{(i or 0) % 3}", 1, "x") for i, text in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block int, _text string")
    return df if extra else df.select("doc_id", "text")


def varied(seed=0, groups=12):
    """Random texts, edited copies of them, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "Te", "lu", "mi") for b in ("ra", "no", "si", "du", "è", "x.")]
    texts = []
    for _ in range(groups):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 24, 60, 200]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(copy[:10]), " ".join(copy[10:])]))
    texts += [None, "", " \t\n", "one", "one", "la " * 40, "la " * 45, "x" * 5000, texts[2] + " " + texts[5]]
    rng.shuffle(texts)
    return list(enumerate(texts))

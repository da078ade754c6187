from pyspark.sql import functions as F

from tests.llm.texts import documents
from voucherlens.llm.personal_data import personal_data, redacted


def spans(spark, texts):
    found = personal_data(documents(spark, list(enumerate(texts))))
    return {r.doc_id: [(s.kind, s.start, s.value) for s in r.spans] for r in found.collect()}


def test_formats(spark):
    # The addresses, cards and numbers are made up.
    texts = [
        "é a.b@c.example.org, x@y z@w.de.a@b.c",
        "1.2.3.4 256.1.1.1 001.02.3.255.9 1.2.3",
        "4111 1111 1111 1111 and 4111111111111112",
        "+1 (555) 010-9999. +12",
        None,
        "a" * 20000 + "@" + "1" * 20000,
    ]
    got = spans(spark, texts)
    assert got[0] == [("email", 2, "a.b@c.example.org"), ("email", 25, "z@w.de.a")]
    assert got[1] == [("ip", 0, "1.2.3.4"), ("ip", 18, "001.02.3.255")]
    assert got[2] == [("card", 0, "4111 1111 1111 1111")]
    assert got[3] == [("phone", 0, "+1 (555) 010-9999")]
    assert got[4] == got[5] == []


def test_a_label_learned_from_seeds_finds_other_identifiers(spark):
    # Made-up keys; the last one has no format of its own.
    keys = [f"Token = {i:032x}0" for i in range(900, 908)]
    got = spans(spark, [*keys, "token = zx81-994-kq", "color = zx81-994-kq"])
    assert got[8] == [("id", 8, "zx81-994-kq")]
    assert got[9] == []


def test_redaction_keeps_the_rest_and_other_columns(spark):
    df = documents(spark, [(1, "to a@b.de, from 1.2.3.4!"), (2, None), (None, "é +1 555 010 9999")]).withColumn("row", F.lit(5))
    out = redacted(personal_data(df))
    assert out.columns == df.columns
    assert {r.text for r in out.collect()} == {"to [email], from [ip]!", None, "é [phone]"}
    assert personal_data(df.limit(0)).count() == 0

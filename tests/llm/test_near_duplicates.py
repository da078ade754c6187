from tests.llm.texts import WORD, documents, varied
from voucherlens.llm import near_duplicates as near
from voucherlens.llm.components import connected_components
from voucherlens.llm.near_duplicates import _compared as compared
from voucherlens.llm.near_duplicates import near_duplicates


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_matches_all_pairs_compared(spark):
    rows = varied(groups=25)
    assert set(map(tuple, near_duplicates(documents(spark, rows)).collect())) == expected(rows)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("voucherlens.llm.near_duplicates.BLOCK_DOCUMENTS", 4)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:20 + i], f"edit{i}", *words[21 + i :]])) for i in range(30)]
    assert set(map(tuple, near_duplicates(documents(spark, rows)).collect())) == expected(rows)


def near_copies(count, words=120):
    """Copies of one text with an edit each, under ids that say nothing about the edits."""
    return [(i * 7919 % 100_003, " ".join([f"w{k}" if k != i % words else f"edit{i}" for k in range(words)])) for i in range(count)]


def test_rows_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 20)
    rows = []
    monkeypatch.setattr(near, "_compared", lambda blocks, documents: rows.append(blocks.count()) or compared(blocks, documents))
    sizes = []
    for count in (400, 800):
        rows.clear()
        got = near_duplicates(documents(spark, near_copies(count))).collect()
        assert {r.component_id for r in got} == {0} and len(got) == count
        sizes.append(sum(rows))
    assert sizes[1] < 2.6 * sizes[0]


def test_members_that_no_hub_knows_are_still_found(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(near, "HUBS", 0)
    # Half of each text is the same, so all meet in buckets, but only neighbours are linked.
    shared = [f"s{k}" for k in range(60)]
    rows = [(i, " ".join(shared + [f"t{i // 2}x{k}" for k in range(55)] + [f"u{i}"])) for i in range(60)]
    assert set(map(tuple, near_duplicates(documents(spark, rows)).collect())) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "a  B c"), (9, None), (10, None)]
    got = sorted(map(tuple, near_duplicates(documents(spark, rows)).collect()), key=str)
    assert got == sorted([(None, 1, None, True), (4, 1, 4, True), (4, 1, 4, True), (7, 1, 4, False), (9, 0, 9, True), (10, 0, 10, True)], key=str)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (60, 60), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}

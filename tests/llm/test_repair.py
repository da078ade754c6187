import heapq
import random
import re

import pytest

from voucherlens.llm.repair import cheapest_edits, repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(roles, faults):
    """The cheapest repair of few turns, found by trying every edit with a queue by cost and initials."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, place, made = heapq.heappop(queue)
        if place == len(roles) and SOUND.fullmatch(made):
            return cost, audit, made
        for role in "ua":
            if len(made) < len(roles) + 4 and re.fullmatch("s?(ua)*u?", made + role):
                heapq.heappush(queue, (cost + 3, audit + "I", place, made + role))
        if place < len(roles):
            heapq.heappush(queue, (cost + 4, audit + "D", place + 1, made))
            if faults[place] in ".t":
                stays = 3 * (faults[place] == "t")
                for edit, role, price in [("K", roles[place], 0), ("R", "u", 3), ("R", "a", 3)]:
                    if re.fullmatch("s?(ua)*u?", made + role):
                        heapq.heappush(queue, (cost + price + stays, audit + edit, place + 1, made + role))


def test_search_matches_trying_everything():
    rng = random.Random(2)
    for _ in range(600):
        size = rng.randrange(8)
        roles, faults = "".join(rng.choices("suuaa?", k=size)), "".join(rng.choices("....tbd", k=size))
        cost, audit, made = all_repairs(roles, faults)
        assert cheapest_edits(roles, faults) == (cost, audit)
        places, names = repaired_turns(roles, audit)
        assert "".join(name[0] if name else roles[place] for place, name in zip(places, names)) == made


@pytest.mark.parametrize("roles", ["ua", "u", "a", "sa?u"])
def test_long_conversations_take_steps_in_proportion(roles):
    size = 40_000
    roles, faults = (roles * size)[:size], ("...t.b" * size)[:size]
    cost, audit = cheapest_edits(roles, faults)
    places, names = repaired_turns(roles, audit)
    assert SOUND.fullmatch("".join(name[0] if name else roles[place] for place, name in zip(places, names)))
    assert len(audit) - audit.count("I") == size and cost >= 4 * faults.count("b")


def repaired(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, faults int")
    return {r.conv_id: tuple(r)[1:8] + ([tuple(t) for t in r.turns],) for r in repair_conversations(df).collect()}


def test_repairs_by_hand(spark):
    # All turns are made up for the test.
    rows = [(1, 1, "user", "Hi.", 0), (1, 4, "assistant", "Yes?\n", 0), (1, 4, "assistant", "Yes?\n", 0), (1, 9, "user", "Go", 0), (1, 9, "user", " \t", 0),
            (2, None, "system", "Be brief.", 0), (2, 1, "assistant", "Done!", 0),
            (3, None, None, None, 0), (4, 1, "tool", "x" * 1_000_000 + ".", 0), (4, 2, "assistant", "Ok.", 0)]
    got = repaired(spark, rows)
    # The last turn of 1 is cut off: deleting it costs 4, keeping it 3 and an answer 3 more.
    assert got[1] == (6, 1, 1, 1, 2, 12, "KKDDD", [("user", "Hi."), ("assistant", "Yes?\n")])
    assert got[2] == (0, 0, 0, 0, 1, 3, "KIK", [("system", "Be brief."), ("user", ""), ("assistant", "Done!")])
    assert got[3] == (0, 1, 0, 0, 0, 4, "D", [])
    assert got[4][:7] == (0, 0, 0, 0, 1, 3, "RK") and got[4][7][0][0] == "user"


def test_turns_without_a_conversation_stand_alone(spark):
    df = spark.createDataFrame([(None, 1, "user", "a."), (None, 1, "user", "a.")], "conv_id long, turn long, role string, text string")
    assert [r.audit for r in repair_conversations(df).collect()] == ["KI", "KI"]
    assert repair_conversations(df.limit(0)).count() == 0

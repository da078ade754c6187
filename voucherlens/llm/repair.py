"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns
by turns, ending with the assistant.  Turns may be kept, deleted, given another
role, or an empty turn inserted.  The cheapest edits are found by branch and
bound, for each conversation by itself: Spark reduces it to one letter a turn for
its role and one for its fault, so the search sees two short strings and no text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cost of each edit, by its initial: delete, insert, keep, give another role.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: Cost of every truncated turn that stays.
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
#: Roles by initial that may follow each other; "" stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The one of them that an inserted turn, or one with a new role, can have.
NEW_ROLE = {last: roles[-1] for last, roles in FOLLOWERS.items()}
ROLES = {"u": "user", "a": "assistant"}


def _edits(role: str, fault: str, last: str) -> list[tuple[str, int, str]]:
    """``(edit, cost, role it ends on)`` for a turn that follows ``last``, by descending initial."""
    edits = []
    if fault not in (BLANK, DUPLICATE):
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        edits.append(("R", COSTS["R"] + stays, NEW_ROLE[last]))
        if role in FOLLOWERS[last]:
            edits.append(("K", COSTS["K"] + stays, role))
    return [*edits, ("D", COSTS["D"], last)]


def _suffix_bounds(roles: str, faults: str) -> list[dict[str, int]]:
    """For each place and the role before it, what the turns from there on cost at least.

    The bound leaves out that a conversation has to end with the assistant.
    """
    bounds = [dict.fromkeys(FOLLOWERS, 0)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        after = bounds[-1]
        least = {last: min(cost + after[then] for _, cost, then in _edits(role, fault, last)) for last in FOLLOWERS}
        for _ in range(2):
            least = {last: min(least[last], COSTS["I"] + least[NEW_ROLE[last]]) for last in FOLLOWERS}
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair, and the initials of its edits in order; of equally cheap ones the first by ASCII.

    Takes the initial of each turn's role (any other letter if it is none of
    the three) and each turn's fault.  The search goes depth first and tries
    edits in ASCII order, so it comes upon repairs in the order of their initials:
    whatever reaches a node later at no lower cost is worse and goes no further.
    A node is thus entered a few times at most, and the work grows with the
    length of the conversation.
    """
    bounds = _suffix_bounds(roles, faults)
    # At worst, two turns inserted at the end mend what the bound leaves out.
    limit = bounds[0][""] + 2 * COSTS["I"]
    best = (limit, "")
    reached: dict[tuple[int, str], int] = {}
    edits: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        place, last, cost, before, edit = stack.pop()
        if cost + bounds[place][last] > limit or cost >= reached.get((place, last), limit + 1):
            continue
        reached[place, last] = cost
        edits[before:] = [edit]
        if place == len(roles) and last in ("", "a"):
            best = cost, "".join(edits)
            limit = cost - 1
            continue
        following = _edits(roles[place], faults[place], last) if place < len(roles) else []
        nodes = [(place + 1, then, cost + more, len(edits), name) for name, more, then in following]
        insert = (place, NEW_ROLE[last], cost + COSTS["I"], len(edits), "I")
        # The last one is tried first: D, I, K, R.
        stack += [*nodes[:-1], insert, *nodes[-1:]]
    return best


def repaired_turns(roles: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation: its place in the original one, and its new role, if any."""
    places, names, place, last = [], [], 0, ""
    for edit in audit:
        if edit != "D":
            last = roles[place] if edit == "K" else NEW_ROLE[last]
            places.append(None if edit == "I" else place)
            names.append(None if edit == "K" else ROLES[last])
        place += edit != "I"
    return places, names


def _plan(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    plans = {pair: cheapest_edits(*pair) for pair in set(zip(roles, faults))}
    found = [plans[pair] for pair in zip(roles, faults)]
    turns = [repaired_turns(role, audit) for role, (_, audit) in zip(roles, found)]
    return pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found],
                         "places": [p for p, _ in turns], "names": [n for _, n in turns]})


def _with_faults(conversations: DataFrame) -> DataFrame:
    """Add ``initials`` and ``faults``, a letter for each of the ``turns``."""
    # Sorted by content, equal turns stand side by side, the earliest first.
    df = conversations.withColumn("by_content", F.expr("sort_array(transform(turns, (t, i) -> struct(t.role, t.text, i as place)))"))
    df = df.withColumn("repeated", F.expr(
        "sort_array(transform(by_content, (t, k) -> struct(t.place, k > 0 and t.role = get(by_content, k - 1).role "
        "and t.text = get(by_content, k - 1).text as again))).again"))
    fault = lambda turn, place: (F.when(~turn["text"].rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.get("repeated", place), DUPLICATE)
                                 .when(~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    initial = lambda turn: F.when(turn["role"].rlike("^[sua]"), F.left(turn["role"], F.lit(1))).otherwise("?")
    return df.withColumn("faults", F.transform("turns", fault)).withColumn("initials", F.transform("turns", initial))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired ``turns (role, text)``.

    Takes ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other
    columns are ignored.  Turns go by number, those without one first, then by role
    and text.  Returns how many numbers are missing (``gaps``), how many turns are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no end
    of sentence), each turn counting for its first fault, and how many roles may not
    follow the one before (``illegal``); then ``cost``, ``audit`` (the initials of
    the edits) and ``turns``.

    A null role or text counts as empty.  A turn without a ``conv_id`` belongs to no
    other and is judged alone.  Blank and duplicate turns are always deleted, so
    repeated rows leave one turn.  An empty table gives an empty result.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    grouped = turns.select("conv_id", alone, F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text")).alias("row"))
    df = _with_faults(grouped.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("row")).alias("turns")))
    plan = F.pandas_udf(_plan, "cost long, audit string, places array<int>, names array<string>")
    df = df.withColumn("plan", plan(F.array_join("initials", ""), F.array_join("faults", "")))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    counted = lambda fault: F.size(F.filter("faults", lambda f: f == fault)).cast("long")
    illegal = F.filter("initials", lambda role, place: (place > 0) & ~F.concat(F.get("initials", place - 1), role).isin("su", "ua", "au"))
    repaired = F.expr("transform(plan.places, (at, i) -> struct("
                      "coalesce(plan.names[i], get(turns, at).role) as role, coalesce(get(turns, at).text, '') as text))")
    return df.select("conv_id", gaps.alias("gaps"), counted(BLANK).alias("blank"), counted(DUPLICATE).alias("duplicate"),
                     counted(TRUNCATED).alias("truncated"), F.size(illegal).cast("long").alias("illegal"), "plan.cost", "plan.audit",
                     repaired.alias("turns"))

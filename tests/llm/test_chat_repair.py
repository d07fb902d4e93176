"""Repair of conversations against an exhaustive search over all edits."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from leadledger.llm.chat_repair import EditRules, mended_turns, repair_conversations, repair_digests, turn_faults

NEXT = {("s", ""): "s", ("u", ""): "u", ("u", "s"): "u", ("a", "u"): "a", ("u", "a"): "u"}


def _plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, edits) over all ways to edit the turns one by one."""
    faults = turn_faults(turns)

    @lru_cache(None)
    def rest(at: int, last: str, added: int) -> tuple[int, str] | None:
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def then(cost: int, edit: str, place: int, role: str, more: int = 0) -> None:
            if edit != "D" and (role, last) not in NEXT:
                return
            if after := rest(place, last if edit == "D" else role, more):
                ways.append((cost + after[0], edit + after[1]))

        if added < 3:
            then(5, "I", at, "u", added + 1)
            then(5, "I", at, "a", added + 1)
        if at < len(turns):
            then(2, "D", at + 1, "")
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                then(extra, "K", at + 1, turns[at][0][:1])
                then(1 + extra, "R", at + 1, "u")
                then(1 + extra, "R", at + 1, "a")
        return min(ways, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_by_alphabet():
    draw, rules = random.Random(9), EditRules()
    # Made-up turns: few texts, so that duplicates, blanks and cut texts are frequent.
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["a.", "b!", "c?", "d", "e", " ", "", "f.\n"]
    for _ in range(60):
        chats = [[(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(0, 14))] for _ in range(20)]
        chats.append(chats[0] * 3)
        sequences = [tuple(rules.turn(role[:1], fault) for (role, _), fault in zip(chat, turn_faults(chat)))
                     for chat in chats]
        found = rules.repair_all(sequences)
        for chat, sequence in zip(chats, sequences):
            assert found[sequence] == _plain_repair(chat)
            mended = "".join(role[0] for role, _ in mended_turns(chat, found[sequence][1]))
            assert re.fullmatch("(s?(ua)+)?", mended)


def test_long_conversations_share_rules():
    rules = EditRules()
    chat = (rules.turn("u", ""), rules.turn("a", ""), rules.turn("u", "blank")) * 20_000
    assert rules.repair_all([chat])[chat] == (2 * 20_000, "KKD" * 20_000)
    assert len(rules.matrices) < 100


def test_repair_of_a_table(spark):
    # Made-up turns with every fault, null roles and texts, and a conversation without turns.
    rows = [(1, 0, "user", "hi."), (1, 1, "assistant", "yes."), (1, 1, "assistant", "yes."), (1, 4, "user", "and"),
            (2, None, None, None), (3, 5, None, "so."), (3, None, "user", None), (4, 1, "system", "s."),
            (4, 2, "assistant", "a!"), (4, 3, "assistant", "b!")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    repaired = repair_conversations(table)
    found = {r.conv_id: r for r in repaired.collect()}
    numbers = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert numbers == {1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 0, 0, 0, 0, 0, ""), 3: (0, 1, 0, 0, 1, 4, "DD"),
                       4: (0, 0, 0, 0, 2, 1, "KRK")}
    assert [tuple(t) for t in found[4].turns] == [("system", "s."), ("user", "a!"), ("assistant", "b!")]
    assert found[2].turns == [] and repair_digests(repaired).count() == 4
    assert repair_conversations(table.limit(0)).count() == 0

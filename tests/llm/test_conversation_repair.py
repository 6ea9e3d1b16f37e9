"""Conversation repair against trying all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cellframe.llm import conversation_repair as repair
from cellframe.llm.conversation_repair import Edits, Repair, Turn, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, conv int"


def _cheapest(turns: list[Turn]) -> tuple[int, str, str]:
    """Cost, edits and repaired text by trying everything, up to two inserted turns in a row."""
    done = []

    def go(i: int, cost: int, audit: str, kept: list[str]) -> None:
        initials = "".join(x[0] for x in kept)
        if cost > 2 * len(turns) or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            done.append((cost, audit, "\n".join(kept)))
        if not audit.endswith("II"):
            for role in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*kept, role + ":"])
        if i < len(turns):
            turn = turns[i]
            go(i + 1, cost + 2, audit + "D", kept)
            if turn.fault not in ("blank", "duplicate"):
                extra = 5 if turn.fault else 0
                if turn.role[:1] in ("s", "u", "a"):
                    go(i + 1, cost + extra, audit + "K", [*kept, f"{turn.role}:{turn.text}"])
                for role in ("user", "assistant"):
                    go(i + 1, cost + 1 + extra, audit + "R", [*kept, f"{role}:{turn.text}"])

    go(0, 0, "", [])
    return min(done)


@pytest.mark.parametrize("settle", [1, 3, 4096])
def test_repair_equals_trying_all_edits(monkeypatch, settle):
    monkeypatch.setattr(repair, "SETTLE", settle)
    chance = random.Random(settle)
    for _ in range(300):
        turns = [Turn(i, chance.choice(["system", "user", "assistant", "user", "tool"]), f"t{i}.",
                      chance.choice([None, None, None, "blank", "truncated"])) for i in range(chance.randrange(7))]
        work = Repair()
        edits = [x for turn in turns for x in work.add(turn)] + list(work.end())
        text = "\n".join(f"{x.role}:{x.text}" for x in edits if x.role)
        assert (sum(x.cost for x in edits), "".join(x.edit for x in edits), text) == _cheapest(turns)


def test_edit_lists_compare_like_their_letters(monkeypatch):
    for prime in ((1 << 61) - 1, 5):  # with a tiny prime, most hashes collide
        monkeypatch.setattr(repair, "_PRIME", prime)
        chance, edits, words = random.Random(2), Edits(), {0: ""}
        for _ in range(300):
            before, letter = chance.choice(list(words)), chance.choice("DIK")
            if words[before] + letter not in words.values():
                words[edits.add(before, letter)] = words[before] + letter
        for _ in range(3000):
            a, b = chance.sample(list(words), 2)
            assert edits.precedes(a, b) == (words[a] < words[b])


def test_long_conversation_is_settled_on_the_way(monkeypatch):
    monkeypatch.setattr(repair, "SETTLE", 50)
    work, most, edits = Repair(), 0, []
    for i in range(5000):
        edits += work.add(Turn(i, "ua"[i % 2], "x.", "blank" if i % 7 == 0 else None))
        most = max(most, len(work.waiting))
    edits += work.end()
    assert most < 300 and len([x for x in edits if x.edit != "I"]) == 5000


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi."), (1, 4, "user", "Hello there."), (1, 5, "assistant", "Yes"),
        (2, 3, None, None), (2, None, "user", " \t"), (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Done!"),
        (None, 1, "system", "Rules."), (None, 2, "user", "Why?"), (None, 3, "user", "Because."),
    ]
    turns = spark.createDataFrame([(*x, "clash", 1) for x in rows], SCHEMA)
    every = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id bigint")
    found = {x.conv_id: tuple(x)[1:] for x in repair_report(repair_conversations(turns), every).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 0, 4, "KKDD", sha("user:Hello there.\nassistant:Hi.")),
        2: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        3: (0, 0, 1, 0, 1, 2, "KDK", sha("user:Same.\nassistant:Done!")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 1, 1, "KKR", sha("system:Rules.\nuser:Why?\nassistant:Because.")),
    }
    empty = repair_report(repair_conversations(turns.limit(0)), every.limit(0))
    assert empty.count() == 0

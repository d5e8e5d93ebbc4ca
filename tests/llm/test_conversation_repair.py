"""Conversation repair against a search through all edits. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from searchlens.llm import conversation_repair
from searchlens.llm.conversation_repair import plan_edits, repair_turns, report_repairs
from searchlens.llm.queries import check_repairs

TURNS = "conv_id long, turn long, role string, text string, cost string"


def all_repairs(symbols: str) -> tuple[int, str]:
    """Cheapest edits by trying every combination with at most two inserts between turns."""
    inserts = [("", 0, "")] + [("I" * n, 5 * n, "".join(p)) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    found = []
    ways = []
    for s in symbols:
        extra = 5 if s.isupper() else 0
        ways.append([("D", 2, "")] + ([] if s == "x" else [("K", extra, s.lower()), ("R", extra + 1, "u"), ("R", extra + 1, "a")]))
    for edits in itertools.product(*itertools.chain(*([inserts, way] for way in ways)), inserts):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_plan_is_the_cheapest_and_first_in_order(length):
    for symbols in itertools.product("suaoxSUA" if length < 3 else "suxUA", repeat=length):
        runs = [(s, len(list(group))) for s, group in itertools.groupby(symbols)]
        assert plan_edits(runs) == all_repairs("".join(symbols)), symbols


def test_long_runs_equal_single_steps():
    for symbols in ("u" * 37 + "a" * 21, "s" * 9 + "uA" * 5 + "U" * 16 + "a", "x" * 100 + "ua", "a" * 64):
        runs = [(s, len(list(group))) for s, group in itertools.groupby(symbols)]
        assert plan_edits(runs) == plan_edits([(s, 1) for s in symbols])


def test_report_of_known_faults(spark):
    chats = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 3, "assistant", "Yes."),
        (3, 5, "user", " \t"), (3, 6, "assistant", "cut off"),
        (4, None, None, None), (4, None, "tool", "Done."), (4, 2, "assistant", "Good!"),
        (5, 0, "assistant", "So it is."), (5, 1, "user", "And?"), (5, 2, "assistant", "That is all."),
    ]
    rows = [(*c, "clashes") for c in chats]
    got = {r.conv_id: tuple(r)[1:-1] for r in report_repairs(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 0, 1, 2, "KDK"),
        3: (0, 1, 0, 1, 0, 4, "DD"),
        4: (0, 1, 0, 0, 2, 3, "DRK"),
        5: (0, 0, 0, 0, 0, 2, "DKK"),
    }


def test_repaired_turns_and_digest_agree(spark):
    chat = [(7, i, "user" if i % 3 else "assistant", f"Text {i}.", "") for i in range(40)]
    chats = spark.createDataFrame(chat, TURNS)
    left = [r for r in repair_turns(chats).orderBy("position").collect() if r.edit != "D"]
    assert re.fullmatch("(ua)+", "".join(r.role[0] for r in left))
    want = hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest()
    assert report_repairs(chats).first().repaired_sha256 == want


def test_very_long_conversation_waits_in_a_file(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD_CHARS", 100)
    turns = conversation_repair._Turns()
    given = [("user", "x" * n) for n in range(60)]
    for turn in given:
        turns.add(*turn)
    assert turns.file and list(turns) == given == list(turns)


def test_conversations_without_turns_are_reported(spark):
    none = spark.createDataFrame([], TURNS)
    assert report_repairs(none).count() == 0
    got = check_repairs(none, spark.createDataFrame([(1,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == {(i, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for i in (1, None)}

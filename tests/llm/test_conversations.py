"""Conversation repair against trying all edits, on made-up turns."""

import random
import re
from functools import lru_cache

import pytest

from sparkrec.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = text.strip(conversations.BLANKS)
        found.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def _brute_force(turns):
    """Least (cost, audit, repaired) by recursion over all edits."""
    faults = _faults(turns)

    @lru_cache(None)
    def best(i, so_far, inserted):
        options = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", so_far):
                options.append((0, "", ""))
        else:
            role, text = turns[i]
            options.append(_step(4, "D", "", best(i + 1, so_far, 0)))
            if faults[i] not in ("b", "d"):
                more = 3 * (faults[i] == "t")
                options.append(_step(more, "K", f"{role}:{text}\n", best(i + 1, _state(so_far + role[:1]), 0)))
                options += [_step(3 + more, "R", f"{r}:{text}\n", best(i + 1, _state(so_far + r[0]), 0))
                            for r in ("user", "assistant")]
        if inserted < 2:
            options += [_step(3, "I", f"{r}:\n", best(i, _state(so_far + r[0]), inserted + 1))
                        for r in ("user", "assistant")]
        return min(options, default=(10**9, "", ""))

    def _step(cost, letter, line, rest):
        return cost + rest[0], letter + rest[1], line + rest[2]

    def _state(roles):
        """Roles so far, shortened to what decides how they can go on."""
        if not re.fullmatch("s?(ua)*u?", roles):
            return "x"
        return "ua" if roles.endswith("a") else roles[-2:] if len(roles) < 3 else "u"

    cost, audit, repaired = best(0, "", 0)
    return cost, audit, repaired[:-1]


def _random_conversation(rng):
    texts = ["Yes.", "No?", "cut off", " ", "", "Fine!  ", "Ends so.\n"]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(texts) if
             rng.random() < 0.5 else f"Text {rng.randrange(99)}.") for _ in range(rng.randint(1, 9))]


@pytest.mark.parametrize("block_turns", [4096, 3])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    talks = {c: _random_conversation(rng) for c in range(150)}
    rows = [(c, 2 * i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        r, faults = got[c], _faults(turns)
        roles = [role[:1] for role, _ in turns]
        assert (r.cost, r.audit, r.repaired) == _brute_force(turns), turns
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (len(turns) - 1, *map(faults.count, "bdt"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 0, "assistant", "Hello."), (1, 0, "assistant", "Hello."),
            (2, None, None, None), (None, 3, "user", "Why?")]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_conversations(table).collect()}
    assert (got[1].audit, got[1].repaired, got[1].gaps) == ("KKD", "user:Hi.\nassistant:Hello.", 0)
    assert (got[2].audit, got[2].repaired, got[2].blank) == ("D", "", 1)
    assert (got[None].audit, got[None].repaired) == ("KI", "user:Why?\nassistant:")
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_blocks(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(10_000) if i != 5000]
    table = spark.createDataFrame([(*t, None) for t in turns], SCHEMA)
    row = conversations.repair_conversations(table).first()
    assert (row.cost, row.gaps, row.illegal, len(row.audit)) == (3, 1, 1, 10_000)
    assert row.audit == "K" * 5000 + "I" + "K" * 4999

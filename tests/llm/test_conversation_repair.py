"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyframe.llm.conversation_repair import Lattice, repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, part string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and, of its lists of edits, the alphabetically least, turn by turn over all states."""
    best = {"": (0, "")}

    def with_inserts(found: dict) -> dict:
        for _ in range(3):
            for state, (cost, edits) in list(found.items()):
                step = DUE[state]
                found[step] = min(found.get(step, (10**9, "")), (cost + 5, edits + "I"))
        return found

    for code in codes:
        after: dict = {}
        for state, (cost, edits) in with_inserts(best).items():
            moves = [(2, "D", state)]
            if code != "x":
                extra = 5 * code.isupper()
                moves.append((1 + extra, "R", DUE[state]))
                if (state, code.lower()) in NEXT:
                    moves.append((extra, "K", code.lower()))
            for price, edit, step in moves:
                after[step] = min(after.get(step, (10**9, "")), (cost + price, edits + edit))
        best = after
    best = with_inserts(best)
    return min(best[s] for s in ("", "a") if s in best)


def plain_repair(rows: list[tuple]) -> dict:
    """The whole repair of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: [(v is not None, v) for v in r])
    out = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes, seen = "", set()
    for _, role, text in rows:
        code = role[0] if role and role[0] in "sua" else "o"
        left = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None
        if fault:
            out[fault] += 1
        codes += {"truncated": code.upper(), None: code}.get(fault, "x")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    out["gaps"] = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [(r or " ")[0] for _, r, _ in rows]
    out["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    out["cost"], out["audit"] = cheapest(codes)
    left, state, lines = iter(rows), "", []
    for edit in out["audit"]:
        role, text = (None, "") if edit == "I" else next(left)[1:]
        if edit == "D":
            continue
        role = role if edit == "K" else {"u": "user", "a": "assistant"}[DUE[state]]
        state = role[0]
        lines.append(f"{role}:{text}")
    out["lines"] = lines
    out["repaired_sha256"] = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return out


def test_cheapest_edits_match_a_search_over_all():
    rng = random.Random(3)
    for length in [*range(9)] * 60:
        codes = "".join(rng.choice("xsuaoSUAO") for _ in range(length))
        lattice = Lattice(codes)
        assert (lattice.price[0][0], lattice.edits()[0]) == cheapest(codes), codes


def test_long_lattices_stay_quick():
    lattice = Lattice("xusaaUoxx" * 5_000)
    assert len(lattice.edits()[0]) >= 45_000


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(11)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Hello.", "Why?", "It is so", " \n", "", None, "Über ß!", "No. "]
    made = {k: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for k in range(60)}
    made[60] = [(0, "user", "x" * 100_000 + "."), (0, "user", "x" * 100_000 + ".")]
    made[61] = [(t, rng.choice(roles), rng.choice(texts) if t % 3 else f"Turn {t}.") for t in range(700)] + [(5, "user", "Again.")] * 200
    made[None] = [(1, "user", "Who?"), (2, "assistant", "Me.")]
    return made


def frame(spark, conversations):
    rows = [(k, *row, "a", "p") for k, own in conversations.items() for row in own]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("long_turns", [10_000, 50])
def test_repairs_match_a_plain_repair(spark, conversations, long_turns):
    """Also with the longest conversation cut into parts."""
    turns = frame(spark, conversations)
    found = {r["conv_id"]: r.asDict() for r in repair_conversations(turns, long_turns=long_turns).collect()}
    assert set(found) == set(conversations)
    for key, rows in conversations.items():
        expected = plain_repair(rows)
        assert found[key] == {"conv_id": key, **{c: v for c, v in expected.items() if c != "lines"}}
    after = repaired_turns(turns, long_turns=long_turns).where("conv_id = 61").orderBy("part", "place").collect()
    assert [f"{r['role']}:{r['text']}" for r in after] == plain_repair(conversations[61])["lines"]
    assert (len({r["part"] for r in after}) > 1) == (long_turns == 50)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

"""Conversation repair against a search over whole edit strings. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from vicinity.llm.turn_repair import edited_turns, repair_reports

BLANK = " \t\n\x0b\x0c\r"


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in turns:
        said = text.strip(BLANK)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The least (cost, edits) and the repaired turns, by keeping the best way to each sequence of roles' end."""

    def better(ways: dict, state: str, way: tuple) -> bool:
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way
            return True
        return False

    def insert(ways: dict) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, edits, lines) in list(ways.items()):
                role = "assistant" if state == "u" else "user"
                changed |= better(ways, role[0], (cost + 2, edits + "I", [*lines, f"{role}:"]))

    ways: dict[str, tuple] = {"": (0, "", [])}
    for (role, text), fault in zip(turns, _faults(turns), strict=True):
        insert(ways)
        after: dict[str, tuple] = {}
        for state, (cost, edits, lines) in ways.items():
            better(after, state, (cost + 3, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = cost + (fault == "truncated")
            if (state, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                better(after, role[0], (extra, edits + "K", [*lines, f"{role}:{text}"]))
            other = "assistant" if state == "u" else "user"
            better(after, other[0], (extra + 2, edits + "R", [*lines, f"{other}:{text}"]))
        ways = after
    insert(ways)
    return min(ways[s] for s in ("", "a") if s in ways)


def _table(spark, conversations: dict[int, list[tuple[int | None, str | None, str | None]]]):
    rows = [(c, *turn, 7, "x") for c, turns in conversations.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, symbol int, block string")


def test_matches_search_over_edit_strings(spark):
    rng = random.Random(8)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "sage"]
    texts = ["Yes.", "No", "Why?", "So \t", "!", " ", "", "é. \n", "Go on", "Well...", "a", "b."]
    conversations = {c: [(i * 2, rng.choice(roles), rng.choice(texts) + str(i) * rng.choice([0, 0, 1])) for i in range(c % 14 + 1)] for c in range(400)}
    found = {r.conv_id: r for r in repair_reports(_table(spark, conversations).repartition(3)).collect()}
    edits: dict[int, list] = {c: [] for c in conversations}
    for row in edited_turns(_table(spark, conversations)).orderBy("conv_id", "step").collect():
        edits[row.conv_id].append(row)
    for c, rows in conversations.items():
        turns = [(role, text) for _, role, text in rows]
        cost, audit, lines = _cheapest(turns)
        report, faults = found[c], _faults(turns)
        assert (report.cost, report.audit) == (cost, audit), turns
        assert report.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert report.gaps == len(turns) - 1
        assert "".join(e.edit for e in edits[c]) == audit
        assert [f"{e.role}:{e.text}" for e in edits[c] if e.edit != "D"] == lines
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits[c] if e.edit != "D"))


def test_odd_rows(spark):
    table = _table(
        spark,
        {
            1: [(None, None, None), (None, "user", "Hi."), (3, "assistant", "Yes."), (3, "assistant", "Yes.")],
            2: [(5, "", "Role without a name."), (9, "user", "x" * 200_000)],
            3: [(i // 2, "user", "Again?") for i in range(25_000)],
        },
    )
    one, two, three = sorted(repair_reports(table).collect())
    assert (one.gaps, one.blank, one.duplicate, one.audit, one.cost) == (0, 1, 1, "DKKD", 6)
    assert (two.gaps, two.truncated, two.audit, two.cost) == (3, 1, "RR", 5)
    assert (three.duplicate, three.audit, three.cost) == (24_999, "K" + "D" * 24_999 + "I", 74_999)
    assert repair_reports(table.limit(0)).count() == 0
    assert [e.edit for e in edited_turns(table.where("conv_id = 1")).orderBy("step").collect()] == list("DKKD")

"""Repair of conversations against a search that keeps every path as a string."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

from lineworks.llm.conversation_repair import Repair, edits, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, said string, cost long"


def cheapest(turns: list[tuple]) -> tuple[int, str]:
    """Cost and initials of the best edits, by full strings per state."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def least(paths: dict) -> dict:
        for _ in range(4):
            for (state, role), new in after.items():
                if state in paths and role != "s":
                    cost, audit = paths[state]
                    paths[new] = min(paths.get(new, (cost + 99, "")), (cost + 3, audit + "I"))
        return paths

    paths = least({"": (0, "")})
    for _, role, _, fault in turns:
        found = defaultdict(list)
        for state, (cost, audit) in paths.items():
            found[state].append((cost + 4, audit + "D"))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                for made, price in [(role[:1], 0), ("u", 3), ("a", 3)]:
                    if (state, made) in after:
                        found[after[state, made]].append((cost + price + extra, audit + ("R" if price else "K")))
        paths = least({state: min(options) for state, options in found.items()})
    return min(paths[state] for state in ("", "a") if state in paths)


def repaired(turns: list[tuple]) -> tuple[int, str, int]:
    """Cost and initials by the operator's search, and the most edits it held at once."""
    search, rows, held = Repair(), [], 0
    for turn in turns:
        search.add(*turn)
        held = max(held, search._waiting)
        rows += search.settled
        search.settled.clear()
    search.end()
    rows += search.settled
    return sum(r[1] for r in rows), "".join(r[0][0].upper() for r in rows), held


def test_search_equals_full_strings():
    kinds = [(1, role, "x", fault) for role in ("system", "user", "assistant", "tool") for fault in (None, "truncated", "blank")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert repaired(turns)[:2] == cheapest(turns)
    pick = random.Random(9)
    for _ in range(400):
        turns = pick.choices(kinds, weights=[pick.random() ** 4 for _ in kinds], k=pick.randint(4, 300))
        assert repaired(turns)[:2] == cheapest(turns)


def test_long_conversation_holds_few_edits():
    pick = random.Random(1)
    turns = [(i, ("user", "assistant")[(i + (pick.random() < 0.05)) % 2], "x", pick.choice([None, None, "blank", "truncated"])) for i in range(50_000)]
    assert repaired(turns)[2] < 1000


def expected(rows: list[tuple], conv: int | None) -> tuple:
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conv))
    seen, found = set(), []
    for known, turn, role, text in turns:
        body = re.sub(r"[ \t-\r]+\Z", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((turn if known else None, role, text, fault))
    cost, audit = cheapest(found)
    out, rest = [], iter(found)
    for edit in audit:
        last = out[-1][0][0] if out else ""
        due = "assistant" if last == "u" else "user"
        _, role, text, _ = (None, due, "", None) if edit == "I" else next(rest)
        if edit != "D":
            out.append((role if edit == "K" else due, text))
    numbers = {t for t, *_ in found if t is not None}
    faults = [sum(f == kind for *_, f in found) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(found))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (conv, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def made_up() -> list[tuple]:
    """Random conversations made up for the test, with nulls, repeated rows and equal turn numbers."""
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", None, " \n", "so. ", "é. "]
    rows = []
    for conv in [*range(60), None]:
        for i in range(pick.choice([1, 3, 8, 20])):
            turn = pick.choice([i, i, i, i + 3, None])
            rows.append((conv, turn, pick.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"]), f"{i}." if pick.random() < 0.6 else pick.choice(texts), "", 0))
    return rows + rows[3:9] + [(99, 1, "user", "long " * 200_000, "", 0), (99, 2, "assistant", "Done.", "", 0)]


def test_summary_of_every_conversation(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    asked = turns.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))
    result = {tuple(r) for r in repair_summary(turns, asked).collect()}
    convs = {r[0] for r in rows}
    assert result == {expected(rows, c) for c in convs} | {(1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello.", "", 0), (1, 1, "user", "Hi.", "", 0), (1, 2, "user", "Hi.", "", 0)]
    made = [tuple(r)[1:] for r in edits(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert made == [
        ("insert", 3, None, None, None, "user", ""),
        ("keep", 0, 0, "assistant", None, "assistant", "Hello."),
        ("keep", 0, 1, "user", None, "user", "Hi."),
        ("delete", 4, 2, "user", "duplicate", None, None),
        ("insert", 3, None, None, None, "assistant", ""),
    ]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_summary(nothing, nothing).collect() == []

"""Repaired conversations against a search through all edits."""

import hashlib
import random
import re
from collections import defaultdict

from ecomlens.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        text = text or ""
        last = text.rstrip(WHITE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, lines) over every sequence of edits, extended turn by turn and kept apart by all roles so far."""
    ways = {"": (0, "", ())}
    marks = faults(rows)
    limit = 2 * len(rows) + 2

    def add(to, roles, way):
        if SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or roles == "s":
            if len(roles) <= limit and (roles not in to or way < to[roles]):
                to[roles] = way

    def with_inserts(ways):
        out = dict(ways)
        for size in range(limit):
            for roles, (cost, audit, lines) in [x for x in out.items() if len(x[0]) == size]:
                for role in ("user", "assistant"):
                    add(out, roles + role[0], (cost + 5, audit + "I", (*lines, f"{role}:")))
        return out

    for (_, role, text), fault in zip(rows, marks, strict=True):
        after = {}
        for roles, (cost, audit, lines) in with_inserts(ways).items():
            add(after, roles, (cost + 2, audit + "D", lines))
            if fault in ("", "truncated"):
                cost += 5 * (fault != "")
                if role:
                    add(after, roles + role[0], (cost, audit + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    add(after, roles + new[0], (cost + 1, audit + "R", (*lines, f"{new}:{text}")))
        ways = after
    cost, audit, lines = min(way for roles, way in with_inserts(ways).items() if SOUND.fullmatch(roles))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(marks.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equals_a_search_through_all_edits(spark):
    # Made-up turns with odd roles, nulls, repeats and texts that break off.
    pick = random.Random(5)
    rows = []
    for conv_id in range(400):
        for turn in range(pick.randrange(1, 8)):
            rows.append((conv_id, pick.choice([turn, turn, turn + 2, None]),
                         pick.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                         pick.choice(["Yes.", "No!", f"Turn {turn}?", "It breaks", " \n", "", None])))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turns, turns).collect()}
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn, role or "", text or ""))
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest())
    assert found == {c: cheapest(sorted(talk, key=order)) for c, talk in talks.items()}


def test_conversations_without_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x")], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (2,)], "conv_id long")
    found = {r["conv_id"]: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert found[1]["audit"] == "D" and found[1]["cost"] == 2
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert turn_repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_long_conversation_and_texts(spark):
    # Made up: one user talks on and on, and one text is very long.
    rows = [(1, i, "user", f"Part {i}." if i != 7 else "long " * 200_000 + "end.") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repairs = turn_repair.conversation_repairs(turns)
    found = repairs.first()
    assert (found["cost"], found["audit"], found["illegal"]) == (10_000, "KR" * 10_000, 19_999)
    left = turn_repair.repaired_turns(turns, repairs).groupBy("role").count().collect()
    assert {tuple(r) for r in left} == {("user", 10_000), ("assistant", 10_000)}

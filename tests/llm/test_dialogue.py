"""Conversation repair against a plain search over all edits. All messages are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

from ashmap.llm import dialogue

PATTERN = re.compile(r"(s?(ua)+)?")


def plain_repair(messages: list[tuple[str, int]]) -> tuple[int, str]:
    """Least (cost, edits) over all ways to reach a sound order of roles. A message is its initial and its fault."""

    def sound_start(roles: str) -> bool:
        return any(PATTERN.fullmatch(roles + rest) for rest in ("", "a", "ua"))

    @lru_cache(None)
    def best(k: int, roles: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if k == len(messages) and PATTERN.fullmatch(roles) else []
        if inserted < 2:
            ways += [(3 + c, "I" + e) for r in "ua" if sound_start(roles + r) for c, e in [best(k, last(roles + r), inserted + 1)]]
        if k < len(messages):
            initial, fault = messages[k]
            ways += [(4 + c, "D" + e) for c, e in [best(k + 1, roles, 0)]]
            if fault not in (1, 2):
                more = 3 * (fault == 3)
                options = [("K", 0, initial)] + [("R", 3, r) for r in "ua"]
                ways += [(cost + more + c, name + e) for name, cost, r in options if sound_start(roles + r) for c, e in [best(k + 1, last(roles + r), 0)]]
        return min(ways, default=(1 << 40, ""))

    def last(roles: str) -> str:
        """Shortest beginning that allows the same ends."""
        return roles if len(roles) < 3 else "ua" if roles[-1] == "a" else "u"

    return best(0, "", 0)


def code(initial: str, fault: int) -> int:
    return ("sua".find(initial) if initial in "sua" else 3) + 4 * fault


def test_every_short_conversation():
    kinds = [*product("suax", (0, 3)), ("u", 1), ("a", 2)]
    for n in range(4):
        for messages in product(kinds, repeat=n):
            assert dialogue.cheapest(bytes(code(*m) for m in messages)) == plain_repair(list(messages))


def test_long_conversations_cross_checkpoints():
    draw = random.Random(3)
    for n in (15, 16, 17, 60, 150):
        messages = [(draw.choice("suuuaaax"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)]
        assert dialogue.cheapest(bytes(code(*m) for m in messages)) == plain_repair(messages)
    assert dialogue.cheapest(bytes([1, 2] * 200_000))[0] == 0


def plain_report(rows: list[tuple]) -> tuple:
    """Expected faults, cost, edits and hash of one conversation's (turn, role, text), none of a turn alike but copies."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, messages = set(), []
    for _, role, text in rows:
        body = text.strip(dialogue.WHITE)
        fault = 1 if not body else 2 if (role, text) in seen else 3 if body[-1] not in ".!?" else 0
        seen.add((role, text))
        messages.append((role[:1] or "x", fault))
    cost, audit = plain_repair(messages)
    lines, roles, left = [], "", iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit == "D":
            continue
        if edit in "RI":
            role = "assistant" if roles[-1:] == "u" else "user"
        roles += role[0]
        lines.append(f"{role}:{text}")
    assert PATTERN.fullmatch(roles)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[0] + b[0] for a, b in zip(messages, messages[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(f == k for _, f in messages) for k in (1, 2, 3)),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_plain_repair(spark):
    draw, expected, table = random.Random(8), {}, []
    texts = ["Fine.", "Why?", "cut off", "", " \t\n", "Schön!", "ends. \n", "no ", "no \r"]
    for conv in [*range(120), None]:
        rows = [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(texts))
                for t in sorted(draw.sample(range(30), draw.choice([1, 2, 5, 9])))]
        rows += [rows[-1]] * draw.choice([0, 0, 2]) + [(None, "user", "Hello.")] * draw.choice([0, 1])
        expected[conv] = plain_report(rows)
        table += [(conv, *r) for r in rows]
    table += [(777, 1, None, None), (778, None, "assistant", "x" * 100_000)]
    expected |= {777: plain_report([(1, "", "")]), 778: plain_report([(None, "assistant", "x" * 100_000)])}
    draw.shuffle(table)
    turns = spark.createDataFrame([(*r, 0) for r in table], "conv_id long, turn long, role string, text string, audit int").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in dialogue.report(turns).collect()}
    assert found == expected


def test_no_conversation(spark):
    nothing = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert dialogue.report(nothing).count() == 0

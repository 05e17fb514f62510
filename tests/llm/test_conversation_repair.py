"""Conversation repair against a search through all edits of small conversations. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from gridlens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int, place string"


def _order(row):
    return (row[1] is not None, row[1] or 0, row[2] or " ", row[3] or " ")


def _expected(rows):
    """Counts by a plain reading of the turns, and the first complete repair when edits are tried from the cheapest."""
    rows = [(turn, role or " ", text or " ") for _, turn, role, text in sorted(((0, *r[1:4]) for r in rows), key=_order)]
    turns = [t for t, _, _ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, shape, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            break
        if not re.fullmatch("s?(ua)*u?", shape) or cost > 60:
            continue
        for initial, role in (("u", "user"), ("a", "assistant")):
            heapq.heappush(heap, (cost + 5, audit + "I", at, shape + initial, (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, shape, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, shape + (role[:1] or " "), (*lines, f"{role}:{text}")))
                for initial, other in (("u", "user"), ("a", "assistant")):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, shape + initial, (*lines, f"{other}:{text}")))
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_match_a_search_through_all_edits(spark):
    draw = random.Random(13)
    texts = ["Yes.", "No!", "Why?\n", "cut off", " ", None, "", "é…", "Oh. "]
    rows = []
    for conversation in range(250):
        for turn in range(draw.choice([1, 2, 3, 5, 6])):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = draw.choice(texts) if draw.random() < 0.4 else f"{draw.random()}."
            rows.append((conversation, draw.choice([None, turn + 5, turn, turn, turn]), role, text))
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello.")]
    given = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    more = spark.createDataFrame([(999,), (3,)], "conv_id long")
    found = conversation_repair.repair_conversations(given, more).collect()
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert len(found) == len(by_id) + 1
    for row in found:
        expected = _expected(by_id[row.conv_id]) if row.conv_id in by_id else (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
        assert tuple(row)[1:] == expected, by_id.get(row.conv_id)


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(30_000)] + [(2, 0, "user", "Hi."), (2, 1, "assistant", "long " * 200_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert (found[1].cost, found[1].audit, found[2].audit) == (0, "K" * 30_000, "KK")
    assert found[1].repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:30_000]).encode()).hexdigest()
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0

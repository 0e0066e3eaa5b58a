"""Repair of chat turns against an exhaustive search. All turns here are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from marketbars.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, block long"
GOOD = re.compile("(s?(ua)+)?")


def best_repair(rows):
    """Counts, cost, letters and digest by trying edits in order of cost, then letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, roles, kept = heapq.heappop(heap)
        state = (i, "" if not roles else "s" if roles == "s" else roles[-1])
        if state in done:
            continue
        done.add(state)
        if i == len(rows) and GOOD.fullmatch(roles):
            break
        for role in ("user", "assistant"):
            if GOOD.fullmatch(roles + role[0] + "a" * (role == "user")):
                heapq.heappush(heap, (cost + 2, letters + "I", i, roles + role[0], kept + ((role, ""),)))
                if i < len(rows) and faults[i] not in ("b", "d"):
                    heapq.heappush(heap, (cost + 2 + (faults[i] == "t"), letters + "R", i + 1, roles + role[0], kept + ((role, rows[i][2]),)))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, roles, kept))
            own = roles + rows[i][1][:1]
            if faults[i] not in ("b", "d") and rows[i][1][:1] and (own == "s" or GOOD.fullmatch(own) or GOOD.fullmatch(own + "a")):
                heapq.heappush(heap, (cost + (faults[i] == "t"), letters + "K", i + 1, own, kept + ((rows[i][1], rows[i][2]),)))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, letters, digest


def conversation(rng):
    rows = []
    for turn in range(rng.randint(1, 9)):
        row = (rng.choice([None, turn, turn, turn, 2 * turn]), rng.choice(["user", "assistant", "system", "tool", None, ""]),
               rng.choice(["Yes.", "No!", "So", "", " \n", None, "Why? \t", f"Text {turn}."]))
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("block_rows", [1000, 2])
def test_repairs_equal_exhaustive_search(spark, block_rows):
    rng = random.Random(5)
    given = {i: conversation(rng) for i in [None, *range(60)]}
    frame = spark.createDataFrame([(i, *row, "x", 7) for i, rows in given.items() for row in rows], SCHEMA)
    repaired = conversations.repaired_blocks(frame, block_rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.conversation_reports(repaired).collect()}
    for i, rows in given.items():
        rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
        assert got[i] == best_repair(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))), rows
    turns = conversations.repaired_turns(repaired).where("conv_id = 3").orderBy("block", "position").collect()
    assert GOOD.fullmatch("".join(t["role"][0] for t in turns))


def test_no_turns(spark):
    repaired = conversations.repaired_blocks(spark.createDataFrame([], SCHEMA))
    assert conversations.conversation_reports(repaired).count() == 0

"""Repair of chat turns: the cheapest edits that give alternating user and assistant turns.

A conversation may open with a system turn; then user and assistant take turns,
ending with the assistant. Sorted turns are cut into blocks, so that one long
conversation is spread over many tasks. Only its blocks' costs meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from marketbars.llm.common import stored

BLOCK_ROWS = 1024
#: States: nothing yet, after system, after user, after assistant. An added or renamed turn leads to NEXT.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
NEVER = 10**15
#: Costs at the end of a conversation: what is missing is added.
END = (0, 2 * INSERT, INSERT, 0)
WHITE = r"[ \t-\r]"


@lru_cache(maxsize=100_000)
def _step(kind: tuple[str, str], after: tuple[int, ...]) -> tuple[int, ...]:
    initial, fault = kind
    costs = [DELETE + c for c in after]
    if fault not in ("blank", "duplicate"):
        left = TRUNCATED * (fault == "truncated")
        for state in range(4):
            costs[state] = min(costs[state], RENAME + left + after[NEXT[state]])
            if (state, initial) in KEEPS:
                costs[state] = min(costs[state], left + after[KEEPS[state, initial]])
    return tuple(min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(4))


def costs_before(kind: tuple[str, str], after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a row, given those after it."""
    low = min(after)
    return tuple(min(low + c, NEVER) for c in _step(kind, tuple(min(c - low, NEVER) for c in after)))


def edits(kinds: list[tuple[str, str]], end: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The cheapest edits of rows from ``state`` on, first in ASCII order among equals, and the state after them.

    ``kinds`` holds (role initial, fault) of each row; ``end`` the costs after the
    last. Costs are kept at every square-root-th row and computed again between two
    of them on the way forward. Each row gives its added turns and its own letter.
    """
    n = len(kinds)
    size = isqrt(n) + 1
    kept, costs = {n: end}, end
    for i in reversed(range(n)):
        costs = costs_before(kinds[i], costs)
        if i % size == 0:
            kept[i] = costs
    out = []
    for a in range(0, n, size):
        b = min(a + size, n)
        block = [kept[b]]
        for i in reversed(range(a, b)):
            block.append(costs_before(kinds[i], block[-1]))
        block.reverse()
        for (initial, fault), here, after in zip(kinds[a:b], block, block[1:]):
            letters, left = "", TRUNCATED * (fault == "truncated")
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[NEXT[state]]:
                letters, state = letters + "I", NEXT[state]
            if here[state] == DELETE + after[state]:
                letters += "D"
            elif (state, initial) in KEEPS and here[state] == left + after[KEEPS[state, initial]]:
                letters, state = letters + "K", KEEPS[state, initial]
            else:
                letters, state = letters + "R", NEXT[state]
            out.append(letters)
    return out, state


def faulty_rows(turns: DataFrame) -> DataFrame:
    """Equal rows counted, each with its role's initial and the first fault that it has."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    first = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) == 1
    fault = F.when(F.col("text").rlike(rf"\A{WHITE}*\z"), "blank").when(~F.col("first"), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?]{WHITE}*\z"), "truncated").otherwise("")
    return rows.withColumn("first", first).select("conv_id", "turn", "role", "text", "copies", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


ROW = "array<struct<turn:long,role:string,text:string,copies:long,initial:string,fault:string>>"


def blocks(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows in order of conversation and turn, cut into blocks ``(conv_id, block, whole, rows)``.

    ``whole`` marks blocks that surely hold their whole conversation; the first
    and last conversation of a task may go on in the next one.
    """
    fields = ["turn", "role", "text", "copies", "initial", "fault"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 33
        start, held, conversation, whole = block, [], None, False

        def flush(whole: bool) -> pd.DataFrame:
            return pd.DataFrame({"conv_id": pd.array([conversation], "Int64"), "block": [block], "whole": [whole], "rows": [held]})

        for batch in batches:
            values = batch[fields].astype(object).where(batch[fields].notna(), None)
            for conv_id, row in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), values.to_dict("records")):
                if held and (conv_id != conversation or len(held) == block_rows):
                    yield flush(whole and conv_id != conversation)
                    whole = conv_id != conversation
                    held, block = [], block + 1
                conversation = conv_id
                held.append(row)
        if held:
            yield flush(False)

    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = faulty_rows(turns).repartitionByRange(parts, *order).sortWithinPartitions(*order, "text")
    return stored(rows.mapInPandas(cut, f"conv_id long, block long, whole boolean, rows {ROW}"))


def kinds_of(rows) -> list[tuple[str, str]]:
    return [(r["initial"], r["fault"]) for r in rows]


def joined_blocks(cut: DataFrame) -> DataFrame:
    """For blocks of conversations that have several: the costs after each, the state before it, and whether
    its first row repeats the turn, or breaks the order of roles, of the row before."""
    @F.pandas_udf("array<long>")
    def transitions(rows: pd.Series) -> pd.Series:
        out = []
        for r in rows:
            ends = [tuple(0 if s == e else NEVER for s in range(4)) for e in range(4)]
            for kind in reversed(kinds_of(r)):
                ends = [costs_before(kind, e) for e in ends]
            out.append([c for e in ends for c in e])
        return pd.Series(out)

    def costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, costs, out = blocks.sort_values("block", ascending=False), END, []
        for m in blocks["costs"]:
            out.append(list(costs))
            costs = tuple(min(m[4 * e + s] + costs[e] for e in range(4)) for s in range(4))
        return pd.DataFrame({"block": blocks["block"], "after": out, "last": [i == 0 for i in range(len(out))]})

    @F.pandas_udf("array<int>")
    def exits(rows: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([[edits(kinds_of(r), tuple(map(int, a)), s)[1] for s in range(4)] for r, a in zip(rows, after)])

    def enter(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, state, states = blocks.sort_values("block"), 0, []
        for e in blocks["exits"]:
            states.append(state)
            state = e[state]
        same = blocks["first_turn"] == blocks["last_turn"].shift()
        pair = blocks["last_initial"].shift() + blocks["first_initial"]
        return pd.DataFrame({"block": blocks["block"], "state": states, "same_turn": same, "breaks": pair.notna() & ~pair.isin(["su", "ua", "au"])})

    some = cut.where(~F.col("whole"))
    after = some.select("conv_id", "block", transitions("rows").alias("costs")).groupBy("conv_id").applyInPandas(
        costs_after, "block long, after array<long>, last boolean")
    after = stored(after)
    ends = [F.get("rows", F.lit(0))[c].alias(f"first_{c}") for c in ("turn", "initial")] + [F.element_at("rows", -1)[c].alias(f"last_{c}") for c in ("turn", "initial")]
    states = some.join(after, "block").select("conv_id", "block", exits("rows", "after").alias("exits"), *ends).groupBy("conv_id").applyInPandas(
        enter, "block long, state int, same_turn boolean, breaks boolean")
    return after.join(states, "block")


def repaired_blocks(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every block with its faults counted, its edits' cost and letters (Delete, Insert, Keep, Rename), and the repaired turns.

    Null roles and texts count as one space. Rows of equal turn are taken by role and text; equal rows follow each other.
    """
    cut = blocks(turns, block_rows)
    schema = ("turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired array<struct<role:string,text:string>>")

    @F.pandas_udf(schema)
    def repair(rows: pd.Series, after: pd.Series, last: pd.Series, state: pd.Series) -> pd.DataFrame:
        out = []
        for r, a, end, s in zip(rows, after, last, state):
            kinds, s = kinds_of(r), int(s)
            letters, _ = edits(kinds, tuple(map(int, a)), s)
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            cost, audit, repaired = 0, [], []
            for row, own in zip(r, letters):
                more = int(row["copies"]) - 1
                audit += [own, "D" * more]
                cost += DELETE * more
                counts["blank" if row["fault"] == "blank" else "duplicate"] += more
                if row["fault"]:
                    counts[row["fault"]] += 1
                for letter in own:
                    if letter == "D":
                        cost += DELETE
                        continue
                    s = KEEPS[s, row["initial"]] if letter == "K" else NEXT[s]
                    cost += {"I": INSERT, "R": RENAME, "K": 0}[letter] + TRUNCATED * (letter != "I" and row["fault"] == "truncated")
                    repaired.append({"role": row["role"] if letter == "K" else ROLES[s], "text": "" if letter == "I" else row["text"]})
            while end and END[s]:
                s = NEXT[s]
                cost += INSERT
                audit.append("I")
                repaired.append({"role": ROLES[s], "text": ""})
            pairs = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
            out.append((len({row["turn"] for row in r} - {None}), *counts.values(), pairs + sum(int(row["copies"]) - 1 for row in r), cost, "".join(audit), repaired))
        return pd.DataFrame(out, columns=["turns", *counts, "illegal", "cost", "audit", "repaired"] if out else None)

    rows = cut.join(joined_blocks(cut), "block", "left").select(
        "conv_id", "block", "whole", "rows", F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in END])).alias("after"), F.coalesce("last", F.lit(True)).alias("last"),
        F.coalesce("state", F.lit(0)).alias("state"), F.coalesce("same_turn", F.lit(False)).alias("same_turn"), F.coalesce("breaks", F.lit(False)).alias("breaks"))
    turn = F.transform("rows", lambda r: r["turn"])
    done = rows.select("conv_id", "block", "whole", F.array_min(turn).alias("first_turn"), F.array_max(turn).alias("last_turn"), "same_turn", "breaks",
                       repair("rows", "after", "last", "state").alias("r"))
    repeated = F.col("same_turn").cast("long")
    return done.select("conv_id", "block", "whole", "first_turn", "last_turn", (F.col("r.turns") - repeated).alias("turns"), "r.blank", "r.duplicate", "r.truncated",
                       (F.col("r.illegal") + F.col("breaks").cast("long")).alias("illegal"), "r.cost", "r.audit", "r.repaired")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, ordered by ``(block, position)``."""
    return repaired.select("conv_id", "block", F.posexplode("repaired").alias("position", "t")).select("conv_id", "block", "position", "t.role", "t.text")


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, cost and letters of the edits, digest of the repaired ``role:text`` lines.

    Blocks of one conversation pass through the digest in order, one at a time.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.select("conv_id", "block", "whole", "first_turn", "last_turn", "turns", *counts, "audit", F.size("repaired").alias("n"), lines.alias("lines"))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0).cast("long")).alias("gaps")
    rows = stored(rows)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, digest, audit, empty = None, None, [], True

        def report() -> pd.DataFrame:
            return pd.DataFrame({"conv_id": pd.array([conversation], "Int64"), "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

        for batch in batches:
            ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for conv_id, letters, n, text in zip(ids, batch["audit"], batch["n"], batch["lines"]):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        yield report()
                    conversation, digest, audit, empty = conv_id, hashlib.sha256(), [], True
                audit.append(letters)
                if n:
                    digest.update((text if empty else "\n" + text).encode())
                    empty = False
        if digest is not None:
            yield report()

    some = rows.where(~F.col("whole"))
    texts = some.select("conv_id", "block", "audit", "n", "lines").repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(
        digests, "conv_id long, audit string, repaired_sha256 string")
    sums = some.groupBy("conv_id").agg(F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"), F.sum("turns").alias("turns"), *[F.sum(c).alias(c) for c in counts])
    split = sums.withColumnRenamed("conv_id", "id").join(texts, F.col("id").eqNullSafe(F.col("conv_id")))
    columns = ["conv_id", gaps, *counts, "audit", "repaired_sha256"]
    return rows.where("whole").withColumn("repaired_sha256", F.sha2("lines", 256)).select(*columns).union(split.select(*columns))

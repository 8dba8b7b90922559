"""Chat transcripts repaired at the least cost, and rendered for training.

A legal conversation is a path through a small automaton of turns: perhaps a system turn,
then user and assistant in turns, the assistant last. Each turn of a transcript can be taken
as it is, given another role, or merged into the turn before; empty turns can be put in
between. Dynamic programming finds the cheapest of all combinations.

Long conversations are cut into parts. The cheapest way through a part from each state to
each other is a small table; chaining these tables fixes the state between the parts, and
each part is then repaired by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from snapstats.llm.tables import stored

#: State after a turn -> roles that may follow. A conversation ends after the assistant.
LEGAL = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(LEGAL)
LAST = "assistant"
#: Cost of an empty turn, of another role, and of a merge.
INSERT, RELABEL, MERGE = 4, 3, 2
PART_TURNS = 1000
FAR = 10**9


def _gaps() -> dict[tuple[str, str], list[str]]:
    """The shortest run of empty turns that leads from one state to another."""
    runs: dict[tuple[str, str], list[str]] = {(s, s): [] for s in STATES}
    for _ in STATES:
        for (start, end), run in list(runs.items()):
            for role in LEGAL[end]:
                if len(runs.get((start, role), run + ["", ""])) > len(run) + 1:
                    runs[start, role] = [*run, role]
    return runs


GAPS = _gaps()


def _steps(role: str | None) -> dict[tuple[str, str], tuple[int, list[str], bool]]:
    """(cost, empty turns before, merged) of the cheapest way from state to state by a turn."""
    best: dict[tuple[str, str], tuple[int, list[str], bool]] = {}
    for (start, middle), run in GAPS.items():
        ways = [(to, False) for to in LEGAL[middle]] + ([(middle, True)] if middle and not run else [])
        for to, merged in ways:
            cost = INSERT * len(run) + RELABEL * (to != role) + MERGE * merged
            if cost < best.get((start, to), (FAR,))[0]:
                best[start, to] = (cost, run, merged)
    return best


STEPS = {role: _steps(role) for role in (*STATES[1:], None)}


def _steps_of(role: str | None) -> dict[tuple[str, str], tuple[int, list[str], bool]]:
    return STEPS.get((role or "").strip().lower() or None, STEPS[None])


def costs(roles: list[str | None]) -> list[int]:
    """The least cost through the turns from each state to each other, row by row."""
    table = {(s, t): 0 if s == t else FAR for s, t in product(STATES, STATES)}
    for role in roles:
        steps = _steps_of(role)
        table = {
            (s, t): min((table[s, m] + steps[m, t][0] for m in STATES if (m, t) in steps), default=FAR)
            for s, t in product(STATES, STATES)
        }
    return [min(FAR, table[s, t]) for s, t in product(STATES, STATES)]


def between(parts: list[list[int]]) -> tuple[list[str], int]:
    """The states before, between and after the parts of a conversation, and its cost."""
    reached, back = {"": 0}, []
    for part in parts:
        cost = dict(zip(product(STATES, STATES), part))
        ways = {t: min((c + cost[s, t], s) for s, c in reached.items()) for t in STATES}
        back.append({t: s for t, (_, s) in ways.items()})
        reached = {t: c for t, (c, _) in ways.items()}
    total, state = min((c + INSERT * len(GAPS[s, LAST]), s) for s, c in reached.items() if (s, LAST) in GAPS)
    states = [state]
    for step in reversed(back):
        states.append(step[states[-1]])
    return states[::-1], total


def repair(turns: list[tuple[str | None, str]], start: str = "", end: str | None = None) -> list[tuple[str, str]]:
    """The cheapest legal (role, text) turns from one state to another (or to a legal end).

    A first turn merged into the part before has the role ``+``.
    """
    reached, back = {start: 0}, []
    for role, _ in turns:
        steps = _steps_of(role)
        ways = {
            t: min((reached[s] + steps[s, t][0], s) for s in reached if (s, t) in steps)
            for t in STATES if any((s, t) in steps for s in reached)
        }
        back.append({t: s for t, (_, s) in ways.items()})
        reached = {t: c for t, (c, _) in ways.items()}
    state = end if end is not None else min((c + INSERT * len(GAPS[s, LAST]), s) for s, c in reached.items())[1]
    path = [state]
    for step in reversed(back):
        path.append(step[path[-1]])
    path.reverse()
    out: list[tuple[str, str]] = []
    for (role, text), before, after in zip(turns, path, path[1:]):
        _, run, merged = _steps_of(role)[before, after]
        out += [(r, "") for r in run]
        if merged and out:
            out[-1] = (out[-1][0], "\n".join(filter(None, (out[-1][1], text))))
        else:
            out.append(("+" if merged else after, text))
    return out + [(r, "") for r in GAPS[state, LAST]] if end is None else out


def escape(text: str) -> str:
    """A text without role markers: ``<|`` becomes ``<\\|``, and each ``<\\|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def render(turns: list[tuple[str, str]]) -> str:
    """Each turn under a line that names its role; ``+`` goes on with the turn before.

    Texts are escaped, so that none can pass for a turn of its own.
    """
    texts = [(role, escape(text)) for role, text in turns]
    return "".join(f"{text}\n" * bool(text) if role == "+" else f"<|{role}|>\n{text}\n" for role, text in texts)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each conversation from 0; the rows of one follow each other."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"]
        keys = np.stack([pc.fill_null(ids, 0).to_numpy(False), pc.is_null(ids).to_numpy(False)], axis=1)
        begins = np.append(last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(axis=1))
        at = np.arange(len(keys))
        number = at - np.maximum.accumulate(np.where(begins, at, -seen))
        last, seen = keys[-1], int(number[-1]) + 1
        yield batch.append_column("number", pa.array(number))


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their ``number`` in the conversation, however long that is.

    All turns are sorted into ranges, and each range is numbered by itself. Only the
    conversation that a range begins with can have turns in earlier ones; their count is added.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranges = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ranges.withColumn("number", F.lit(0).cast("long")).schema
    rows = stored(ranges.mapInArrow(_count_rows, schema).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("conv_id", "range").agg(F.count("*").alias("n"))
    begun = counts.select(
        F.col("conv_id").alias("_conv_id"), F.col("range").alias("_range"), F.sum("n").over(earlier).alias("_before")
    ).where("_before > 0")  # one row for each range at most
    on = (F.col("range") == F.col("_range")) & F.col("conv_id").eqNullSafe(F.col("_conv_id"))
    return rows.join(F.broadcast(begun), on, "left").select(
        *order, (F.col("number") + F.coalesce("_before", F.lit(0))).alias("number")
    )


def repaired_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, part, text, n_turns, cost): every conversation, repaired and rendered.

    Turns go by ``turn`` (ties by role and text; nulls first), and exact repeats count once.
    Unknown and null roles can take any role, null texts are empty. ``part`` numbers the
    stretches of ``part_turns`` turns; most conversations have one.
    Their texts in order are the whole rendering. ``n_turns`` counts the legal turns that
    begin in the part, and ``cost`` is that of the whole conversation. Other columns are not
    read.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    part = F.floor(F.col("number") / part_turns).alias("part")
    parts = _numbered(turns).groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(costs=[costs([t["role"] for t in turns]) for turns in batch["turns"]])

    parts = stored(parts.mapInPandas(measure, parts.withColumn("costs", F.expr("array(0L)")).schema))
    chains = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("chain"))

    def fix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, chain in zip(batch["conv_id"], batch["chain"]):
                states, cost = between([list(p["costs"]) for p in chain])
                for i, p in enumerate(chain):
                    rows.append((conv_id, p["part"], i, states[i], states[i + 1], i + 1 == len(chain), cost))
            out = pd.DataFrame(rows, columns=["conv", "at", "number", "start", "end", "last", "cost"])
            yield out.astype({"conv": "Int64"})

    fixed = chains.select(F.col("conv_id").cast("long"), "chain").mapInPandas(
        fix, "conv long, at long, number int, start string, end string, last boolean, cost long"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for turns, start, end, last in zip(batch["turns"], batch["start"], batch["end"], batch["last"]):
                out = repair([(t["role"], t["text"]) for t in turns], start, end)
                done.append(out + [(r, "") for r in GAPS[end, LAST]] if last else out)
            yield pd.DataFrame({
                "conv_id": batch["conv_id"].astype("Int64"), "part": batch["number"], "text": [render(x) for x in done],
                "n_turns": [sum(r != "+" for r, _ in x) for x in done], "cost": batch["cost"],
            })

    on = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("at"))
    return parts.join(fixed, on).select(
        F.col("conv_id").cast("long"), "turns", "number", "start", "end", "last", "cost"
    ).mapInPandas(write, "conv_id long, part int, text string, n_turns int, cost long")

"""Repair the roles of conversations at the least cost, then render them for training.

A legal conversation may open with a system turn and then alternates between user and
assistant, user first; it may end with a user turn that awaits its answer. Dynamic programming over these
states chooses, turn by turn, to keep a role, relabel it, merge a turn into the one before it, or put
an empty turn in between.

Long conversations are cut by turn number into pieces. The cost of a piece from every state to every
other one is a small matrix; these matrices are enough to choose the states at the cuts,
after which each piece is repaired by itself, on whatever task holds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START = 3
# Costs; NAME is for unknown roles, SYSTEM is added if a turn becomes a system turn.
MERGE, RELABEL, INSERT, NAME, SYSTEM = 1.0, 2.0, 3.0, 0.5, 0.5
PIECE = 1024  # turn numbers
BINS = 256
# State after a turn, by state and role: the empty turn needed in between, or none.
LEGAL = {(START, 0): None, (START, 1): None, (START, 2): 1, (0, 1): None, (0, 2): 1,
         (1, 2): None, (1, 1): 2, (2, 1): None, (2, 2): 1}
STEP = "array<struct<chunk:bigint,enter:int,leave:int>>"


def _moves(role: str | None) -> list[tuple[int, int, float, bool, int | None]]:
    """All ways to take a turn: from state, to state, cost, merged, role of an inserted turn."""
    own = (role or "").strip().lower()
    out = []
    for to, name in enumerate(ROLES):
        price = 0.0 if own == name else (RELABEL if own in ROLES else NAME) + SYSTEM * (name == "system")
        out.append((to, to, price + MERGE, True, None))
        out += [(at, to, price + (INSERT if gap is not None else 0), False, gap)
                for (at, q), gap in LEGAL.items() if q == to]
    return out


MOVES = {role: _moves(role) for role in (*ROLES, None)}


def _forward(roles: list[str | None], enter: int) -> tuple[list[float], list[list]]:
    """Least cost of each state after all turns, and the move that led to each state at each turn."""
    cost, back = [math.inf] * 4, []
    cost[enter] = 0.0
    for role in roles:
        name = (role or "").strip().lower()
        after, how = [math.inf] * 4, [None] * 4
        for move in MOVES[name if name in ROLES else None]:
            c = cost[move[0]] + move[2]
            if c < after[move[1]]:
                after[move[1]], how[move[1]] = c, move
        cost = after
        back.append(how)
    return cost, back


def choose_cuts(pieces: list[tuple[int, list[float]]]) -> list[dict]:
    """States before and after each piece, given its costs from each state (row) to each other."""
    cost, back = [math.inf] * 4, []
    cost[START] = 0.0
    for _, flat in pieces:
        best = [min((cost[a] + flat[4 * a + b], a) for a in range(4)) for b in range(4)]
        cost = [c for c, _ in best]
        back.append([a for _, a in best])
    state, out = cost.index(min(cost)), []
    for (chunk, _), from_state in zip(reversed(pieces), reversed(back), strict=True):
        out.append({"chunk": chunk, "enter": from_state[state], "leave": state})
        state = from_state[state]
    return out[::-1]


def render(turns: list[tuple[str | None, str | None]], enter: int, leave: int, last: bool) -> tuple:
    """Text of one repaired piece, its cost, and how many turns were merged, relabelled, inserted."""
    cost, back = _forward([role for role, _ in turns], enter)
    state, path = leave, []
    for how in reversed(back):
        path.append(how[state])
        state = how[state][0]
    out, merged, relabelled, inserted = [], 0, 0, 0
    for (role, text), (at, to, _, joined, gap) in zip(turns, reversed(path), strict=True):
        if joined:
            out.append("\n\n")
        else:
            closing = "" if at == START else "<|end|>\n"
            empty = "" if gap is None else f"<|{ROLES[gap]}|>\n<|end|>\n"
            out.append(f"{closing}{empty}<|{ROLES[to]}|>\n")
        out.append(text or "")
        merged += joined
        inserted += gap is not None
        relabelled += (role or "").strip().lower() != ROLES[to]
    return "".join(out) + ("<|end|>\n" if last else ""), cost[leave], merged, relabelled, inserted


def _number_loose(turns: DataFrame) -> DataFrame:
    """Turns without a place of their own, every repeat included, in chunks of ``PIECE`` turns.

    Repeats are told apart by ``copy``. Ranks come from counts of hash bins, so no task holds all turns of a key.
    """
    counted = turns.groupBy("key", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n"))
    blocks = counted.withColumn("low", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(PIECE).cast("bigint"))))
    copies = (blocks.withColumn("copy", F.explode(F.sequence("low", F.least(F.col("n"), F.col("low") + PIECE) - 1)))
              .withColumn("bin", F.pmod(F.xxhash64("turn", "role", "text", "copy"), F.lit(BINS))))
    before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy("key", "bin").count().select("key", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy("key", "bin").orderBy("turn", "role", "text", "copy")) - 1
    return (copies.join(starts, ["key", "bin"]).withColumn("chunk", F.floor(rank / PIECE) - (1 << 62))
            .select("key", "chunk", "turn", "role", "text", "copy"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per piece: ``conv_id, piece, n_turns, rendered, cost, n_merged, n_relabelled, n_inserted``.

    A conversation of up to ``PIECE`` turn numbers is one piece; the texts of further pieces,
    joined in order, continue it. Exact repeats of a turn count once if it has a number and a conversation
    id; without either, each counts. Turns with the same number go by role and text, turns without a number come first. Unknown and null roles take whichever role fits
    best and null texts are empty. Rows without a conversation id are cut into pieces too, each a conversation of its own.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    # null ids have a key too, so the join below finds the pieces where this grouping left them
    key = F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit(""))
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    filled = lambda df: df.select(key.alias("key"), F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"), F.coalesce(
        "role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = filled(rows.where(placed)).withColumn("chunk", F.floor(F.col("turn") / PIECE)).withColumn("copy", F.lit(0).cast("bigint"))
    # a chunk that can't be null needs no filter in the join below, which then shuffles the turns once
    pieces = own.unionByName(_number_loose(filled(rows.where(~placed)))).groupBy(
        "key", F.coalesce("chunk", F.lit(0)).alias("chunk")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text", "copy"))).alias("turns"))

    @F.pandas_udf("array<double>")
    def costs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[c for a in range(4) for c in _forward(list(roles), a)[0]] for roles in batch])

    @F.pandas_udf(STEP)
    def cuts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([choose_cuts([(x["chunk"], list(x["costs"])) for x in conv]) for conv in batch])

    @F.pandas_udf("rendered string, cost double, n_merged bigint, n_relabelled bigint, n_inserted bigint")
    def rendered(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([render([(t["role"], t["text"]) for t in own], *rest) for own, *rest in zip(*batch)],
                               columns=["rendered", "cost", "n_merged", "n_relabelled", "n_inserted"])

    states = (pieces.select("key", "chunk", costs(F.col("turns.role")).alias("costs"))
              .groupBy("key", F.when(F.col("key") == "", F.col("chunk")).alias("alone"))
              .agg(F.array_sort(F.collect_list(F.struct("chunk", "costs"))).alias("all"))
              .select("key", F.posexplode(cuts("all")).alias("piece", "cut"), F.size("all").alias("n"))
              .select("key", "piece", "cut.*", (F.col("piece") == F.col("n") - 1).alias("last")))
    conv_id = F.when(F.col("key") != "", F.expr("substring(key, 2)").cast(rows.schema["conv_id"].dataType))
    return (pieces.join(states, ["key", "chunk"])
            .select(conv_id.alias("conv_id"), "piece", F.size("turns").alias("n_turns"),
                    rendered("turns", "enter", "leave", "last").alias("r"))
            .select("conv_id", "piece", "n_turns", "r.*"))

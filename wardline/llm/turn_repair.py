"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given a wrong role.

A repaired conversation has at most one system turn at its start and then pairs of a user and an assistant turn, or no
turns at all. Each turn can be kept (cost 0), given the other role (1) or deleted (2), and empty turns can be put in
anywhere (5). Blank turns and turns that repeat an earlier one must go; a turn whose end is cut off costs 5 more if
it stays. Among the cheapest repairs the one whose audit, the initials of its edits in order (D, I, K, R), comes
first in the alphabet is taken.

What has been built so far is one of four states, so one turn is a 4 x 4 table of costs under which sums take the
place of products and minima that of sums. Equal turns in a row are one run: its table is raised to the run's length
by squaring, and powers are kept, so long runs cost as little as short ones. That gives the cheapest way on
from every run border; the edits are then chosen from the start on.

Copies of a turn are counted before anything is moved, and each conversation passes through a task as a sorted
stream: first as one symbol a turn, then with its texts, which are never held together. Nulls count as one space
in roles and texts and come first in the order of turns. Rows of the same turn follow by role and digest of the text.
Texts of any length are kept whole; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import fresh_dir

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what stands last in the repaired conversation
STATES = range(4)
FINAL = (EMPTY, ASSISTANT)
ALLOWED = {"su", "ua", "au"}
RUN = 4096  # longer runs are unrolled in parts, so that their steps are not held at once
NO_TURN = -(2**63)
NEVER = float("inf")

Costs = tuple[float, ...]


def following(state: int) -> int:
    """The only conversational turn that may come next."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """State after a turn that keeps its role, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    return following(state) if initial == ("a" if state == USER else "u") else None


def insertions(costs: Costs) -> Costs:
    """Costs of the way on from each state if empty turns may come first."""
    for _ in STATES:
        costs = tuple(min(costs[s], INSERT + costs[following(s)]) for s in STATES)
    return costs


@lru_cache(None)
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Costs from state to state over 2 ** power turns of one symbol: role initial and fault."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    return tuple(zip(*(insertions(tuple(turn_costs(symbol, i).get(j, NEVER) for i in STATES)) for j in STATES)))


def turn_costs(symbol: str, state: int) -> dict[int, int]:
    """Costs of the states that one turn can lead to."""
    initial, fault = symbol
    costs = {state: DELETE}
    if fault != "!":
        stays = CUT_OFF if fault == "-" else 0
        costs[following(state)] = stays + REROLE
        if (after := kept(state, initial)) is not None:
            costs[after] = stays
    return costs


@lru_cache(1 << 16)
def back(symbol: str, count: int, costs: Costs) -> tuple[Costs, float]:
    """Costs before ``count`` turns, given those behind them; the least cost is taken out and returned apart."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            costs = tuple(min(row[j] + costs[j] for j in STATES) for row in transition(symbol, power))
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(1 << 16)
def choose(symbol: str, state: int, costs: Costs) -> tuple[str, int]:
    """The first edits in the alphabet that are among the cheapest for one turn, and the state behind them."""
    edits = ""
    while True:
        ways = turn_costs(symbol, state)
        options = {"D": (DELETE + costs[state], state)}
        after = following(state)
        options["I"] = (INSERT + insertions(tuple(min(c + costs[j] for j, c in turn_costs(symbol, i).items()) for i in STATES))[after], after)
        if len(ways) > 1:
            stays = CUT_OFF if symbol[1] == "-" else 0
            if (same := kept(state, symbol[0])) is not None:
                options["K"] = (stays + costs[same], same)
            options["R"] = (stays + REROLE + costs[after], after)
        least = min(cost for cost, _ in options.values())
        edit = min(e for e, (cost, _) in options.items() if cost == least)
        edits, state = edits + edit, options[edit][1]
        if edit != "I":
            return edits, state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost of repairing a conversation given as runs of equal symbols, and the audit of its edits."""
    parts = [(symbol, min(RUN, count - done)) for symbol, count in runs for done in range(0, count, RUN)]
    end = insertions(tuple(0 if s in FINAL else NEVER for s in STATES))
    behind, costs, total = [], end, 0
    for symbol, count in reversed(parts):
        behind.append(costs)
        costs, least = back(symbol, count, costs)
        total += least
    audit, state = [], EMPTY
    total += costs[EMPTY]
    for (symbol, count), costs in zip(parts, reversed(behind)):
        steps = [costs]
        while len(steps) < count:
            steps.append(back(symbol, 1, steps[-1])[0])
        for costs in reversed(steps):
            edits, state = choose(symbol, state, costs)
            audit.append(edits)
    while state not in FINAL:
        audit.append("I")
        state = following(state)
    return int(total), "".join(audit)


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and the fault of the first copy."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    copies = (turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"), role.alias("role"),
                           text.alias("text"), F.md5(text.cast("binary")).alias("digest"))
              .groupBy("conv_id", "turn", "role", "digest").agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    first = (copies.groupBy("conv_id", "role", "digest").agg(F.min("turn").alias("turn"))
             .select(*(F.col(c).alias(f"first_{c}") for c in ("conv_id", "turn", "role", "digest"))))
    same = F.col("conv_id").eqNullSafe(F.col("first_conv_id"))
    for column in ("turn", "role", "digest"):
        same &= F.col(column) == F.col(f"first_{column}")
    words = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(words == "", "blank").when(F.col("first_turn").isNull(), "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return copies.join(first, same, "left").select("conv_id", "turn", "role", "digest", "text", "copies", fault.alias("fault"))


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _audit(conv_id, turns: Iterator[dict]) -> dict:
    """Faults of one conversation, counted, and its cheapest repair."""
    found = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
    runs: list[tuple[str, int]] = []
    before, numbers, first, last = "", 0, None, None

    def add(symbol: str, count: int) -> None:
        if runs and runs[-1][0] == symbol:
            count += runs.pop()[1]
        runs.append((symbol, count))

    for row in turns:
        initial, fault, copies = row["role"][:1], row["fault"], row["copies"]
        if row["turn"] != NO_TURN and row["turn"] != last:
            first, last, numbers = row["turn"] if first is None else first, row["turn"], numbers + 1
        found["illegal"] += copies - 1 + (before != "" and before + initial not in ALLOWED)
        before = initial or " "
        if fault in ("blank", "duplicate"):
            found[fault] += copies
            add("*!", copies)
            continue
        found["truncated"] += fault == "truncated"
        add((initial if initial and initial in "sua" else "*") + ("-" if fault else "+"), 1)
        if copies > 1:
            found["duplicate"] += copies - 1
            add("*!", copies - 1)
    cost, audit = cheapest_edits(runs)
    return {"conv_id": conv_id, "gaps": last - first + 1 - numbers if numbers else 0, **found, "cost": cost, "audit": audit}


def _repair(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
    """The turns of one repaired conversation; the first row has its audit."""
    edits, state, position = iter(next(rows)["audit"]), EMPTY, 0
    roles = {USER: "user", ASSISTANT: "assistant"}
    for row in rows:
        for _ in range(row["copies"]):
            edit = next(edits)
            while edit == "I":
                state = following(state)
                yield {"conv_id": conv_id, "position": position, "role": roles[state], "text": ""}
                edit, position = next(edits), position + 1
            if edit == "D":
                continue
            state = kept(state, row["role"][:1]) if edit == "K" else following(state)
            yield {"conv_id": conv_id, "position": position, "role": row["role"] if edit == "K" else roles[state], "text": row["text"]}
            position += 1
    for _ in edits:
        state = following(state)
        yield {"conv_id": conv_id, "position": position, "role": roles[state], "text": ""}
        position += 1


def _digest(conv_id, turns: Iterator[dict]) -> dict:
    """SHA-256 of a conversation's turns as ``role:text``, one a line."""
    total = hashlib.sha256()
    for row in turns:
        total.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
    return {"conv_id": conv_id, "repaired_sha256": total.hexdigest()}


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 256 rows and about a megabyte of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or row.get("audit") or "")
        if len(held) == 256 or size > 1 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _each_conversation(turns: DataFrame, work, columns: str) -> DataFrame:
    """Apply ``work`` to each conversation's rows, which follow one another; it returns a row or several."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"conv_id {kind}, {columns}"))

    def run(batches):
        def rows():
            for conv_id, group in groupby(_rows(batches), key=lambda row: row["conv_id"]):
                made = work(conv_id, group)
                yield from [made] if isinstance(made, dict) else made

        yield from _batches(rows(), schema)

    return turns.mapInArrow(run, f"conv_id {kind}, {columns}")


class Repair:
    """Audits and repaired turns of all conversations in ``turns`` (conv_id, turn, role, text)."""

    def __init__(self, turns: DataFrame):
        spark, folder = turns.sparkSession, fresh_dir(turns.sparkSession, "turn-repair")
        _marked(turns).write.parquet(f"{folder}/turns")
        self.marked = spark.read.parquet(f"{folder}/turns")
        order = ["conv_id", "turn", "role", "digest"]
        symbols = self.marked.select(*order, "copies", "fault").repartition("conv_id").sortWithinPartitions(*order)
        _each_conversation(symbols, _audit, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
                           ).write.parquet(f"{folder}/audits")
        self.audits = spark.read.parquet(f"{folder}/audits")

    def turns(self) -> DataFrame:
        """conv_id, position, role and text of every turn of the repaired conversations, in order within each."""
        text = F.when(F.coalesce("fault", F.lit("")).isin("blank", "duplicate"), None).otherwise(F.col("text"))
        rows = self.marked.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", text.alias("text"), "copies", F.lit(None).cast("string").alias("audit"))
        heads = self.audits.select("conv_id", F.lit(0).alias("kind"), *(F.lit(None).alias(c) for c in ("turn", "role", "digest", "text", "copies")), "audit")
        ordered = rows.unionAll(heads).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
        return _each_conversation(ordered, _repair, "position long, role string, text string")

    def digests(self) -> DataFrame:
        """The audits, each with the digest of its repaired conversation."""
        digests = _each_conversation(self.turns(), _digest, "repaired_sha256 string").withColumnRenamed("conv_id", "digest_of")
        nothing = F.lit(hashlib.sha256().hexdigest())
        return self.audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").select(
            *self.audits.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

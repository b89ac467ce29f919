"""Repair the order of roles in conversations with as few changes as possible.

A well-formed conversation is empty, or has an optional system message and
then user and assistant in turn, ending with the assistant. Messages can be
kept, given another role or deleted, and empty ones can be inserted; each
change has a cost.

Messages of one role with the same fault are alike to the repair. So each
conversation becomes a few runs of equal symbols. What a symbol does to the
cost of being in each state is a small min-plus matrix, and its powers of two
are cached. They carry the costs over a run of any length in a few steps. The
cheapest choices are then unrolled from the front, a power of two at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import ensure_checkpoint_dir

BLANKS = r"\x20\x09-\x0D"
DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: States: nothing yet, and after a system, a user and an assistant message.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Where a message of the role that is due leads.
NEXT = (USER, USER, ASSISTANT, USER)
#: What it costs to end in each state, by inserting what is missing.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
NEVER = float("inf")

#: Faults, in the order in which they count.
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
INITIALS = "?sua"
LEGAL = {(INITIALS.index(a), INITIALS.index(b)) for a, b in ("su", "ua", "au")}
#: Conversations up to this length with the same symbols are solved once in a task.
REMEMBERED = 64

#: Order of the rows of a conversation. Rows of one turn stand by role and start of the text, then by hashes of the text.
ORDER = ("turn", "role", "head", "h1", "h2")


def keeps(state: int, initial: int) -> int | None:
    """The state after a message that keeps its role; None if that role is not due."""
    if INITIALS[initial] == "s":
        return SYSTEM if state == EMPTY else None
    due = "a" if state == USER else "u"
    return NEXT[state] if INITIALS[initial] == due else None


def choices(symbol: int, state: int) -> Iterator[tuple[str, float, int]]:
    """What can be done with a message in a state: letter, cost and new state, letters ascending."""
    initial, fault = divmod(symbol, 4)
    yield DELETE, DELETE_COST, state
    if fault in (FINE, TRUNCATED):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if (after := keeps(state, initial)) is not None:
            yield KEEP, more, after
        yield REROLE, REROLE_COST + more, NEXT[state]


def times(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices."""
    return tuple(tuple(min(x + row[j] for x, row in zip(line, b)) for j in range(4)) for line in a)


def before(matrix: tuple, costs: tuple) -> tuple:
    """The cheapest cost from each state on, given those after what ``matrix`` stands for."""
    return tuple(min(x + cost for x, cost in zip(line, costs)) for line in matrix)


@cache
def power(symbol: int, exponent: int) -> tuple:
    """The matrix of 2 ** ``exponent`` equal messages."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    direct = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in choices(symbol, state):
            direct[state][after] = min(direct[state][after], cost)
    matrix = []
    for state in range(4):
        line, inserted = list(direct[state]), 0
        for _ in range(3):
            state, inserted = NEXT[state], inserted + INSERT_COST
            line = [min(x, inserted + y) for x, y in zip(line, direct[state])]
        matrix.append(tuple(line))
    return tuple(matrix)


@lru_cache(1 << 16)
def unroll(symbol: int, exponent: int, costs: tuple, state: int) -> tuple[str, int]:
    """The cheapest choices for 2 ** ``exponent`` equal messages, least in ASCII order, and the state they lead to.

    ``costs`` are those from each state on after the messages, less their minimum.
    """
    if exponent:
        middle = before(power(symbol, exponent - 1), costs)
        first, state = unroll(symbol, exponent - 1, from_least(middle), state)
        second, state = unroll(symbol, exponent - 1, costs, state)
        return first + second, state
    letters, left = "", before(power(symbol, 0), costs)
    while True:
        open_ways = [(letter, after) for letter, cost, after in choices(symbol, state) if cost + costs[after] == left[state]]
        if INSERT_COST + left[NEXT[state]] == left[state]:
            open_ways.append((INSERT, NEXT[state]))
        letter, state = min(open_ways)
        letters += letter
        if letter != INSERT:
            return letters, state


def from_least(costs: tuple) -> tuple:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_repair(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest changes that make a conversation well-formed."""
    blocks = []
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        blocks += [(symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1]
    costs, after = AT_END, []
    for symbol, exponent in reversed(blocks):
        after.append(costs)
        costs = before(power(symbol, exponent), costs)
    letters, state = [], EMPTY
    for (symbol, exponent), left in zip(blocks, reversed(after)):
        part, state = unroll(symbol, exponent, from_least(left), state)
        letters.append(part)
    return costs[EMPTY], "".join(letters) + INSERT * (AT_END[state] // INSERT_COST)


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with the columns of ``ORDER``. Nulls in role and text count as empty strings."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.left(text, F.lit(32)).alias("head"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
    )


def symbol_of(seen: Column) -> Column:
    """A message's initial and first fault as one number."""
    initial = F.greatest(F.instr(F.lit(INITIALS[1:]), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when(F.col("role") == "", 0).otherwise(initial)
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANKS}]"), BLANK).when(seen, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), TRUNCATED).otherwise(FINE)
    )
    return (initial * 4 + fault).cast("int")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest changes that repair it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; rows with a null
    ``conv_id`` are one conversation, and rows with a null ``turn`` come first.
    Returns ``conv_id`` and

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate``, ``truncated``: messages by their first fault (no
      text, role and text seen before, no sentence end);
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the changes as letters for Delete, Insert, Keep
      and Rerole. Blank and repeated messages are always deleted. Of equally
      cheap ways it is the first in ASCII order.

    No text is moved, only hashes. A conversation's symbols pass through one
    task in order, one byte for each message, as its audit is one value.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = in_order(turns)
    rows = rows.select("conv_id", *ORDER, symbol_of(F.lit(False)).alias("symbol")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "h1", "h2").orderBy("turn")
    repeated = (F.row_number().over(same) > 1) & (F.col("symbol") % 4 != BLANK)
    rows = rows.withColumn("repeated", repeated)
    rows = rows.withColumn("symbol", F.when(F.col("repeated"), F.col("symbol") - F.col("symbol") % 4 + DUPLICATE).otherwise(F.col("symbol")))
    rows = rows.sortWithinPartitions("conv_id", *ORDER, "symbol").select("conv_id", "turn", "symbol")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = lru_cache(1 << 16)(cheapest_repair)

        def answer(conv_id, symbols: bytes, first, last, turns: int) -> dict:
            cost, audit = (solve if len(symbols) <= REMEMBERED else cheapest_repair)(symbols)
            faults = bytes(symbol % 4 for symbol in symbols)
            roles = [symbol // 4 for symbol in symbols]
            return {
                "conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0,
                "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                "illegal": sum(pair not in LEGAL for pair in zip(roles, roles[1:])), "cost": cost, "audit": audit,
            }

        def conversations() -> Iterator[dict]:
            conv_id, symbols, first, last, turns = None, bytearray(), None, None, 0
            for batch in batches:
                for key, turn, symbol in zip(*[column.to_pylist() for column in batch.columns]):
                    if key != conv_id and symbols:
                        yield answer(conv_id, bytes(symbols), first, last, turns)
                        symbols, first, last, turns = bytearray(), None, None, 0
                    conv_id = key
                    symbols.append(symbol)
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
            if symbols:
                yield answer(conv_id, bytes(symbols), first, last, turns)

        yield from in_batches(conversations(), result)

    kind = turns.schema["conv_id"].dataType.simpleString()
    result = pa.schema([("conv_id", arrow_type(kind)), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string())])
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return rows.mapInArrow(work, f"conv_id {kind}, {counts}, audit string").checkpoint()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def in_batches(rows: Iterator[dict], schema: pa.Schema, most: int = 4096, letters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded length and amount of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, str))
        if len(held) >= most or size >= letters:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    ``plans`` is what ``plan_repairs`` gives for ``turns``. Each conversation's
    rows stand together and in order in one partition. They stream past its
    audit, so that no conversation is held as a whole.
    """
    rows = in_order(turns).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    audits = plans.selectExpr("conv_id", "0 AS kind", "CAST(NULL AS BIGINT) AS turn", "'' AS role", "'' AS head", "0L AS h1", "0L AS h2", "audit AS text")
    both = audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[dict]:
            conv_id, audit, at, state, place = None, "", 0, EMPTY, 0

            def due() -> str:
                return "assistant" if state == USER else "user"

            def inserted() -> Iterator[dict]:
                nonlocal at, state, place
                while at < len(audit) and audit[at] == INSERT:
                    place += 1
                    yield {"conv_id": conv_id, "place": place, "role": due(), "text": ""}
                    state, at = NEXT[state], at + 1

            for batch in batches:
                for key, kind, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                    if kind == 0:
                        conv_id, audit, at, state, place = key, text, 0, EMPTY, 0
                        continue
                    yield from inserted()
                    letter, at = audit[at], at + 1
                    if letter != DELETE:
                        place += 1
                        role = role if letter == KEEP else due()
                        yield {"conv_id": conv_id, "place": place, "role": role, "text": text}
                        state = SYSTEM if role.startswith("s") else NEXT[state]
                    # What is inserted before the next message can as well follow this one.
                    yield from inserted()

        yield from in_batches(messages(), result)

    kind = turns.schema["conv_id"].dataType.simpleString()
    result = pa.schema([("conv_id", arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return both.select("conv_id", "kind", "role", "text").mapInArrow(work, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that ``repair_conversations`` returned, as lines of ``role:text``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            conv_id, digest = None, None
            for batch in batches:
                for key, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                    if place == 1:
                        if digest:
                            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}
                        conv_id, digest = key, hashlib.sha256()
                    digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            if digest:
                yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

        yield from in_batches(digests(), result)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    result = pa.schema([("conv_id", arrow_type(kind)), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(work, f"conv_id {kind}, repaired_sha256 string")

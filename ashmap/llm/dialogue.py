"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system message and then pairs of a user's and an
assistant's message. Messages can be kept, given the other role, deleted or inserted. Dynamic
programming finds the cheapest edits: going backward, each message turns the costs of finishing from
every state after it into those before it. Only the costs at every square root of n messages are
stored. Going forward, each block's costs are computed again from the next stored ones, and the edit
with the least initial that still leads to the least cost is taken.

Messages travel twice. First come one byte and a hash for each, from which the edits follow; then the
texts, in order, each conversation behind its edits. Tasks hold one byte per message of a
conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.session import materialize

WHITE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
INITIALS = "sua"
FAULTS = BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: States: nothing yet, a system message, a user's message without answer, an answered one. The first and last may end.
START, OPENED, ASKED, ANSWERED = range(4)
NEVER = 1 << 60
#: The state after an inserted message or one given another role, and the role it has.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
ROLE = ("user", "user", "assistant", "user")
#: The state after a kept message, by state and the place of its initial in INITIALS (3: any other).
KEPT = ((OPENED, ASKED, None, None), (None, ASKED, None, None), (None, None, ANSWERED, None), (None, ASKED, None, None))

AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of finishing from every state when messages may be inserted first."""
    asked, answered = min(costs[ASKED], costs[ANSWERED] + INSERT), min(costs[ANSWERED], costs[ASKED] + INSERT)
    return min(costs[START], asked + INSERT), min(costs[OPENED], asked + INSERT), asked, answered


AT_END = with_inserts([0, NEVER, NEVER, 0])


def edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Initial, cost and next state of each edit that a message allows, least initial first."""
    fault, initial = divmod(code, 4)
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    more = CUT_OFF if fault == TRUNCATED else 0
    if KEPT[state][initial] is not None:
        yield "K", more, KEPT[state][initial]
    yield "R", REROLE + more, NEXT[state]


#: For each code and state the edits that its message allows.
EDITS = [[tuple(edits(code, state)) for state in range(4)] for code in range(16)]


def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from every state before a message, from those after it."""
    return with_inserts([min(cost + after[to] for _, cost, to in own) for own in EDITS[code]])


def cheapest(codes: bytes) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the ASCII-least edits that cost it.

    A message's code is the place of its role's initial in INITIALS (3: none of them) plus four times its fault.
    """
    n, step = len(codes), max(1, isqrt(len(codes)))
    stored, costs = {n: AT_END}, AT_END
    for k in range(n - 1, -1, -1):
        costs = before(codes[k], costs)
        if k % step == 0:
            stored[k] = costs
    least, audit, state = costs[START], [], START
    for begin in range(0, n, step):
        block = [stored[min(begin + step, n)]]
        for code in reversed(codes[begin:begin + step]):
            block.append(before(code, block[-1]))
        for code in codes[begin:begin + step]:
            here, after = block.pop(), block[-1]
            while True:
                name, cost, to = next((e for e in EDITS[code][state] if e[1] + after[e[2]] == here[state]), ("Z", 0, 0))
                if name > "I" and here[NEXT[state]] + INSERT == here[state]:
                    audit.append("I")
                    state = NEXT[state]
                    continue
                audit.append(name)
                state = to
                break
    while state not in (START, ANSWERED):
        audit.append("I")
        state = NEXT[state]
    return least, "".join(audit)


def ordered(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the text's hash; null roles and texts are empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("hash"))


def audit(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Messages stand by turn, null first; those of one turn by role and the text's hash. The first fault
    of each counts: ``blank`` (white space only), ``duplicate`` (role and text came before) or
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``gaps`` are turn numbers missing between the
    least and greatest, ``illegal`` neighbours whose roles can't follow each other. ``audit`` has one
    initial per edit: Keep, Rerole, Delete, Insert. The null conv_id is one conversation.
    """
    rows = ordered(turns)
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS)) - 1
    rows = rows.select("conv_id", "turn", "role", "hash", end.alias("end"),
                       F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial).alias("initial")).repartition("conv_id")
    seen = F.expr("row_number() over (partition by conv_id, role, hash order by turn)") > 1
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(0))
    rows = rows.withColumn("seen", seen).sortWithinPartitions("conv_id", "turn", "role", "hash").select(
        "conv_id", "turn", (F.col("initial") + 4 * fault).cast("int").alias("code"))

    def summary(codes: bytearray, numbers: list[int]) -> tuple:
        """``numbers`` are the least and greatest turn and how many distinct ones there are."""
        faults, roles = [c >> 2 for c in codes], [c & 3 for c in codes]
        illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return (gaps, *(faults.count(f) for f in FAULTS), illegal, *cheapest(bytes(codes)))

    names = ["conv_id", *(f.split()[0] for f in AUDIT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, current, kind = bytearray(), [], None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))):
                if codes and conv_id != current:
                    done.append((current, *summary(codes, numbers)))
                    codes, numbers = bytearray(), []
                current = conv_id
                codes.append(code)
                if turn is not None and not numbers:
                    numbers = [turn, turn, 1]
                elif turn is not None and turn != numbers[1]:
                    numbers[1:] = turn, numbers[2] + 1
            yield table(done, kind)
        if codes:
            yield table([(current, *summary(codes, numbers))], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, *[pa.int64()] * 6, pa.string()))], names)

    return rows.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, {AUDIT}")


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired messages (conv_id, edit, role, text), each conversation's together and in order.

    ``audits`` is what ``audit`` returns for the same ``turns``; store it first, or it is computed again.
    Inserted messages have an empty text.
    """
    none = F.lit("")
    edits = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), none.alias("role"),
                          F.col("audit").alias("text"), none.alias("hash"))
    rows = edits.unionByName(ordered(turns).withColumn("kind", F.lit(1)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "hash").select("conv_id", "kind", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left, state, kind = None, iter(""), START, None
        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for conv_id, is_message, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_message:
                    out += ending(current, left, state)
                    current, left, state = conv_id, iter(text), START
                    continue
                for edit in left:
                    if edit == "D":
                        break
                    if edit == "K":
                        state = KEPT[state][INITIALS.find(role[0])]
                        out.append((current, edit, role, text))
                        break
                    out.append((current, edit, ROLE[state], text if edit == "R" else ""))
                    state = NEXT[state]
                    if edit == "R":
                        break
            yield table(out, kind)
        if kind:
            yield table(ending(current, left, state), kind)

    def ending(conv_id, left: Iterator[str], state: int) -> list[tuple]:
        """Messages inserted after the last one."""
        out = []
        for edit in left:
            out.append((conv_id, edit, ROLE[state], ""))
            state = NEXT[state]
        return out

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, *[pa.string()] * 3))], ["conv_id", "edit", "role", "text"])

    return rows.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, from the rows as ``repair`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, current, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if own is None or conv_id != current:
                    if own:
                        done.append((current, own.hexdigest()))
                    own, current = hashlib.sha256(), conv_id
                else:
                    own.update(b"\n")
                own.update(f"{role}:{text}".encode())
            yield table(done, kind)
        if own:
            yield table([(current, own.hexdigest())], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.string()))], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")


def report(turns: DataFrame) -> DataFrame:
    """``audit`` of every conversation with the hash of its repaired messages (of nothing, if none are left)."""
    audits = materialize(turns.sparkSession, audit(turns))
    hashes = digests(repair(turns, audits)).withColumnRenamed("conv_id", "_of")
    return audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

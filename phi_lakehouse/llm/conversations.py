"""Conversation repair: the cheapest edits that make turns alternate again.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
Each turn can be kept, given another role or deleted.  (An empty turn could be inserted too, but
never pays: deleting the turn that it would complete, and at worst a lone system turn, costs
less.)

A repair is one whole number.  Its high digits are the cost, and every turn's edit is one of the
low digits, in order; turns still to come are zeros at the end.  So the least number is the
cheapest repair and, of equally cheap ones, the first in the alphabet, and the shortest path
through the states of a conversation needs nothing but sums and minima.

Conversations are worked on in blocks of turns: a block is solved for every state it could start
in, and the blocks' solutions are then put together.  So no task holds the turns of a very long
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import saved

#: Turns of a block, as a power of two.
_BLOCK = 9
#: The digest of a conversation without turns.
EMPTY = hashlib.sha256().hexdigest()

#: What is left to come after: nothing yet, a system turn, a user turn, an assistant turn.
STATES = "-sua"
#: Which turns may follow each state, and in which states a conversation may end.
_NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
_FINAL = "-a"

#: Edits in alphabetical order; 0 stands for no turn.
EDITS = "\0DKR"
_DIGIT = 2


@dataclass(frozen=True)
class Costs:
    """What edits cost.  An unfinished text that stays costs ``unfinished`` besides."""

    rerole: int = 1
    delete: int = 2
    unfinished: int = 5


def _turn(kind: str, state: str, costs: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn in a state: next state, cost and digit."""
    yield state, costs.delete, 1
    if kind == "x":
        return
    extra = costs.unfinished if kind.isupper() else 0
    for role in _NEXT[state]:
        if role == kind.lower():
            yield role, extra, 2
        elif role != "s":
            yield role, costs.rerole + extra, 3


def solve(kinds: str, costs: Costs = Costs()) -> dict[str, dict[str, int]]:
    """The least repair of a block from every state to every state it can lead to.

    ``kinds`` has a letter for each turn: the initial of its role (``o`` for others), in capitals
    if its text is unfinished, or ``x`` if it must be deleted.
    """
    width = _DIGIT * len(kinds)
    best = {start: {start: 0} for start in STATES}
    for i, kind in enumerate(kinds, 1):
        steps = {
            state: [(after, (cost << width) + (digit << (width - _DIGIT * i))) for after, cost, digit in _turn(kind, state, costs)]
            for state in STATES
        }
        for start, reached in best.items():
            now: dict[str, int] = {}
            for state, weight in reached.items():
                for after, more in steps[state]:
                    total = weight + more
                    if after not in now or total < now[after]:
                        now[after] = total
            best[start] = now
    return best


def joined(weight: int, width: int, more: int, more_width: int) -> int:
    """Two repairs one after the other, whose edits take ``width`` and ``more_width`` bits."""
    cost = (weight >> width) + (more >> more_width)
    edits = (weight & ((1 << width) - 1)) << more_width | more & ((1 << more_width) - 1)
    return cost << (width + more_width) | edits


def edits_of(weight: int, turns: int) -> str:
    """The letters of a repair's edits."""
    low = weight & ((1 << (_DIGIT * turns)) - 1)
    digits = low.to_bytes((turns * _DIGIT + 7) // 8 or 1, "big")
    letters = "".join(EDITS[byte >> shift & 3] for byte in digits for shift in (6, 4, 2, 0))
    return letters[len(letters) - turns :]


def roles_of(kinds: str, edits: str, state: str) -> tuple[str, str]:
    """The initial of every turn's role after its edit, ``-`` for deleted ones, and the last state."""
    roles = []
    for kind, edit in zip(kinds, edits):
        if edit == "D":
            roles.append("-")
        else:
            state = kind.lower() if edit == "K" else _NEXT[state][-1]
            roles.append(state)
    return "".join(roles), state


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with ``at``, which grows in the order of the conversations and their turns.

    A conversation may be spread over many partitions, and so may equal turns.
    """
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text", "tie"]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = turns.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(n, *order).sortWithinPartitions(*order)
    return saved(spread.drop("tie").withColumn("at", F.monotonically_increasing_id()))


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn's first fault, if it has one: ``blank``, ``duplicate`` or ``truncated``."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    unfinished = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    said = turns.select(
        "conv", "turn", "at", F.substring("role", 1, 1).alias("initial"), F.xxhash64("role", "text").alias("said"),
        F.hash("role", "text").alias("check"), F.when(blank, "blank").when(unfinished, "truncated").alias("fault"),
    )
    same = ["conv", "said", "check"]
    first = said.groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copy = (F.col("at") > F.col("first")) & ~F.col("fault").eqNullSafe(F.lit("blank"))
    told = said.join(first, same, "left").withColumn("fault", F.when(copy, "duplicate").otherwise(F.col("fault")))
    return saved(told.select("conv", "turn", "at", "initial", "fault"))


def _repaired_blocks(blocks: DataFrame, costs: Costs) -> DataFrame:
    """The edits and roles of every block (conv, block, kinds) in the cheapest repair of its
    conversation, whose cost stands beside the first block."""
    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = blocks.repartition(n, "conv").sortWithinPartitions("conv", "block")

    def finish(conv: str, held: list[tuple[int, str]], best: dict[str, int]) -> Iterator[tuple]:
        turns = sum(len(kinds) for _, kinds in held)
        least = min(best[state] for state in _FINAL if state in best)
        edits, state, at = edits_of(least, turns), "-", 0
        for block, kinds in held:
            part = edits[at : at + len(kinds)]
            roles, state = roles_of(kinds, part, state)
            yield conv, block, part, roles, 0 if at else least >> _DIGIT * turns
            at += len(kinds)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held, best, width = None, [], {}, 0
        for batch in batches:
            out = []
            for name, block, kinds in zip(*(batch.column(c).to_pylist() for c in ("conv", "block", "kinds"))):
                if name != conv:
                    if held:
                        out += finish(conv, held, best)
                    conv, held, best, width = name, [], {"-": 0}, 0
                solved, more = solve(kinds, costs), _DIGIT * len(kinds)
                now: dict[str, int] = {}
                for state, weight in best.items():
                    for after, further in solved[state].items():
                        total = joined(weight, width, further, more)
                        now[after] = min(total, now.get(after, total))
                best, width = now, width + more
                held.append((block, kinds))
            yield _batch(out, _REPAIR)
        if held:
            yield _batch(list(finish(conv, held, best)), _REPAIR)

    return ordered.mapInArrow(repair, "conv string, block long, edits string, roles string, cost long")


_REPAIR = pa.schema([("conv", pa.string()), ("block", pa.int64()), ("edits", pa.string()), ("roles", pa.string()), ("cost", pa.int64())])
_DIGEST = pa.schema([("conv", pa.string()), ("digest", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation as lines ``role:text``.

    Lines are read one after the other, so a long conversation needs no more memory.
    """
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            out = []
            for name, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if name == conv:
                    running.update(b"\n")
                else:
                    if running:
                        out.append((conv, running.hexdigest()))
                    conv, running = name, hashlib.sha256()
                running.update(line.encode("utf-8"))
            yield _batch(out, _DIGEST)
        if running:
            yield _batch([(conv, running.hexdigest())], _DIGEST)

    lines = turns.select("conv", "at", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition(n, "conv").sortWithinPartitions("conv", "at").select("conv", "line").mapInArrow(digest, "conv string, digest string")


_SOUND = ("su", "ua", "au")


def _blocks(faults: DataFrame) -> DataFrame:
    """Turns in blocks: the kind of every turn as a letter, and what the report counts."""
    plain = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(plain)).otherwise(plain)
    wrong = lambda i, row: (i > 0) & ~F.concat(F.get("rows", F.greatest(i - 1, F.lit(0)))["initial"], row["initial"]).isin(*_SOUND)
    grouped = faults.groupBy("conv", F.shiftright("at", _BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", kind.alias("kind"), "initial"))).alias("rows"),
        F.min("at").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS],
    )
    inside = F.size(F.filter(F.transform("rows", lambda row, i: wrong(i, row)), lambda w: w))
    counted = grouped.withColumn("inside", inside).withColumn("kinds", F.array_join(F.transform("rows", lambda row: row["kind"]), ""))
    # The first turn of a block also stands next to the last turn of the block before.
    before = F.lag(F.element_at("rows", -1)["initial"]).over(Window.partitionBy("conv").orderBy("block"))
    border = F.coalesce((~F.concat(before, F.element_at("rows", 1)["initial"]).isin(*_SOUND)).cast("int"), F.lit(0))
    return saved(counted.withColumn("illegal", F.col("inside") + border).drop("rows", "inside"))


FAULTS = ("blank", "duplicate", "truncated")


def repair_turns(turns: DataFrame, costs: Costs = Costs(), conv: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Repairs conversations of ``turns``: ``conv``, turn, role and text.

    Gives the turns that stay, with their new roles and ``at``, by which they are ordered, and a
    report with one row for each conversation: gaps in its turn numbers, faults, pairs of roles
    that may not follow each other, the cost and letters of the edits (K keeps, R gives another
    role, D deletes) and a digest of what is left.

    Turns are ordered by number, null first, then by role and text.  Null roles and texts are a
    single space, repeated rows are duplicates, and turns of a null conversation belong together.
    Other columns are ignored.
    """
    spaced = lambda name: F.coalesce(turns[name].cast("string"), F.lit(" ")).alias(name)
    named = F.coalesce(F.concat(F.lit("="), turns[conv].cast("string")), F.lit(""))
    placed = _numbered(turns.select(named.alias("conv"), turns["turn"].alias("turn"), spaced("role"), spaced("text")))
    faults = _faults(placed)
    blocks = _blocks(faults)
    repairs = saved(_repaired_blocks(blocks.select("conv", "block", "kinds"), costs))

    roles = blocks.select("conv", "block", "first").join(repairs.select("conv", "block", "roles"), ["conv", "block"])
    now, initial = F.substr("roles", (F.col("at") - F.col("first") + 1).cast("int"), F.lit(1)), F.substring("role", 1, 1)
    role = F.when(F.col("now") == initial, F.col("role")).when(F.col("now") == "u", "user").otherwise("assistant")
    left = (
        placed.withColumn("block", F.shiftright("at", _BLOCK))
        .join(roles, ["conv", "block"])
        .withColumn("now", now)
        .where("now <> '-'")
        .select("conv", "turn", role.alias("role"), "text", "at")
    )
    numbers = faults.where("turn is not null").select("conv", "turn").distinct().groupBy("conv").agg(F.count("*").alias("numbers"))
    edits = F.array_sort(F.collect_list(F.struct("block", "edits")))
    audits = repairs.groupBy("conv").agg(F.sum("cost").alias("cost"), F.array_join(F.transform(edits, lambda b: b["edits"]), "").alias("audit"))
    counts = [F.sum(name).cast("long").alias(name) for name in (*FAULTS, "illegal")]
    gaps = F.coalesce(F.col("span") - F.col("numbers"), F.lit(0)).cast("long")
    key = F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)).cast(turns.schema[conv].dataType).alias(conv)
    report = (
        blocks.groupBy("conv").agg(*counts, (F.max("high") - F.min("low") + 1).alias("span"))
        .join(numbers, "conv", "left")
        .join(audits, "conv")
        .join(_digests(left), "conv", "left")
        .select(key, gaps.alias("gaps"), *FAULTS, "illegal", "cost", "audit", F.coalesce("digest", F.lit(EMPTY)).alias("digest"))
    )
    return left.select(key, "turn", "role", "text", "at"), report

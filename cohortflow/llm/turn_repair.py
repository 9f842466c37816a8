"""Cheapest repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation may open with a system turn and then has user and assistant turns in
alternation, ending with the assistant; an empty one is sound too. A repair keeps (K) a turn,
changes its role (R) to user or assistant, deletes it (D) or inserts (I) an empty one. Its
cost and, among equally cheap ones, its letters decide: the least in ASCII order wins.

The repair of one conversation is a depth-first branch-and-bound search. A node is a place in
the conversation and the role that came last; an explicit stack holds the open ones. A
bound says what the turns from a node on cost at least, the best repair so far is the incumbent,
and a table of the cheapest way to each node cuts off prefixes that are no better. The
search ends when no open node can beat the incumbent. The bounds leave nothing out, so steps
with a higher one than their siblings are never opened and the work grows with the number of turns.

Only a few bytes of each turn are needed for that: its role's initial, its fault and a digest
that tells repeats. Texts are read once more when repairs are applied, as a stream in order, so
no task holds a conversation's texts, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = 0, 1, 2, 3
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The role that may follow each one; a system turn can only open a conversation, as it is.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LAST = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
CACHED_TURNS = 16

PLAN = ("conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string")


def _steps(initial: str, fault: int, last: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn after role ``last``: letter, cost and the role that then came last."""
    yield DELETE, DELETE_COST, last
    if fault in (BLANK, DUPLICATE):
        return
    spare = TRUNCATED_COST if fault == TRUNCATED else 0
    following = FOLLOWS[last]
    if initial == "s" and last == START:
        yield KEEP, spare, SYSTEM
    if initial == ROLES[following][0]:
        yield KEEP, spare, following
    else:
        yield REROLE, REROLE_COST + spare, following


def _bounds(initials: str, faults: bytes) -> list[list[int]]:
    """For each place and last role, the least cost of the turns from there on."""
    # With nothing left, an open user turn still lacks its answer, and a system turn both.
    bounds = [[0, 2 * INSERT_COST, INSERT_COST, 0]]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        here = [min(cost + after[then] for _, cost, then in _steps(initial, fault, last)) for last in range(4)]
        for _ in range(2):
            here = [min(here[last], INSERT_COST + here[FOLLOWS[last]]) for last in range(4)]
        bounds.append(here)
    return bounds[::-1]


def cheapest_repair(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair of turns with these role initials and faults.

    Letters are tried in ASCII order, so of two prefixes that cost the same the one found
    first is the lesser, and a node's table entry needs no more than its cost.
    """
    bounds, end = _bounds(initials, faults), len(initials)
    cheapest: dict[tuple[int, int], int] = {}
    best, audit = None, ""
    path: list[str] = []
    stack = [(0, 0, START, 0, "")]
    while stack:
        depth, place, last, cost, letter = stack.pop()
        if best is not None and cost + bounds[place][last] >= best:
            continue
        if cheapest.get((place, last), cost + 1) <= cost:
            continue
        cheapest[place, last] = cost
        del path[max(depth - 1, 0):]
        path.append(letter)
        if place == end and last in LAST:
            best, audit = cost, "".join(path)
            continue
        steps = [(INSERT, INSERT_COST, FOLLOWS[last], place)]
        if place < end:
            steps += [(*step, place + 1) for step in _steps(initials[place], faults[place], last)]
        least = min(c + bounds[p][then] for _, c, then, p in steps)
        for name, more, then, at in sorted(steps, reverse=True):
            if more + bounds[at][then] <= least:
                stack.append((depth + 1, at, then, cost + more, name))
    return best or 0, audit


_known_repair = lru_cache(maxsize=100_000)(cheapest_repair)


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, by turn number; turns with the same number by role and digest."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("part").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "said")


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                        text.alias("text"), said.alias("said"), F.lit(1).alias("part"))


def _text_fault() -> Column:
    """The fault that a turn's text shows by itself."""
    written = F.rtrim(F.col("text"), F.lit(SPACE))
    return (F.when(written == "", BLANK).when(F.right(written, F.lit(1)).isin(".", "!", "?"), FINE)
            .otherwise(TRUNCATED))


class _Turns:
    """What the plan of one conversation needs of its turns, added in order."""

    def __init__(self, conv_id: object):
        self.conv_id, self.initials, self.faults = conv_id, [], bytearray()
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, said: bytes, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.faults.append(DUPLICATE if fault != BLANK and said in self.seen else fault)
        self.seen.add(said)
        self.initials.append(role[:1] or "-")

    def plan(self) -> tuple:
        initials, faults = "".join(self.initials), bytes(self.faults)
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        repair = _known_repair if len(faults) <= CACHED_TURNS else cheapest_repair
        return (self.conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal,
                *repair(initials, faults))


def _plans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    now, out = None, []

    def full() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema.names)

    for batch in batches:
        for conv_id, part, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now:
                    out.append(now.plan())
                now = _Turns(conv_id)
            if part:
                now.add(*turn)
        if len(out) >= 5000:
            yield full()
            out = []
    if now:
        out.append(now.plan())
        yield full()


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    gaps counts turn numbers missing between the first and the last. Each turn's first fault
    counts: blank (white space only), duplicate (role and text seen earlier) or truncated
    (not ending in ``.``, ``!`` or ``?``). illegal counts neighbours that may not follow each
    other. cost and audit describe the repair, one letter an edit. Turns without a number come
    first; null roles and texts count as empty. Ids in ``conversations`` that have no turns
    get zeros and an empty audit.
    """
    kind = turns.schema["conv_id"].dataType
    compact = _prepared(turns).select("conv_id", "part", "turn", "role", "said", _text_fault().alias("fault"))
    if conversations is not None:
        compact = compact.unionByName(conversations.select("conv_id", F.lit(0).alias("part")).distinct(),
                                      allowMissingColumns=True)
    schema = PLAN.format(id=kind.simpleString())
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            types = [first.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
            yield from _plans(_again(first, batches), pa.schema(list(zip(names, types))))

    return _ordered(compact).mapInArrow(run, schema)


def _again(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text and the edit that made each turn.

    ``plans`` comes from :func:`plan_repairs` on the same turns. Rows of a conversation leave in order.
    """
    both = _prepared(turns).unionByName(plans.select("conv_id", "audit", F.lit(0).alias("part")),
                                        allowMissingColumns=True)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string, edit string"
    return _ordered(both).select("conv_id", "part", "role", "text", "audit").mapInArrow(_repaired, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, place, last = "", 0, 0, START
    out: list[tuple] = []

    def add(conv_id: object, role: str, text: str, edit: str) -> None:
        nonlocal place, last
        out.append((conv_id, place, role, text, edit))
        place, last = place + 1, SYSTEM if role[:1] == "s" and last == START and edit == KEEP else FOLLOWS[last]

    def insert(conv_id: object) -> None:
        nonlocal at
        while at < len(audit) and audit[at] == INSERT:
            add(conv_id, ROLES[FOLLOWS[last]], "", INSERT)
            at += 1

    for batch in batches:
        for conv_id, part, role, text, letters in zip(*(c.to_pylist() for c in batch.columns)):
            if not part:
                audit, at, place, last = letters, 0, 0, START
                insert(conv_id)
                continue
            edit, at = audit[at], at + 1
            if edit != DELETE:
                add(conv_id, ROLES[FOLLOWS[last]] if edit == REROLE else role, text, edit)
            insert(conv_id)
        if out:
            types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 3]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                  ["conv_id", "place", "role", "text", "edit"])
            out = []


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of its ``role:text`` lines, from turns whose conversations are in order and in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode()
                if digest is not None and conv_id == now:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256(line)
            kind = batch.schema.field("conv_id").type
            if done:
                yield _named(done, kind)
        if digest is not None:
            yield _named([(now, digest.hexdigest())], kind)

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    return turns.select("conv_id", "role", "text").mapInArrow(run, schema)


def _named(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows)
    return pa.record_batch([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])

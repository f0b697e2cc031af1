"""Repairing conversations: the cheapest edits that make roles alternate and take out broken turns.

A repaired conversation is empty, or has an optional system turn and then pairs of a user's and an assistant's turn.
Turns are kept (K), deleted (D), given another role (R) or inserted without text (I).  A node stands for a place in a
conversation and the turn that must come next.  Costs to the end are added up from the last turn backwards.  What remains
are the cheapest edits of each node, and of equally cheap repairs the one whose letters come first in the alphabet wins.
To find it, nodes are ranked by their first letter, then by their first two, four, eight letters and so on: a node's rank
and that of the node reached after half the letters give the rank for twice as many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .rows import SPACES

ROLES = ("system", "user", "assistant")
# What must come next: a system turn, a user turn, an assistant turn, or a user turn unless the conversation ends.
STATES = range(4)
WANTED, FOLLOWING = np.array([0, 1, 2, 1]), np.array([1, 2, 3, 2])
LETTERS = " DIKR"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 40


def _edits(role: np.ndarray, broken: np.ndarray, cut_off: np.ndarray, last: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each letter: its cost at every node, and the node that it leads to."""
    def cost(allowed: np.ndarray, price) -> np.ndarray:
        return np.where(allowed, np.asarray(price), NEVER) * np.ones(len(STATES), np.int64)

    at = np.arange(len(role))[:, None] * len(STATES)
    here, stay, on = ~last[:, None], at + STATES, at + len(STATES) + FOLLOWING
    whole, penalty, takes_text = here & ~broken[:, None], TRUNCATED * cut_off[:, None], np.array(STATES) > 0
    return [(cost(here, DELETE), stay + len(STATES)), (cost(takes_text, INSERT) + 0 * at, at + FOLLOWING),
            (cost(whole & (role[:, None] == WANTED), penalty), on), (cost(whole & takes_text, REROLE + penalty), on)]


def _costs(edits: list, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least cost from each node to the end of its conversation, for all conversations one step at a time."""
    total = np.full((len(edits[0][0]) + 1) * len(STATES), NEVER)
    for step in range(int(sizes.max()) + 1):
        ends, sizes = ends[sizes >= step], sizes[sizes >= step]
        at = ends - step
        # At its end a conversation may only stop after a whole pair.
        least = np.tile([NEVER, NEVER, NEVER, 0], (len(at), 1)) if not step else np.minimum.reduce(
            [cost[at] + total[target[at]] for cost, target in (edits[0], *edits[2:])])
        for _ in range(2):  # more inserted turns in a row only repeat a state
            least = np.minimum(least, edits[1][0][at] + least[:, FOLLOWING])
        total[at[:, None] * len(STATES) + STATES] = least
    return total


def cheapest(role: np.ndarray, broken: np.ndarray, cut_off: np.ndarray, sizes: np.ndarray) -> tuple[list[int], list[str]]:
    """The cost and the letters of the cheapest repair of each conversation.

    ``role`` is a turn's place in ``ROLES`` (others: any other number), ``broken`` turns must go and ``cut_off`` ones cost
    extra.  The turns of all conversations follow each other, ``sizes`` turns each.
    """
    ends = np.cumsum(sizes + 1) - 1  # each conversation has a place after its last turn
    last = np.zeros(int(ends[-1]) + 1, bool)
    last[ends] = True
    padded = [np.zeros(len(last), values.dtype) for values in (role, broken, cut_off)]
    for to, values in zip(padded, (role, broken, cut_off), strict=True):
        to[~last] = values
    edits = _edits(*padded, last)
    total = _costs(edits, ends, sizes)
    nodes = len(last) * len(STATES)
    letter, jump = np.zeros(nodes, np.int64), np.arange(nodes)
    for code, (cost, target) in reversed([*enumerate(edits, 1)]):
        cost, target = cost.ravel(), target.ravel()
        best = (cost + total[target] == total[:nodes]) & (total[:nodes] < NEVER)
        letter[best], jump[best] = code, target[best]
    # A letter leads from a node to one other, so the first letters of each length end at one node as well.
    rank, jumps = letter, [jump]
    while letter[jumps[-1]].any():
        rank = np.unique(rank * nodes + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    rank = np.unique(rank * nodes + rank[jumps[-1]], return_inverse=True)[1]
    first = (ends - sizes) * len(STATES)
    with_system, without = first, first + 3
    better = (total[with_system] < total[without]) | ((total[with_system] == total[without]) & (rank[with_system] < rank[without]))
    path = start = np.where(better, with_system, without)
    owner = np.arange(len(sizes))
    for jump in reversed(jumps):  # halves the letters between known nodes of the path
        path, owner = np.column_stack([path, jump[path]]).ravel(), np.repeat(owner, 2)
        path, owner = path[letter[path] > 0], owner[letter[path] > 0]
    text = np.frombuffer(LETTERS.encode(), np.uint8)[letter[path]].tobytes().decode()
    cuts = [0, *np.cumsum(np.bincount(owner, minlength=len(sizes))).tolist()]
    return total[start].tolist(), [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cuts sorted rows between conversations, so that each table holds whole ones."""
    held, name = [], None
    for batch in batches:
        names = batch.column(0).to_pylist()
        if not names:
            continue
        if held and names[0] != name:
            yield pa.Table.from_batches(held)
            held = []
        name = names[-1]
        cut = next((at for at in range(len(names) - 1, 0, -1) if names[at - 1] != name), 0)
        if cut:
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held)


def _checked(table: pa.Table) -> list[list]:
    """Columns of facts for the whole conversations of a table."""
    table = table.combine_chunks()
    names = np.array([*table["name"].to_pylist(), None], object)[:-1]
    role, ending = table["initial"].to_numpy(), table["ending"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    sizes = np.diff([*starts, len(names)])
    owner = np.repeat(np.arange(len(starts)), sizes)
    later = np.concatenate([[False], owner[1:] == owner[:-1]])
    prints = np.frombuffer(b"".join(table["print"].to_pylist()), "<u8").reshape(-1, 2)
    order = np.lexsort((prints[:, 0], prints[:, 1], owner))
    seen = np.zeros(len(names), bool)
    seen[order[1:]] = (owner[order[1:]] == owner[order[:-1]]) & (prints[order[1:]] == prints[order[:-1]]).all(axis=1)
    blank = ending == 2
    repeated, cut_off = seen & ~blank, (ending == 1) & ~seen
    pairs = np.concatenate([[0], role[:-1] * 10 + role[1:]])
    illegal = later & ~np.isin(pairs, [1, 12, 21])
    costs, audits = cheapest(role, blank | seen, cut_off, sizes)

    turn, known = table["turn"].combine_chunks(), ~table["turn"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    turn = turn.fill_null(0).to_numpy()
    new = known & ~(later & np.concatenate([[False], known[:-1] & (turn[1:] == turn[:-1])]))
    distinct, unknown = np.add.reduceat(new, starts, dtype=np.int64), np.add.reduceat(~known, starts, dtype=np.int64)
    # Turns are sorted, unknown ones first.
    lowest, highest = turn[np.minimum(starts + unknown, starts + sizes - 1)].tolist(), turn[starts + sizes - 1].tolist()
    gaps = [high - low + 1 - n if n else 0 for low, high, n in zip(lowest, highest, distinct.tolist(), strict=True)]
    counts = [np.add.reduceat(flags, starts, dtype=np.int64) for flags in (blank, repeated, cut_off, illegal)]
    return [names[starts].tolist(), [gap if gap < 1 << 63 else None for gap in gaps], *counts, costs, audits]


def _ordered(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns with a print of role and text, which settles the order of turns with one number."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return turns.select(F.col(conversation).alias("name"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("print"))


def audited(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """For each conversation: its faults, and the cost and letters of its cheapest repair.

    ``turns`` has a conversation's name, ``turn``, ``role`` and ``text``.  ``gaps`` counts missing turn numbers.  Each turn
    counts for its first fault: ``blank`` (no text), ``duplicate`` (role and text came before) or ``truncated`` (doesn't end
    in a full stop, exclamation or question mark).  ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit.

    A null text or role is an empty one, and a role counts by its first letter.  Turns without a number come first.
    Conversations without a name are one.  Texts stay where they are; a task keeps some bytes for each turn of a
    conversation, whose audit is one value anyway.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    ending = F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1)
    initial = F.substring("role", 1, 1)
    number = F.coalesce(*(F.when(initial == role[0], at) for at, role in enumerate(ROLES)), F.lit(3))
    narrow = _ordered(turns, conversation).select("name", "turn", number.cast("long").alias("initial"), ending.alias("ending"), "role", "print")
    kind = turns.schema[conversation].dataType
    schema = T.StructType([T.StructField(conversation, kind)] + T._parse_datatype_string(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields)
    types = [to_arrow_type(field.dataType) for field in schema.fields]

    def run(batches):
        for table in _whole(batches):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(_checked(table), types, strict=True)], schema.names)

    return narrow.repartition("name").sortWithinPartitions("name", "turn", "role", "print").mapInArrow(run, schema)


def repaired(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``place`` (from 0), ``role`` and ``text`` of each turn.

    ``audits`` is what ``audited`` found for the same turns.  A conversation's turns stream through one task behind its
    audit, so no conversation is held in memory; they leave it together and in order.
    """
    kind = turns.schema[conversation].dataType
    schema = T.StructType([T.StructField(conversation, kind)] + T._parse_datatype_string("place long, role string, text string").fields)
    name_type = to_arrow_type(kind)
    rows = _ordered(turns, conversation).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select(F.col(conversation).alias("name"), "audit"), allowMissingColumns=True)

    def run(batches):
        name, letters, place, previous = None, iter(""), 0, ""

        def added(role: str, text: str) -> tuple:
            nonlocal place, previous
            place, previous = place + 1, role[:1]
            return name, place - 1, role, text

        def inserted() -> Iterator[tuple]:
            """Turns to insert before the next letter that stands for a given turn, which ``edit`` gets."""
            nonlocal edit
            for edit in letters:
                if edit != "I":
                    return
                yield added(ROLES[1 + (previous == "u")], "")

        edit = ""
        for batch in batches:
            found = []
            for of, role, text, audit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if audit is not None:
                    found += inserted()  # the conversation before ends
                    name, letters, place, previous = of, iter(audit), 0, ""
                    continue
                found += inserted()
                if edit != "D":
                    found.append(added(role if edit == "K" else ROLES[1 + (previous == "u")], text))
            yield _turns(found)
        yield _turns([*inserted()])

    def _turns(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * 4
        types = (name_type, pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], schema.names)

    return (rows.repartition("name").sortWithinPartitions("name", F.col("audit").isNull(), "turn", "role", "print")
            .select("name", "role", "text", "audit").mapInArrow(run, schema))


def digests(repaired_turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation, written as ``role:text`` lines; none for empty ones.

    Takes the turns as ``repaired`` gives them, each conversation's together and in order.
    """
    schema = T.StructType([repaired_turns.schema[conversation], T.StructField("sha256", T.StringType())])
    name_type = to_arrow_type(schema[0].dataType)

    def run(batches):
        name, digest = None, None
        for batch in batches:
            done = []
            for of, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((name, digest.hexdigest()))
                    name, digest = of, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(done)
        yield _batch([(name, digest.hexdigest())] if digest else [])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        names, hashes = zip(*done, strict=True) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(names, name_type), pa.array(hashes, pa.string())], schema.names)

    return repaired_turns.select(conversation, "place", "role", "text").mapInArrow(run, schema)

"""Conversations with lost, repeated, empty or cut-off turns, repaired by the cheapest edits.

A sound conversation is empty, or has a system turn at most and then user and
assistant turns in alternation, the assistant's last.  Each turn is kept,
given the other role or deleted, and empty turns may be inserted; ``PRICES``
tells what that costs.  A blank or repeated turn is always deleted.

For each role that the repaired conversation may end with so far, a Viterbi
search keeps the cheapest edits.  These survivors form a tree; a node goes when
no survivor descends from it.  Once all of them share an ancestor, the edits up
to it are decided and leave the search, so a task holds undecided turns only,
however long the conversation.  Of equally cheap repairs, that with the least
text of edits wins: survivors are kept in the order of their whole undecided
texts, which an added edit can't change, as none of the texts begins another.

Defined results: a null role or text is empty, and a turn without a role can't
be kept as it is; turns of equal number are taken by role and text; a null
``conv_id`` is one conversation; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.turns import each_conversation, in_order

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Price of each edit: delete, insert, keep, change the role.
PRICES = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Added to the price of a cut-off turn that stays.
TRUNCATED = 5
MUST_GO = ("blank", "duplicate")
#: A survivor this much dearer than the cheapest has lost: two insertions bring the cheapest to any role, and a
#: system turn that it can't take may be deleted.
LOST = 2 * PRICES["I"] + PRICES["D"]
#: What may follow the last role so far ("": nothing yet), by initials.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\f\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """An edit, the turn it applies to (none for an inserted one) and the role afterwards (none if deleted)."""

    kind: str
    turn: Turn | None
    role: str | None


class Node:
    """Edits of one turn on the way of some survivors; ``heirs`` counts the nodes that follow it."""

    __slots__ = ("before", "edits", "level", "heirs")

    def __init__(self, before: Node | None, edits: str, level: set[Node]):
        self.before, self.edits, self.level, self.heirs = before, edits, level, 0


def price(edit: str, fault: str | None) -> int:
    return PRICES[edit] + TRUNCATED * (fault == "truncated" and edit in "KR")


def supplied(last: str) -> str:
    """The role that an inserted or changed turn takes."""
    return FOLLOWS[last][-1]


@cache
def advance(survivors: tuple[tuple[str, int], ...], initial: str, fault: str | None) -> tuple[tuple[str, int, int, str], ...]:
    """The survivors after one more turn, as last role, cost, survivor before and new edits.

    Both the given (last role, cost) and the result are in the order of their
    texts of edits; costs count from the cheapest.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for before, (last, cost) in enumerate(survivors):
        for inserted in ("", "I", "II"):
            ways = {"D": last}
            if fault not in MUST_GO:
                ways["R"] = supplied(last)
                if initial and initial in FOLLOWS[last]:
                    ways["K"] = initial
            for edit, after in ways.items():
                way = (cost + PRICES["I"] * len(inserted) + price(edit, fault), before, inserted + edit)
                best[after] = min(way, best.get(after, way))
            last = supplied(last)
    least = min(best.values())[0]
    ranked = sorted((before, edits, last, cost - least) for last, (cost, before, edits) in best.items() if cost - least <= LOST)
    return tuple((last, cost, before, edits) for before, edits, last, cost in ranked)


def decided(turns: Iterable[Turn]) -> Iterator[tuple[Turn | None, str]]:
    """Each turn with its edits, as soon as these are certain; at last the edits behind all turns."""
    undecided: deque[tuple[Turn, set[Node]]] = deque()
    survivors: tuple[tuple[str, int], ...] = (("", 0),)
    nodes = [Node(None, "", set())]
    for turn in turns:
        level: set[Node] = set()
        ways = advance(survivors, turn.role[:1], turn.fault)
        new = [Node(nodes[before], edits, level) for _, _, before, edits in ways]
        level.update(new)
        for node in new:
            node.before.heirs += 1
        for node in nodes:
            while node and not node.heirs:
                node.level.discard(node)
                node = node.before
                if node:
                    node.heirs -= 1
        undecided.append((turn, level))
        survivors, nodes = tuple(way[:2] for way in ways), new
        while undecided and len(undecided[0][1]) == 1:
            turn, (ancestor,) = undecided.popleft()
            ancestor.before = None
            yield turn, ancestor.edits
    ends = []
    for place, (last, cost) in enumerate(survivors):
        for inserted in ("", "I", "II"):
            if last in ("", "a"):
                ends.append((cost + PRICES["I"] * len(inserted), place, inserted))
            last = supplied(last)
    _, place, inserted = min(ends)
    node, way = nodes[place], []
    for _ in undecided:
        way.append(node.edits)
        node = node.before
    yield from zip((turn for turn, _ in undecided), reversed(way), strict=True)
    yield None, inserted


def edits_of(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of a conversation in order."""
    last = ""
    for turn, edits in decided(turns):
        for kind in edits:
            if kind == "D":
                yield Edit(kind, turn, None)
                continue
            last = turn.role[:1] if kind == "K" else supplied(last)
            yield Edit(kind, None if kind == "I" else turn, turn.role if kind == "K" else ROLES[last])


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Ordered turns with ``fault``: blank, duplicate (role and text stood before), truncated or null."""
    told = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", F.md5(F.concat_ws("\0", "role", "text"))).orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return in_order(told.repartition("conv_id").withColumn("copy", F.row_number().over(same)), "role", "text", "copy") \
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns after repair, numbered from 0, with the ``edit`` and the ``old_turn`` that each comes from."""
    def read(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        stay = (e for e in edits_of(Turn(*row[1:]) for row in rows) if e.role)
        for turn, (edit, old, role) in enumerate(stay):
            yield conv_id, turn, role, old.text if old else "", edit, old.turn if old else None

    return each_conversation(marked_turns(conversations), read,
                             "conv_id long, turn long, role string, text string, edit string, old_turn long")


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, what its repair costs, the edits as initials and a digest of the result.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other, both before the repair.  The digest covers the
    repaired ``role:text`` lines.
    """
    def read(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        first = last = before = None
        missing = illegal = cost = 0
        audit, digest, joint = [], hashlib.sha256(), b""
        for edit, turn, role in edits_of(Turn(*row[1:]) for row in rows):
            audit.append(edit)
            cost += price(edit, turn and turn.fault)
            if turn:
                if turn.fault:
                    faults[turn.fault] += 1
                illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
                if turn.turn is not None and turn.turn != last:
                    missing += 0 if last is None else turn.turn - last - 1
                    last = turn.turn
            if role:
                digest.update(joint + f"{role}:{turn.text if turn else ''}".encode())
                joint = b"\n"
        yield conv_id, missing, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return each_conversation(marked_turns(conversations), read, REPORT)

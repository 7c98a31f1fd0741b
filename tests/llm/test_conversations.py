"""Repair and prefix tree of conversations against brute-force versions; all turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from emberline.llm import repair
from emberline.llm.prefixes import prefix_tree
from emberline.llm.repair import Turn, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, node string, fault string, depth long"


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits of the best repair, found by trying all of them."""
    found = []

    def choices(turn):
        """Each edit with the role initial it gives and its cost."""
        stay = [] if turn.fault in ("blank", "duplicate") else [("K", turn.role[:1] or "?", 0), ("R", "u", 1), ("R", "a", 1)]
        return [("D", "", 2), *((e, r, c + 5 * (turn.fault == "truncated")) for e, r, c in stay)]

    inserted = [("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]
    for way in product(*(x for t in turns for x in (inserted, choices(t))), inserted):
        if re.fullmatch("(s?(ua)+)?", "".join(r for _, r, _ in way)):
            found.append((sum(c for *_, c in way), "".join(e for e, *_ in way)))
    return min(found)


def test_edits_are_the_cheapest():
    rnd = random.Random(1)
    for n in [0, 1, 2, 3] * 40:
        turns = [Turn(i, rnd.choice(["system", "user", "user", "assistant", "", "tool"]), "x",
                      rnd.choice([None, None, "blank", "truncated", "duplicate"])) for i in range(n)]
        edits = list(repair.edits_of(turns))
        cost = sum(repair.price(e.kind, e.turn and e.turn.fault) for e in edits)
        assert (cost, "".join(e.kind for e in edits)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.role))


def test_edits_are_told_before_the_end():
    """In a long conversation without faults only a few turns are held back."""
    read = 0

    def turns():
        nonlocal read
        for read in range(1, 20_001):
            yield Turn(read, "user" if read % 2 else "assistant", "x", None)

    held = [read - edit.turn.turn for edit in repair.edits_of(turns())]
    assert len(held) == 20_000 and max(held) < 10


def test_repair_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 5, "assistant", "So."),
        (2, None, None, None), (3, 0, "user", "Cut of"), (3, 1, "assistant", "Yes. "), (None, 0, "user", "Hi!"),
        (4, 7, "user", "One."), (4, 8, "user", "Two."),
    ]
    df = spark.createDataFrame([(*r, "n", "f", 3) for r in rows], SCHEMA)
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(df).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {1: (3, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 0, 4, "DD"),
                   None: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 1, 1, "KR")}
    texts = defaultdict(list)
    for r in sorted(repaired_turns(df).collect(), key=lambda r: (r.conv_id, r.turn)):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert dict(texts) == {1: ["system:Be brief.", "user:Why?", "assistant:So."], 4: ["user:One.", "assistant:Two."]}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(df).collect()}
    assert digests == {k: hashlib.sha256("\n".join(texts.get(k, [])).encode()).hexdigest() for k in digests}
    assert repair_report(df.limit(0)).count() == 0


def tree(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(sequences[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("width", [1, 300, 1 << 16])
def test_prefix_tree(spark, width):
    """A sketch of one cell proves nothing, so all prefixes are then grouped; a crowded one proves some."""
    rnd = random.Random(2)
    sequences = {c: [(rnd.choice(["user", "assistant", ""]), rnd.choice(["a", "bé", "", "long text"])) for _ in range(rnd.randrange(6))]
                 for c in range(-5, 120)}
    sequences |= {200 + c: sequences[3] + [("user", "more")] * (c % 3) for c in range(30)}
    rows = [(c, i or None, role or None, text or None, "n", "f", 3) for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in sequences] + [(None,)], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x", "n", "f", 3)], SCHEMA)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(turns, ids, width).collect())
    assert got == tree(sequences)
    assert prefix_tree(turns.limit(0), width=width).count() == 0

"""Repairs against a search through all cheap edits.  All turns are made up for the test."""

import hashlib
import heapq
import itertools
import re

import numpy as np
import pytest

from commutegrid.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, name string"
VALID = re.compile("(s?(ua)+)?")


def searched(turns):
    """Cost, letters and turns of the best repair, by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for role, text in turns:
        blank, twice = not text.strip(" \t\n\x0b\x0c\r"), (role, text) in seen
        faults.append("D" if blank or twice else "T" if text.rstrip()[-1] not in ".!?" else "")
        seen.add((role, text))
    ahead = [(0, "", 0, ())]
    while ahead:
        cost, audit, at, made = heapq.heappop(ahead)
        initials = "".join(role[:1] or "-" for role, _ in made)
        if at == len(turns) and VALID.fullmatch(initials):
            return cost, audit, made
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(ahead, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            (role, text), extra = turns[at], faults[at] == "T"
            heapq.heappush(ahead, (cost + 3, audit + "D", at + 1, made))
            if faults[at] != "D":
                heapq.heappush(ahead, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(ahead, (cost + 2 + extra, audit + "R", at + 1, (*made, (new, text))))


def test_repairs_equal_a_full_search(spark):
    random = np.random.default_rng(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "and then", " \n", "", "Why? ", "Fine.", "So it is."]
    made = {name: [(str(random.choice(roles)), str(random.choice(texts))) for _ in range(random.integers(1, 7))] for name in range(150)}
    rows = [(name, turn, role, text, "x") for name, turns in made.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    audits = conversations.audited(turns)
    found = {r.conv_id: r for r in audits.collect()}
    repaired = conversations.repaired(turns, audits)
    texts = {name: [] for name in made}
    for r in sorted(repaired.collect()):
        texts[r.conv_id].append((r.role, r.text))
    digests = dict(map(tuple, conversations.digests(repaired).collect()))
    assert found.keys() == made.keys()
    for name, turns in made.items():
        cost, audit, best = searched(turns)
        assert (found[name].cost, found[name].audit, texts[name]) == (cost, audit, [*best]), turns
        if best:
            assert digests[name] == hashlib.sha256("\n".join(map(":".join, best)).encode()).hexdigest()
        else:
            assert name not in digests


def test_faults_and_gaps(spark):
    rows = [(1, None, "user", "a?", ""), (1, 3, "user", "b", ""), (1, 3, "user", "b", ""), (1, 7, "assistant", None, ""), (1, 9, "system", "c.", ""),
            (2, None, None, "x.", ""), (None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Hi.", ""),
            (3, -(1 << 63), "user", "Hi.", ""), (3, (1 << 63) - 1, "assistant", "Hi.", "")]
    found = {r.conv_id: tuple(r)[1:] for r in conversations.audited(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1][:5] == (4, 1, 1, 1, 3)
    assert found[2] == (0, 0, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[3] == (None, 0, 0, 0, 0, 0, "KK")


def test_long_conversations_and_none(spark):
    long = [(1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", "") for turn in range(20_001)]
    turns = spark.createDataFrame([*long, (2, 0, "user", "word " * 300_000, "")], TURNS)
    audits = conversations.audited(turns)
    found = {r.conv_id: r for r in audits.collect()}
    assert (found[1].cost, found[1].audit) == (2, "K" * 20_000 + "KI")
    assert (found[2].cost, found[2].audit) == (3, "D")
    assert conversations.repaired(turns, audits).where("conv_id = 1").count() == 20_002
    none = turns.limit(0)
    assert conversations.audited(none).collect() == conversations.repaired(none, conversations.audited(none)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3])
def test_cheapest_of_all_short_role_orders(size):
    for roles in itertools.product(range(4), repeat=size):
        turns = [(("system", "user", "assistant", "tool")[role], f"{at}.") for at, role in enumerate(roles)]
        none = np.zeros(size, bool)
        (cost,), (audit,) = conversations.cheapest(np.array(roles), none, none, np.array([size]))
        assert (cost, audit) == searched(turns)[:2]

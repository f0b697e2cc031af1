"""Personal data made up for the test: patterns against plain expressions, and the field on what these miss."""

import itertools
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from commutegrid.llm import personal_data as personal

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            number = "".join(re.findall("[0-9]", match[0]))
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in match[0].split("."))
                    or kind == 2 and 16 <= len(number) <= 19 and personal.luhn(number) or kind == 3 and 8 <= len(number) <= 15):
                yield kind, match.start(), match.end()


@given(st.text("a.@-+%1205 ()é4", max_size=60))
def test_patterns_equal_plain_expressions(text):
    assert personal.patterns(text) == list(plain(text))


def test_patterns_stay_linear():
    assert personal.patterns("1" * 200_000 + "a" * 200_000) == []


def test_a_place_reaches_past_its_last_seed():
    for text in ("room 412 write bob [at] example.com now", "room 4 12 write bob [at] example [dot] com"):
        assert [text[start:end] for start, end in personal.places(text)] == [text]
    assert list(personal.places("1" * 200_000 + " a b c d e")) == [(0, 200_006)]


def test_the_best_division_and_its_slopes():
    """Dynamic programming against all divisions of five words."""
    random = np.random.default_rng(1)
    table = random.normal(size=(5, personal.LONGEST, personal.FEATURES))
    weights, moves = random.normal(size=(personal.OTHER, personal.FEATURES)), random.normal(size=(personal.LABELS,) * 2)
    scores = personal.scores(table, weights)

    def divisions(start):
        if start == 5:
            yield []
        for length, kind in itertools.product(range(5 - start), range(personal.LABELS)):
            if kind != personal.OTHER or not length:
                yield from ([(kind, start, start + length), *rest] for rest in divisions(start + length + 1))

    def value(parts):
        kinds = [personal.OTHER, *(kind for kind, _, _ in parts)]
        return sum(scores[b, b - a, kind] for kind, a, b in parts) + sum(moves[x] for x in itertools.pairwise(kinds))

    best = max(divisions(0), key=value)
    assert personal.best(scores, moves) == [part for part in best if part[0] != personal.OTHER]
    total = np.log(sum(np.exp(value(parts)) for parts in divisions(0)))
    gold = [(1, 1, 2)]
    whole = [(personal.OTHER, 0, 0), (1, 1, 2), (personal.OTHER, 3, 3), (personal.OTHER, 4, 4)]
    up, steps = personal.slopes(table, gold, weights, moves)
    for change, slope in ((weights, up), (moves, steps)):
        before = value(whole) - total
        change[1, 2] += 1e-5
        scores = personal.scores(table, weights)
        after = value(whole) - np.log(sum(np.exp(value(parts)) for parts in divisions(0)))
        assert abs((after - before) / 1e-5 - slope[1, 2]) < 1e-3
        change[1, 2] -= 1e-5
        scores = personal.scores(table, weights)


def test_the_field_finds_what_patterns_miss(spark):
    rows = [(i, f"some words +1 ({100 + i}) 555-{1000 + 7 * i} and more text") for i in range(150)]
    rows += [(1000 + i, f"write name{i}@mail{i % 9}.example.com for version {i}.0 of it") for i in range(150)]
    rows += [(2000, None), (2000, ""), (None, "plain"), (3000, "old words (412) 555-1234 and more"), (3001, "in chapter 12 of version 3.1 we see")]
    rows += [(3002, "room 412 write bob [at] example.com now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal.personal_data(docs, personal.train(docs)).collect()}
    assert found[3000].spans == "phone:10:24" and found[3000].n_phone == 0
    assert found[3001].spans == found[2000].spans == found[None].spans == ""
    assert found[3002].spans == "email:15:35" and found[3002].n_email == 0
    assert found[5].spans == "phone:11:28" and found[5].n_phone == 1
    empty = docs.limit(0)
    assert personal.personal_data(empty, personal.train(empty)).collect() == []


def test_long_places_are_divided_in_blocks(monkeypatch):
    """A made-up model that takes every number of seven digits as a phone number."""
    weights, moves = np.zeros((personal.OTHER, personal.FEATURES)), np.zeros((personal.LABELS,) * 2)
    at = 1 + personal.LONGEST + len(personal.SHAPES) + len(personal.CUES) + personal.COUNTS.index(7)
    weights[:, 0], weights[3, at], weights[3, 2:1 + personal.LONGEST] = -1, 2, -9
    text = " ".join(f"{n} {1234567 + n}" for n in range(300))
    whole = personal.missed(text, [], (weights, moves))
    monkeypatch.setattr(personal, "BLOCK", 16)
    assert personal.missed(text, [], (weights, moves)) == whole and len(whole) == 300

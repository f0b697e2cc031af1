"""Personal data in texts: patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans of a few words, not single words: how many digits a span has, whether it passes
the card checksum, what stands before it.  Dynamic programming over all spans of bounded length then chooses borders and
kinds together.  It learns from places in the corpus whose personal data the patterns find, and from the same places
rewritten in ways that the patterns miss.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import drawn, measured, overlaps

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def digits(text: str) -> str:
    """The ASCII digits of a text."""
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans that the patterns find, as (kind, start, end), by kind and start."""
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            spans.append((0, start, match.end()))
        last = match.end() if match else at
        at = text.find("@", max(last, at + 1))
    if DIGIT.search(text):
        spans += [(1, m.start(), m.end()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        spans += [(2, m.start(), m.end()) for m in CARD.finditer(text)
                  if m.end() - m.start() >= 16 and 16 <= len(number := digits(m[0])) <= 19 and luhn(number)]
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return spans


# ---- the field

OTHER, LABELS = len(KINDS), len(KINDS) + 1
LONGEST = 5  # words of a span
AROUND = 3  # words kept on either side of a place worth a look
BLOCK = 5000  # words of a place divided at once
SEED = re.compile(r"[0-9@]|[\[(]at[\])]")
TRIM = "\"'<>[]{},;:!?.*%&$#|/"
CUES = (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|pay", r"phone|tel|call|mobile|fax|ring")
SHAPES = tuple(re.compile(x) for x in (
    r"[\w.%+-]+ ?(?:@|[\[(]at[\])]) ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    r"[0-9]{4}(?:[ -]?[0-9]{4}){3}[0-9]{0,3}", r"\+?[0-9]{0,3}[ .-]?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"\+[0-9][ ().0-9-]+[0-9]", r"[0-9]+", r"[0-9]+(?:\.[0-9]+)*", r"[^0-9]*", r"[A-Za-z]+.*", r".*[A-Za-z]", r".*[0-9a-f]{9}.*"))
COUNTS = (1, 4, 7, 8, 10, 12, 16, 20)
FEATURES = 1 + LONGEST + len(SHAPES) + len(CUES) + len(COUNTS) + 1 + 1


def words(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The words of a part of a text, as spans without punctuation around them."""
    spans = []
    for match in re.compile(r"\S+").finditer(text, start, end):
        left, right = match.span()
        while left < right and text[left] in TRIM:
            left += 1
        while right > left and text[right - 1] in TRIM:
            right -= 1
        spans.append((left, right) if left < right else match.span())
    return spans


def places(text: str):
    """Yields the start and end of the parts of a text worth a look: words with digits or @ and those around them."""
    start = end = word = -1
    plain = text.replace("\n", " ")
    for match in SEED.finditer(text):
        # A word is looked at once, however many digits it has.
        if match.start() < word:
            continue
        left, right = match.span()
        word = plain.find(" ", right)
        word = word if word >= 0 else len(text)
        for _ in range(AROUND + 1):
            # Inside the current place only the end can move.
            left = max(plain.rfind(" ", 0, left), 0) if match.start() >= end else left
            right = plain.find(" ", right + 1) if right < len(text) else -1
            right = right if right >= 0 else len(text)
        if start >= 0 and left <= end:
            end = max(end, right)
            continue
        if start >= 0:
            yield start, end
        start, end = left, right
    if start >= 0:
        yield start, end


def features(text: str, spans: list[tuple[int, int]], first: int, last: int) -> np.ndarray:
    """What the whole span from the first to the last word looks like; its words count together."""
    start, end = spans[first][0], spans[last][1]
    span, found = text[start:end], np.zeros(FEATURES)
    found[0] = found[1 + last - first] = 1
    at = 1 + LONGEST
    if len(span) <= 256:
        found[at:at + len(SHAPES)] = [shape.fullmatch(span) is not None for shape in SHAPES]
        number = digits(span)
        before = text[spans[max(0, first - 2)][0]:start].lower() if first else ""
        at += len(SHAPES)
        found[at:at + len(CUES)] = [re.search(cue, before) is not None for cue in CUES]
        at += len(CUES)
        found[at:at + len(COUNTS)] = [len(number) >= count for count in COUNTS]
        found[-2] = 16 <= len(number) <= 19 and luhn(number)
    else:
        found[-1] = 1
    return found


def potentials(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Features of all candidate spans, by last word and length."""
    table = np.zeros((len(spans), LONGEST, FEATURES))
    for last in range(len(spans)):
        for length in range(min(LONGEST, last + 1)):
            table[last, length] = features(text, spans, last - length, last)
    return table


def scores(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each candidate span for each kind; other text is taken word by word at 0."""
    found = np.full((*table.shape[:2], LABELS), -np.inf)
    found[..., :OTHER] = table @ weights.T
    found[:, 0, OTHER] = 0
    for last in range(min(LONGEST - 1, len(found))):
        found[last, last + 1:] = -np.inf
    return found


def _total(values: np.ndarray, axis: int = 0) -> np.ndarray:
    most = np.maximum(values.max(axis=axis, keepdims=True), -1e30)
    return (np.log(np.exp(values - most).sum(axis=axis, keepdims=True) + 1e-300) + most).squeeze(axis)


def best(span_scores: np.ndarray, moves: np.ndarray) -> list[tuple[int, int, int]]:
    """The likeliest division into spans, as (kind, first word, last word) without other text."""
    n = len(span_scores)
    value, back = np.full((n + 1, LABELS), -np.inf), {}
    value[0, OTHER] = 0
    for end in range(1, n + 1):
        for length in range(min(LONGEST, end)):
            reach = value[end - 1 - length][:, None] + moves
            before, total = reach.argmax(axis=0), reach.max(axis=0) + span_scores[end - 1, length]
            for kind in np.flatnonzero(total > value[end]):
                value[end, kind] = total[kind]
                back[end, kind] = (end - 1 - length, before[kind])
    end, kind, spans = n, int(value[n].argmax()), []
    while end:
        start, before = back[end, kind]
        if kind != OTHER:
            spans.append((kind, start, end - 1))
        end, kind = start, int(before)
    return spans[::-1]


def slopes(table: np.ndarray, gold: list[tuple[int, int, int]], weights: np.ndarray, moves: np.ndarray):
    """Gradients of the log-likelihood of the right division, for span weights and for moves between kinds."""
    found, n = scores(table, weights), len(table)
    ahead, behind = np.full((n + 1, LABELS), -np.inf), np.full((n + 1, LABELS), -np.inf)
    ahead[0, OTHER], behind[n] = 0, 0
    entry = np.zeros((n + 1, LABELS))
    for end in range(1, n + 1):
        entry[end - 1] = _total(ahead[end - 1][:, None] + moves)
        ahead[end] = _total(np.stack([entry[end - 1 - k] + found[end - 1, k] for k in range(min(LONGEST, end))]))
    leave = np.full((n + 1, LABELS), -np.inf)
    for start in range(n - 1, -1, -1):
        leave[start] = _total(np.stack([found[start + k, k] + behind[start + k + 1] for k in range(min(LONGEST, n - start))]))
        behind[start] = _total(moves + leave[start][None], axis=1)
    whole = _total(ahead[n])
    up, steps = np.zeros_like(weights), np.zeros_like(moves)
    for start in range(n):
        steps -= np.exp(ahead[start][:, None] + moves + leave[start][None] - whole)
        for k in range(min(LONGEST, n - start)):
            chance = np.exp(entry[start] + found[start + k, k] + behind[start + k + 1] - whole)[:OTHER]
            up -= chance[:, None] * table[start + k, k][None]
    kind, at = OTHER, 0
    for right, first, last in [*gold, (OTHER, n, n)]:
        while at < first:
            steps[kind, OTHER] += 1
            kind, at = OTHER, at + 1
        if right != OTHER:
            steps[kind, right] += 1
            up[right] += table[last, last - first]
            kind, at = right, last + 1
    return up, steps


def rewritten(text: str, spans: list[tuple[int, int, int]]):
    """Yields the text and its spans, also with forms of the same data that the patterns miss."""
    yield text, spans
    if len(spans) != 1:
        return
    kind, start, end = spans[0]
    value = text[start:end]
    other = {0: value.replace("@", " [at] "), 3: re.sub(r"^\+[0-9]{1,2}[ -]?", "", value)}.get(kind, value)
    if other != value and (kind == 0 or "(" in other):
        yield text[:start] + other + text[end:], [(kind, start, start + len(other))]


def example(text: str, spans: list[tuple[int, int, int]]):
    """Candidate spans' features and the right division, for learning."""
    cut, gold, at = words(text, 0, len(text)), [], -1
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        inside = [i for i, (left, right) in enumerate(cut) if left < end and start < right]
        if inside and inside[0] > at and len(inside) <= LONGEST:
            gold.append((kind, inside[0], inside[-1]))
            at = inside[-1]
    return potentials(text, cut), gold


def train(docs: DataFrame, most: int = 600, passes: int = 6, key: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Weights of spans and of moves between kinds, learned from at most ``most`` places of up to 400 characters.

    Places are drawn by a hash of their text from about 10,000 documents, so the result doesn't depend on the order of
    rows.  Without any place the weights find nothing.
    """
    # The hash comes first, so that only drawn texts are searched.
    looked = docs.where(drawn(10_000 / max(1, docs.count()), F.lit("place"), key)).where(F.col(text).rlike("[0-9@]"))

    def cut(value: str):
        return ([value[start:end] for start, end in places(value) if end - start <= 400],)

    found = (measured(looked.select(text), text, "places array<string>", cut).select(F.explode("places").alias("place")).distinct()
             .orderBy(F.xxhash64("place"), "place").limit(most).collect())
    weights, moves = np.zeros((OTHER, FEATURES)), np.zeros((LABELS, LABELS))
    weights[:, 0] = -4
    examples = [example(*form) for row in found for form in rewritten(row.place, patterns(row.place))]
    seen, seen_moves = np.full_like(weights, 1e-2), np.full_like(moves, 1e-2)
    for _ in range(passes):
        for table, gold in examples:
            if len(table):
                up, steps = slopes(table, gold, weights, moves)
                up -= 1e-3 * weights
                seen += up * up
                seen_moves += steps * steps
                weights += 0.5 * up / np.sqrt(seen)
                moves += 0.2 * steps / np.sqrt(seen_moves)
    return weights, moves


def divided(text: str, cut: list[tuple[int, int]], model: tuple[np.ndarray, np.ndarray]):
    """Yields the spans that the field finds among the words, as (kind, first word, last word).

    Long places are divided in blocks.  A block leaves the spans that begin in its last few words to the next one, so
    none is cut, and memory stays bounded.
    """
    weights, moves = model
    at = 0
    while at < len(cut):
        part = cut[at:at + BLOCK]
        edge = len(part) if at + len(part) == len(cut) else len(part) - LONGEST
        after = edge
        for kind, first, last in best(scores(potentials(text, part), weights), moves):
            if first < edge:
                yield kind, at + first, at + last
                after = max(after, last + 1)
        at += after


def missed(text: str, spans: list[tuple[int, int, int]], model: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, int]]:
    """Spans that the field finds away from those of the patterns."""
    more, taken = [], overlaps(span[1:] for span in spans)
    for start, end in places(text):
        cut = words(text, start, end)
        for kind, first, last in divided(text, cut, model):
            left, right = cut[first][0], cut[last][1]
            if not taken(left, right):
                more.append((kind, left, right))
    return more


def listed(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: how many spans of each kind the patterns find, a digest of these, and all spans.

    Places are counted in characters, the end exclusive.  A null text is an empty one.  Repeated rows each get a row.
    """
    def scan(value: str) -> tuple:
        spans = patterns(value)
        return (*(sum(span[0] == kind for span in spans) for kind in range(len(KINDS))),
                hashlib.sha256(listed(spans).encode()).hexdigest(), listed(spans + missed(value, spans, model)))

    return measured(docs.select(key, text), text,
                    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", scan)

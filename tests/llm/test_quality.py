"""Measures against plain counting, and verdicts on hosts."""

import pytest

from commutegrid.llm import quality

TEXTS = ["", "a", "a b c d e f g h " * 3, "x y\n\nx y\nz #$", "é ü " * 20, " ".join(str(i % 9) for i in range(40)), "one two three four five six seven eight"]


@pytest.mark.parametrize("text", TEXTS)
def test_measures(text):
    words = text.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip()]
    assert quality.measures(text) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                      len(lines) - len(set(lines)), len(covered))


def test_a_bad_host_fails_and_a_small_one_is_shrunk(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(200)] + [(1000 + i, "short" if i % 10 else good, "bad") for i in range(200)]
    rows += [(2000, None, None), (2001, good, None), (2001, good, None)]
    found = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[1].kept and not found[0].kept and found[2001].kept
    assert not found[1000].base_failed and not found[1000].kept
    assert 1 / 3 < found[2001].host_rate < 0.5


def test_a_host_of_junk_fails_by_any_measure(spark):
    """Pages made up for the test: each kind of junk passes the rules for single documents."""
    words = [f"word{i}" for i in range(30)]
    junk = {"symbols": " # ".join(words), "lines": "\n".join([*words, *words[::2]]), "long": " ".join(12 * word for word in words),
            "short": " ".join(chr(97 + i % 26) + "b" * (i > 25) for i in range(30))}
    rows = [(i, " ".join(words), f"fine{i % 9}") for i in range(900)]
    rows += [(1000 + i, text, host) for host, text in junk.items() for i in range(50)]
    found = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.source for r in found if r.kept} == {f"fine{i}" for i in range(9)}


def test_scripts_without_spaces_are_judged_fairly(spark):
    """Made-up pages: Chinese clauses are long "words", and so is junk in Latin letters."""
    words, clauses = " ".join(f"word{i}" for i in range(30)), " ".join("語文" * 9 + chr(0x4e00 + i) for i in range(30))
    rows = [(i, words, f"fine{i % 9}") for i in range(900)]
    rows += [(1000 + i, text, host) for host, text in (("zh", clauses), ("junk", " ".join(50 * chr(97 + i % 26) for i in range(30)))) for i in range(50)]
    found = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.source for r in found if r.kept} == {*(f"fine{i}" for i in range(9)), "zh"}


def test_host_verdicts_equal_a_plain_version(spark):
    pages = {f"h{i}": (10 + 7 * i, (3 * i * i) % (9 + 7 * i)) for i in range(12)}
    rows = [(host, at < bad) for host, (size, bad) in pages.items() for at in range(size)]
    found = {r.host: r for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", 2.0).collect()}
    total = sum(size for size, _ in pages.values())
    mean = sum(bad for _, bad in pages.values()) / total
    spread = sum(size * (bad / size - mean) ** 2 for size, bad in pages.values()) / total - mean * (1 - mean) * len(pages) / total
    strength = max(1.0, mean * (1 - mean) / spread - 1)
    for host, (size, bad) in pages.items():
        rate = (bad + strength * mean) / (size + strength)
        assert found[host].rate == pytest.approx(rate)
        assert found[host].good == (rate / (1 - rate) <= 2 * mean / (1 - mean))


def test_empty_table(spark):
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []

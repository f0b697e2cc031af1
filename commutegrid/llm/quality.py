"""Quality rules for documents and, from their failures, for whole hosts."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import measured, saved

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# A document fails with fewer words, or with a larger share of its words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
# It also speaks against its host with more symbols for 100 words, a larger share of its lines equal to earlier ones, or
# words that are shorter or longer on average.
MOST_SYMBOLS, MOST_DUP_LINES, SHORTEST, LONGEST = 10, 30, 2, 10
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")
MULTIPLIER = 0x9E3779B97F4A7C15


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that the text has twice or more, the first time included."""
    size = len(words) - width + 1
    if size < 2:
        return 0
    single = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(size, np.uint64)
    for at in range(width):
        windows = windows * np.uint64(MULTIPLIER) + (single[at:at + size] ^ (single[at:at + size] >> np.uint64(29)))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(size, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated windows."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - sum(map(len, words))
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def full_lines(text: str) -> int:
    """The lines that aren't blank."""
    return sum(1 for line in text.encode().split(b"\n") if line.strip())


def spaceless(text: str) -> bool:
    """Whether over half of the text is in scripts without spaces between words."""
    return not text.isascii() and 2 * sum(len(run) for run in SPACELESS.findall(text)) > len(text)


def host_verdicts(failures: DataFrame, host: str, most: float) -> DataFrame:
    """For each host: ``rate``, its shrunk share of failed pages, and ``good``, whether that is usual.

    It is usual if the odds of failure are at most ``most`` times those of the prior's mean.

    The shares of all hosts, weighted by pages, give a beta distribution by its mean and variance.  It is the prior of
    each host's share, so a host with few pages stays close to the mean and one with many pages keeps its own share.
    """
    hosts = saved(failures.groupBy(host).agg(F.count("*").alias("pages"), F.sum(F.col("failed").cast("long")).alias("bad")))
    share = F.col("bad") / F.col("pages")
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
                      F.sum(F.col("pages") * share * share).alias("squares")).first()
    mean = total.bad / total.pages if total.pages else 0.0
    within = mean * (1 - mean)
    # The variance between hosts: what their shares vary beyond the chance that pages bring.
    spread = (total.squares / total.pages - mean * mean - within * total.hosts / total.pages) if total.pages else 0.0
    strength = max(1.0, within / spread - 1) if spread > 1e-9 else 1e6
    rate = (F.col("bad") + strength * mean) / (F.col("pages") + strength)
    return hosts.select(host, rate.alias("rate")).withColumn("good", F.col("rate") * (1 - mean) <= most * mean * (1 - F.col("rate")))


def judged(docs: DataFrame, most: float = 3.0, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row for each document with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept if it passes the rules itself and its host does.  Symbols, repeated lines and the length of words
    count for the host alone, the length not in scripts without spaces.  A null text has no words and fails; rows without a host form a host.
    """
    counts = measured(docs.select(key, host, text), text,
                      "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, spaceless boolean",
                      lambda value: (*measures(value), full_lines(value), spaceless(value)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    poor = ((100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MOST_DUP_LINES * F.col("n_lines"))
            | ~(F.col("spaceless") | F.col("word_chars").between(SHORTEST * F.col("n_words"), LONGEST * F.col("n_words"))))
    counts = saved(counts.withColumns({"failed": failed, "poor": failed | poor}))
    hosts = host_verdicts(counts.select(host, F.col("poor").alias("failed")), host, most).withColumnRenamed(host, "_host")
    return (counts.join(hosts, F.col(host).eqNullSafe(F.col("_host")))
            .withColumn("kept", ~F.col("failed") & F.col("good"))
            .select(key, host, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    F.col("failed").alias("base_failed"), F.col("rate").alias("host_rate"), "kept"))

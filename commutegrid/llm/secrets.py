"""Secrets in texts, told apart by how many owners have them.

A credential that stands in the texts of many owners is an example copied from documentation; one that a single owner
has may be live.
"""

from __future__ import annotations

import hashlib
import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import measured, overlaps, saved

KINDS = ("assign", "access", "hex", "credential")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A long run that isn't a word: both cases and digits.
CREDENTIAL = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{24,}+")


def found(text: str) -> list[tuple[int, int, int, str]]:
    """Candidates as (start, kind, end, secret value), in order; kinds by their place in KINDS."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in WORDS):
        spans += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = overlaps((start, end) for start, _, end, _ in spans)
    for m in CREDENTIAL.finditer(text):
        mixed = re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        if mixed and not taken(m.start(), m.end()):
            spans.append((m.start(), 3, m.end(), m[0]))
    return sorted(spans)


def listed(spans) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _scan(text: str) -> tuple:
    spans = found(text)
    plain = [span for span in spans if span[1] < 3]
    counts = [sum(span[1] == kind for span in plain) for kind in range(3)]
    candidates = [{"start": start, "kind": kind, "end": end, "value": xxhash.xxh64_intdigest(value) - (1 << 63)}
                  for start, kind, end, value in spans]
    return (*counts, hashlib.sha256(listed(plain).encode()).hexdigest(), candidates)


def ownership(candidates: DataFrame, value: str, owner: str, repository: str) -> DataFrame:
    """For each secret: the number of ``owners`` and of ``repositories`` that have it.

    Repeats fall away step by step, each time before rows move, so a secret that a third of all texts has is as cheap
    as any other.
    """
    return (candidates.select(value, owner, repository).distinct()
            .groupBy(value, owner).agg(F.count("*").alias("repositories"))
            .groupBy(value).agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def secrets(docs: DataFrame, most_owners: int = 2, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row for each document with its secrets.

    Assignments, access keys and long hexadecimal numbers always count.  Other long mixed runs count only if at most
    ``most_owners`` owners have them.  ``n_live`` and ``n_copied`` tell how many of all candidates few or many owners have.
    Each document is a repository of its source.  A null text has no secrets; rows without a source share an owner.
    Repeated rows each get a row.
    """
    scanned = measured(docs.select(key, owner, text), text, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                       "found array<struct<start: int, kind: int, end: int, value: long>>", _scan)
    scanned = saved(scanned.withColumn("_row", F.monotonically_increasing_id()))
    candidates = scanned.select("_row", owner, key, F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
    live = F.col("owners") <= most_owners
    judged = (candidates.join(ownership(candidates, "value", owner, key), "value").groupBy("_row")
              .agg(F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"),
                   F.collect_list(F.when(live | (F.col("span.kind") < 3), F.col("span"))).alias("spans")))
    names = F.array(*map(F.lit, KINDS))
    shown = F.transform(F.array_sort("spans"), lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"]))
    return (scanned.join(judged, "_row", "left")
            .select(key, "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(F.array_join(shown, ","), F.lit("")).alias("spans"),
                    *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_live", "n_copied"))))

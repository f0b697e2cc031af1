"""Text expressions for labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_strict(*parts: Column | str) -> Column:
    """Concatenate; NULL if any part is NULL (``concat_ws`` would skip NULLs)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    Words follow Unicode word boundaries through the UNICODE collation, so
    ``'(far side)'`` becomes ``'(Far Side)'`` and combining accents stay with
    their letter.  The result is cast back to the default collation.
    """
    return F.initcap(F.collate(col, "UNICODE")).cast("string")


def clean_names(names: list[str]) -> list[str]:
    """Unique snake_case column names: lower case, each run of other signs one underscore, repeats numbered from _2."""
    found: list[str] = []
    for name in names:
        plain = re.sub(r"[\W_]+", "_", name.lower()) or "_"
        unique, number = plain, 1
        while unique in found:
            number += 1
            unique = f"{plain}_{number}"
        found.append(unique)
    return found

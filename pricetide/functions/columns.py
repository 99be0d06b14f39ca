"""Header-name functions, as column expressions over arrays of header cells and as
plain Python for names that are already on the driver (a schema, one header row).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import REFERENCE_ALIASES
from .codes import lookup_map


def normalize_name(c: Column) -> Column:
    """Lower-case, collapse every run outside ``a-z0-9`` to ``_``, trim ``_``; empty gives ``col``."""
    slug = F.regexp_replace(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(slug == F.lit(""), F.lit("col")).otherwise(slug)


def normalize_names(cells: Column) -> Column:
    return F.transform(cells, normalize_name)


def unique_names(names: Column) -> Column:
    """Suffix repeated names left to right with the smallest free ``_k``.

    A suffixed name never equals a name used earlier in the row or present anywhere
    in it, so ``a, a, a_1`` gives ``a, a_2, a_1``.
    """

    def step(acc, x):
        candidates = F.transform(F.sequence(F.lit(1), F.size(names) * 2 + 1), lambda k: F.concat(x, F.lit("_"), k.cast("string")))
        free = F.filter(candidates, lambda c: ~F.array_contains(acc, c) & ~F.array_contains(names, c))
        chosen = F.when(F.array_contains(acc, x), F.element_at(free, 1)).otherwise(x)
        return F.concat(acc, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def _alias_lookup() -> dict[str, str]:
    return {alias: canonical for canonical, aliases in REFERENCE_ALIASES.items() for alias in aliases}


def alias_names(names: Column) -> Column:
    lookup = lookup_map(_alias_lookup())
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(lookup, n), n))


def canonical_names(cells: Column) -> Column:
    """Normalise, map reference synonyms to canonical names, then make unique."""
    return unique_names(alias_names(normalize_names(cells)))


# Driver-side equivalents for names that are already small Python values.

def normalize_name_py(name: str | None) -> str:
    slug = re.sub(r"[^a-z0-9]+", "_", (name or "").lower()).strip("_")
    return slug or "col"


def unique_names_py(names: list[str]) -> list[str]:
    present = set(names)
    used: list[str] = []
    for name in names:
        if name not in used:
            used.append(name)
            continue
        k = 1
        while f"{name}_{k}" in used or f"{name}_{k}" in present:
            k += 1
        used.append(f"{name}_{k}")
    return used


def canonical_names_py(cells: list[str]) -> list[str]:
    lookup = _alias_lookup()
    return unique_names_py([lookup.get(n, n) for n in (normalize_name_py(c) for c in cells)])

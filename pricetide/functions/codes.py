"""Exact code-to-name lookups that pass unknown codes through."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import COMMODITY_NAMES, REGION_NAMES


def lookup_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace a code by its name when it matches exactly (case and spaces count)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(lookup_map(mapping), col), col)


def decode_region(c: Column | str, mapping: dict[str, str] = REGION_NAMES) -> Column:
    return decode(c, mapping)


def decode_commodity(c: Column | str, mapping: dict[str, str] = COMMODITY_NAMES) -> Column:
    return decode(c, mapping)

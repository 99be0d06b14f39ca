"""Column expressions shared by the reserve-price jobs."""

from .codes import decode, decode_commodity, decode_region
from .columns import (
    alias_names,
    canonical_names,
    canonical_names_py,
    normalize_name,
    normalize_name_py,
    normalize_names,
    unique_names,
    unique_names_py,
)
from .export import sanitize_for_export
from .ordering import number_rows
from .text import battery_flag, is_blank, resource_key, strip_text, title_case
from .time import format_timestamp, hour_start, ntz_literal, parse_interval, truncate_to_second, wall_clock

__all__ = [
    "alias_names", "battery_flag", "canonical_names", "canonical_names_py", "decode",
    "decode_commodity", "decode_region", "format_timestamp", "hour_start", "is_blank", "normalize_name",
    "normalize_name_py", "normalize_names", "ntz_literal", "number_rows", "parse_interval", "resource_key",
    "sanitize_for_export", "strip_text", "title_case", "truncate_to_second", "unique_names",
    "unique_names_py", "wall_clock",
]

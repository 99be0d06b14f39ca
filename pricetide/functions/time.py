"""Timestamp parsing and rendering that never depends on the session time zone."""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_text

# yyyy-MM-dd HH:mm:ss (24-hour clock)
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# M/d/yyyy h:mm:ss a (12-hour clock, AM/PM in any case)
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2]):(\d{2}):(\d{2}) ([AaPp][Mm])$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_pattern(text: Column, pattern: str) -> Column:
    """Read text that follows ``pattern`` from end to end as a naive timestamp, else null.

    y, M, d, H, h, m and s stand for digits: a single letter for one or two, a repeated one
    for exactly that many. a is AM or PM in any case and goes with h. Time fields that the
    pattern lacks are zero.
    """
    letters, regex = [], ""
    for letter, run in groupby(pattern):
        n = len(list(run))
        if letter in "yMdHhmsa":
            letters.append(letter)
            regex += "([AaPp][Mm])" if letter == "a" else r"(\d{1,2})" if n == 1 else rf"(\d{{{n}}})"
        elif letter.isalpha():
            raise ValueError(f"unknown letter {letter!r} in time format {pattern!r}")
        else:
            regex += re.escape(letter) * n
    if not {"y", "M", "d"} <= set(letters) or ("h" in letters) != ("a" in letters):
        raise ValueError(f"time format {pattern!r} needs y, M and d, and h only together with a")

    def part(letter: str) -> Column:
        return F.regexp_extract(text, f"^{regex}$", letters.index(letter) + 1)

    def number(letter: str) -> Column:
        return part(letter).try_cast("int") if letter in letters else F.lit(0)

    hour = number("H")
    if "h" in letters:
        afternoon = F.when(F.upper(part("a")) == "PM", 12).otherwise(0)
        hour = F.when(number("h").between(1, 12), number("h") % 12 + afternoon)
    second = F.when(number("s") <= 59, number("s"))
    return F.when(text.rlike(f"^{regex}$"), F.try_make_timestamp_ntz(number("y"), number("M"), number("d"), hour, number("m"), second))


def parse_interval(c: Column | str, extra_formats: tuple[str, ...] = ()) -> Column:
    """Parse interval text into a naive timestamp, or null when unreadable.

    Outer white space is ignored. Accepted: ``yyyy-MM-dd HH:mm:ss``,
    ``M/d/yyyy h:mm:ss a`` and then the extra formats in their order.
    Impossible dates or times (month 13, hour 24, second 60) give null.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = strip_text(raw)

    def iso(value: Column) -> Column:
        return F.when(value.rlike(_ISO), value.try_cast("timestamp_ntz"))

    # The clock time is read as if it were of a 24-hour clock and then moved by half a day.
    clock = F.regexp_replace(text, _US, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    afternoon = F.when(F.upper(F.right(text, F.lit(2))) == "PM", 12).otherwise(0)
    past_twelve = F.when(text.contains(" 12:"), 12).otherwise(0)
    us = F.when(text.rlike(_US), F.timestamp_add("HOUR", afternoon - past_twelve, clock))
    # Most times need no stripping, so they are tried as they are first.
    return F.coalesce(iso(raw), us, iso(text), *(parse_pattern(text, p) for p in extra_formats))


def format_timestamp(c: Column | str) -> Column:
    """Render a naive timestamp as ``yyyy-MM-dd HH:mm:ss``; fractions are cut, null stays null."""
    ts = F.col(c) if isinstance(c, str) else c
    # Naive times of four-digit years read like this as text already, but for their fraction.
    return F.when(F.year(ts).between(0, 9999), F.substr(ts.cast("string"), F.lit(1), F.lit(19))).when(
        ts.isNotNull(),
        F.format_string(
            "%04d-%02d-%02d %02d:%02d:%02d",
            F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts),
        ),
    )


def wall_clock(instant: Column | str, offset_hours: int = 0) -> Column:
    """Wall-clock time (naive) of an instant at a fixed UTC offset, without daylight saving."""
    ts = F.col(instant) if isinstance(instant, str) else instant
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def truncate_to_second(c: Column | str) -> Column:
    """Cut a naive timestamp to whole seconds (rebuilt from its fields, no zone involved)."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def hour_start(c: Column | str) -> Column:
    """The start of a naive timestamp's hour."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_literal(dt) -> Column:
    """A naive timestamp literal that no session time zone can shift (fractions kept)."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")

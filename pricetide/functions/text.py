"""Text column expressions: stripping, match keys, title case, battery flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the Unicode white-space characters (tab,
# line breaks, space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space) plus the file, group, record and unit separators 0x1c-0x1f.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def resource_key(c: Column | str) -> Column:
    """Match key of a resource name: upper case, every white-space character removed.

    Punctuation and digits stay; a null name gives empty text.
    """
    return F.translate(F.upper(F.coalesce(_col(c), F.lit(""))), WHITE_SPACE_CHARS, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Any non-letter (digit, underscore, hyphen, space) ends a run, so ``bess_unit``
    becomes ``Bess_Unit`` and ``RU`` becomes ``Ru``. Null stays null.
    """
    # initcap starts words only after a space, so a space is put after every non-letter,
    # the text is capitalised, and each such space is taken out again.
    text = _col(c)
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    # With only spaces, underscores and hyphens between plain letters, fixed replacements do the same, faster.
    space, joints = F.lit(" "), [F.lit("_"), F.lit("-")]
    plain = text
    for joint in joints:
        plain = F.replace(plain, joint, F.concat(joint, space))
    plain = F.initcap(plain)
    for joint in reversed(joints):
        plain = F.replace(plain, F.concat(joint, space), joint)
    return F.when(text.rlike(r"^[A-Za-z _-]*\z"), plain).otherwise(general)


def battery_flag(c: Column | str) -> Column:
    """True when the name contains ``_BAT`` in any case; null names are false."""
    return F.coalesce(F.upper(_col(c)).contains("_BAT"), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for null text or text that is empty after stripping."""
    return F.coalesce(strip_text(c) == F.lit(""), F.lit(True))

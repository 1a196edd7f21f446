"""Text clean-up for dimension values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from dimension values: the Unicode White_Space characters
# (tab to carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space) and the ASCII separator controls.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
    + "\x1c\x1d\x1e\x1f"
)


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space, including tabs and Unicode spaces.

    ``btrim`` with a fixed character set: no regular expression per row.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_lower(c: Column | str) -> Column:
    return F.lower(strip_space(c))


def clean_upper(c: Column | str) -> Column:
    return F.upper(strip_space(c))


def contains_ignore_case(c: Column | str, text: str) -> Column:
    """Literal, case-insensitive substring test; ``%`` and ``_`` are ordinary characters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.instr(F.lower(col), text.lower()) > 0

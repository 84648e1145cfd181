"""Text normalisation columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, in order: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + [0x20, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; case and inner text are kept.

    Spark's one-argument ``trim`` only removes the ASCII space, so tabs and
    ideographic spaces would survive it; trimming an explicit character set
    stays a simple scan from both ends.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def fill_blank(col: Column | str, sentinel: str) -> Column:
    """Strip ``col`` and replace null or empty text with ``sentinel``."""
    stripped = strip_unicode(col)
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit(sentinel))

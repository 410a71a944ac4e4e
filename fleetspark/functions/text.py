"""Text normalisation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (tabs and Unicode spaces too).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A split point in front of every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def strip_whitespace(col: Column) -> Column:
    """Remove white space at both ends; ``trim`` only removes the space
    character, this removes tabs, newlines and Unicode spaces as well."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Strip, then upper-case every letter that starts the text or follows a
    non-letter and lower-case every other letter (``off-road`` becomes
    ``Off-Road``, ``o'neil 4x4`` becomes ``O'Neil 4X4``). ``initcap`` only
    restarts after spaces, so it cannot be used. Null stays null."""
    pieces = F.split(F.lower(strip_whitespace(col)), _WORD_START)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capped, "")

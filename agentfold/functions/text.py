"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Spark's trim only removes the space character).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_label(c: Column) -> Column:
    """Trimmed, lower-cased text; blank becomes NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s != "", s)

"""Text checks and normalisation used by validation and party matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"^[0-9]+\z")


def normalized_name(c: Column | str) -> Column:
    """Unicode lower case, outer white space removed, inner runs of white space (any
    Unicode white space, such as a no-break space) made one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))

"""Drug name normalisation.

Names are typed by hand: mixed case, surrounding spaces, tabs and
non-breaking spaces occur. The normalised key trims every kind of white space
(Unicode included) from both ends, keeps inner white space, and lower-cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space, Unicode-aware (tabs, no-break spaces, ...).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Characters allowed in a published view name; anything else becomes "_".
UNSAFE_NAME_CHARS = r"[^A-Za-z0-9_]"


def normalise_key(c: Column | str) -> Column:
    """Trimmed, lower-cased drug key; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col.cast(T.StringType()), EDGE_SPACE, ""))


def view_name(c: Column | str, suffix: str = "_base_visit") -> Column:
    """Name under which a cohort of drug key ``c`` is published."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.regexp_replace(col, UNSAFE_NAME_CHARS, "_"), F.lit(suffix))

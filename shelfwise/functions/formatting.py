"""Column expressions for displaying scores and result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(col) -> Column:
    """Round half up to one decimal (Spark's ``round`` rounds half up)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 1)


def score_text(col) -> Column:
    """A score as text with exactly one digit after a point (``5.3``, ``10.0``).

    ``format_string`` formats in a fixed locale, so there is never a decimal
    comma or digit grouping.
    """
    return F.format_string("%.1f", one_decimal(col))


def numbered_line(rank_col: str, name_col: str) -> Column:
    """``' 1: name'``: the rank right-aligned in two characters, a colon, a space, the name.

    A null name renders as an empty name; ranks above 99 widen the field.
    """
    return F.format_string("%2d: %s", F.col(rank_col), F.coalesce(F.col(name_col), F.lit("")))

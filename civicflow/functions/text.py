"""Text forms of values used in incident descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(x: Column) -> Column:
    """A number as short text: integral values without decimals (301),
    others in shortest decimal form (300.5)."""
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(integral, x.cast("bigint").cast("string")).otherwise(
        x.cast("string")
    )


def id_text(x: Column) -> Column:
    """An identifier as printed in descriptions; a missing id prints None."""
    return F.coalesce(x, F.lit("None"))

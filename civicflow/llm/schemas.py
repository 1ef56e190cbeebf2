"""Schemas of what tasks return."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(df: DataFrame, **columns: str) -> StructType:
    """The columns of ``df`` and then new ones, given by name and SQL type."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return StructType([*df.schema.fields, *new.fields])


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

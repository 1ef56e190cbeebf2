"""Sets of 64-bit hashes as bitmaps of a fixed size, to leave out early what
can't matter. A bitmap never misses a member; the fuller it is, the more others
it lets through, which the exact steps behind it then remove."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB

_PART = 1 << 15  # bits of one of Spark's bitmaps


def _slot(column: str, bits: int) -> Column:
    return (F.pmod(column, F.lit(bits)) + 1).alias("slot")  # Spark's bitmaps number from 1


def _parts(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """4 KB for each of at most ``bits`` / 32768 parts."""
    return (
        hashes.select(_slot(column, bits))
        .groupBy(F.expr("bitmap_bucket_number(slot)").alias("part"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    )


def bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of a column of hashes, ``bits`` / 8 bytes however many there are."""
    out = np.zeros((bits // _PART, _PART // 8), np.uint8)
    for part in _parts(hashes, column, bits).collect():
        out[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return out.ravel()


def let_through(rows: DataFrame, hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """The ``rows`` whose hash the bitmap of ``hashes`` lets through. The bitmap is
    broadcast, so the rows stay where they are."""
    place = F.expr("bitmap_bit_position(slot)")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.expr("bitmap_bucket_number(slot)") == F.col("part")
    found = rows.select("*", _slot(column, bits)).join(F.broadcast(_parts(hashes, column, bits)), held)
    return found.where(F.call_function("getbit", byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of these hashes the bitmap lets through."""
    slot = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)

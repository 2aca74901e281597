"""Exact integer sets stored as bitmaps: one row per *block* of 64 consecutive integers, one bit per member.

Day numbers and sequential IDs are dense, so grouping and joining on blocks processes far fewer rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

_OFFSET_BITS = 6
BLOCK_SIZE = 1 << _OFFSET_BITS


def block_index(number: ColumnOrName) -> Column:
    """Return the index of the block containing `number`, or null for null input."""
    return F.shiftright(number, _OFFSET_BITS)


def bit_mask(number: ColumnOrName) -> Column:
    """Return the single-bit mask for `number` within its block. Combine masks with `bit_or`."""
    offset = as_column(number).bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), offset)


def bitmap_contains(bitmap: ColumnOrName, number: ColumnOrName) -> Column:
    """Check whether the bit for `number` is set. `bitmap` must belong to that number's block."""
    return as_column(bitmap).bitwiseAND(bit_mask(number)) != 0


def highest_set_bit(bitmap: ColumnOrName) -> Column:
    """Return the offset of the highest set bit within the block. `bitmap` must be non-zero or null."""
    return F.length(F.bin(bitmap)) - 1


def lowest_set_bit(bitmap: ColumnOrName) -> Column:
    """Return the offset of the lowest set bit within the block. `bitmap` must be non-zero or null."""
    return F.length(F.substring_index(F.bin(bitmap), "1", -1))

"""Exact sets of bigint ids, stored as bitmaps with one 64-bit word per row.

Feed ids are nearly consecutive, so bit packing shrinks a set by up to 64x before it is shuffled or
stored. Sparse ids take one row each, the same as without packing.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_ids(df: DataFrame, id_column: str, *keys: str) -> DataFrame:
    """Pack ids into a ``Bits`` bitmap per ``keys`` and ``Word``, with the row count in ``Rows``."""
    grouped = df.groupBy(*keys, _word_index(id_column).alias("Word"))
    return grouped.agg(
        F.bit_or(_bit_mask(id_column)).alias("Bits"), F.count("*").alias("Rows")
    )


def count_ids(df: DataFrame, id_column: str, *keys: str) -> DataFrame:
    """Return the row count (``Rows``) and exact distinct id count (``Ids``) per ``keys``."""
    grouped = pack_ids(df, id_column, *keys).groupBy(*keys)
    return grouped.agg(
        F.sum("Rows").alias("Rows"), F.sum(F.bit_count("Bits")).alias("Ids")
    )


def with_adjacent_ids(packed: DataFrame, step: Literal[-1, 1], *keys: str) -> DataFrame:
    """Extend a packed set with ``id + step`` for each id it contains.

    The result may have two rows for the same word, which does not affect :func:`is_in_packed_set`.
    """
    shift_left = "shiftleft"
    shift_right = "shiftrightunsigned"
    shift, carry_shift = (
        (shift_left, shift_right) if step == 1 else (shift_right, shift_left)
    )
    current_word = f"Word, Bits | {shift}(Bits, 1)"
    carry_word = f"Word + {step}, {carry_shift}(Bits, 63)"
    words = packed.selectExpr(
        *keys, f"stack(2, {current_word}, {carry_word}) AS (Word, Bits)"
    )
    return words.where(F.col("Bits") != 0)


def word_id_bounds() -> tuple[Column, Column]:
    """Return the inclusive bounds of the id range covered by a packed row."""
    return F.col("Word") * 64, F.col("Word") * 64 + 63


def is_in_packed_set(id_column: str) -> Column:
    """Build the membership condition for a semi or anti join against :func:`pack_ids` output."""
    has_bit = F.col("Bits").bitwiseAND(_bit_mask(id_column)) != 0
    return (F.col("Word") == _word_index(id_column)) & has_bit


def _word_index(id_column: str) -> Column:
    return F.expr(f"shiftright({id_column}, 6)")


def _bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_column} & 63))")

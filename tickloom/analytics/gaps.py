"""Sequence gap detection for tick IDs received from a lossy feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.id_sets import pack_ids
from tickloom.operators.ordered import OrderedGroups, running_last
from tickloom.scratch import materialize


def find_missing_id_ranges(receipts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing IDs within each session's inclusive ID bounds.

    Bounds absent from ``sessions`` default to the lowest or highest received ID. Missing IDs are
    never enumerated: received IDs are packed into ranges, and gaps are found between those ranges.
    """
    first_id = F.col("FirstTickId")
    last_id = F.col("LastTickId")
    bounds = sessions.select("SessionId", first_id, last_id)
    received = (
        materialize(_get_received_id_ranges(receipts))
        .join(bounds, "SessionId", "left")
        .withColumns(
            {"Low": F.greatest("Low", first_id), "High": F.least("High", last_id)}
        )
        .where(F.col("Low") <= F.col("High"))
        .withColumns(
            {"ToTickId": F.try_subtract("Low", F.lit(1)), "IsEnd": F.lit(False)}
        )
    )
    end_markers = bounds.withColumns(
        {"Low": F.lit(0), "ToTickId": last_id, "IsEnd": F.lit(True)}
    )
    ranges = (
        OrderedGroups.of(
            received.unionByName(end_markers, True), ["SessionId"], ["IsEnd", "Low"]
        )
        .running({"Reached": running_last(F.col("High"))}, inclusive=False)
        .rows
    )
    gap_start = F.when(F.isnull("Reached"), first_id).otherwise(
        F.try_add("Reached", F.lit(1))
    )
    gap_size = F.try_add(F.try_subtract("ToTickId", gap_start), F.lit(1))
    return ranges.where(gap_start <= F.col("ToTickId")).select(
        "SessionId",
        gap_start.alias("FromTickId"),
        "ToTickId",
        gap_size.alias("MissingCount"),
    )


def _get_received_id_ranges(receipts: DataFrame) -> DataFrame:
    """Return ranges of consecutive IDs from ``Low`` to ``High``, split at every multiple of 64."""

    def get_boundary_ids(shifted_bits: Column) -> Column:
        mask = F.col("Bits").bitwiseAND(F.bitwise_not(shifted_bits))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(mask, pos) == 1
        )
        return F.transform(positions, lambda pos: F.col("Word") * 64 + pos)

    starts = get_boundary_ids(F.shiftleft("Bits", 1))
    ends = get_boundary_ids(F.shiftrightunsigned("Bits", 1))
    bitmaps = pack_ids(receipts, "TickId", "SessionId")
    return bitmaps.select(
        "SessionId", F.inline(F.arrays_zip(starts, ends)).alias("Low", "High")
    )

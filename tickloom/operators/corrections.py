"""Build and resolve tick versions from original feed records and correction notices.

``Version`` is a struct ordered by precedence, so its maximum is the effective version: the latest
``IssuedAt``, with ties broken by the highest ``CorrectionId``. Both are null in the original
version, which sorts first. Arrival order and duplicates therefore do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.measures import MEASURES

CORRECTABLE_COLUMNS = ("Symbol", "SaleDateTime", *MEASURES)


def original_versions(ticks: DataFrame) -> DataFrame:
    """Return the ``TickId`` and uncorrected ``Version`` of each tick."""
    null_issued_at = F.lit(None).cast("timestamp_ntz")
    null_correction_id = F.lit(None).cast("long")
    return ticks.select(
        "TickId", _version_struct(null_issued_at, null_correction_id, F.lit(False))
    )


def corrected_versions(corrections: DataFrame) -> DataFrame:
    """Return ``TickId`` and ``Version`` for each amendment or cancellation, ignoring other kinds."""
    kind = F.col("Kind")
    version = _version_struct(
        F.col("IssuedAt"), F.col("CorrectionId"), kind == "CANCEL"
    )
    return corrections.where(kind.isin("AMEND", "CANCEL")).select("TickId", version)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest version of each corrected ``TickId``."""
    return get_effective_versions(corrected_versions(corrections))


def get_effective_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the highest-precedence ``Version`` per ``TickId`` and any additional ``keys``."""
    return versions.groupBy("TickId", *keys).agg(F.max("Version").alias("Version"))


def _version_struct(
    issued_at: Column, correction_id: Column, cancelled: Column
) -> Column:
    return F.struct(
        issued_at.alias("IssuedAt"),
        correction_id.alias("CorrectionId"),
        cancelled.alias("Cancelled"),
        *CORRECTABLE_COLUMNS,
    ).alias("Version")

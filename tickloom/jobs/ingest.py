"""Ingestion jobs that convert and store raw ticks without aggregating them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tickloom.analytics.quality import with_verdict
from tickloom.filesystem import require_no_path_overlap
from tickloom.functions.measures import MEASURES
from tickloom.functions.times import MICROSECOND, UTC, epoch_to_date
from tickloom.operators.decode import decode_sale_time, local_micros
from tickloom.sinks.csv import write_csv
from tickloom.sinks.parquet import write_parquet
from tickloom.sources.csv import read_csv


def archive_ticks(ticks: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with a Parquet archive partitioned by UTC ``TradeDate``.

    ``SaleDateTime`` is stored as a timestamp with microsecond precision. Returns the archive.
    """
    micros = local_micros(ticks)
    time_columns = {
        "SaleDateTime": F.timestamp_micros(micros),
        "TradeDate": epoch_to_date(micros, MICROSECOND),
    }
    return write_parquet(ticks.withColumns(time_columns), folder, "TradeDate")


def export_ticks(ticks: DataFrame, folder: str, zone: str = UTC) -> DataFrame:
    """Overwrite ``folder`` with the decoded ticks as CSV (nested columns as JSON) and return them."""
    json_columns = {
        field.name: F.to_json(field.name)
        for field in ticks.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    decoded = decode_sale_time(ticks, zone).withColumns(json_columns)
    write_csv(decoded, folder)
    return read_csv(ticks.sparkSession, folder, decoded.schema)


def unify_schemas(sources: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Overwrite ``folder`` with the union of the ticks from all ``sources`` and return it.

    Schema merging cannot reconcile different types, so each source is first normalized to UTC
    wall-clock timestamps and double measures. ``Source`` records each row's source name.
    """
    normalized = [
        decode_sale_time(ticks).select(
            F.lit(name).alias("Source"),
            "Symbol",
            "SaleDateTime",
            *(F.col(measure).cast("double") for measure in MEASURES),
        )
        for name, ticks in sources.items()
    ]
    return write_parquet(reduce(DataFrame.unionByName, normalized), folder)


def quarantine_ticks(
    ticks: DataFrame, accepted_folder: str, quarantine_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid ticks unchanged to one table, and invalid ones with their ``Verdict`` to another.

    Each output takes one scan and no shuffle, which is cheaper than caching the input. Returns the
    accepted and quarantined tables.
    """
    require_no_path_overlap(ticks.sparkSession, [accepted_folder], quarantine_folder)
    validated = with_verdict(ticks)
    is_valid = F.col("Verdict") == "ok"
    accepted = write_parquet(validated.where(is_valid).drop("Verdict"), accepted_folder)
    return accepted, write_parquet(validated.where(~is_valid), quarantine_folder)

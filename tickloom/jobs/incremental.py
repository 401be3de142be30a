"""Incrementally maintain a summary table by symbol, date and hour."""

from pyspark.sql import DataFrame

from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.functions.measures import merge_summary_aggs
from tickloom.sinks.versioned import ChangeId, VersionedTable


def merge_load(ticks: DataFrame, load_name: str, table_path: str) -> bool:
    """Merge raw ticks into the summary, returning False if ``load_name`` was already applied.

    Earlier ticks are not reread, and only the affected date partitions are rewritten. A
    late-arriving tick updates the hour of its sale. Read the summary with :class:`VersionedTable`.
    """
    spark = ticks.sparkSession
    table = VersionedTable(spark, table_path, "TradeDate")
    change_id = ChangeId(load_name)
    if table.has_applied(change_id):
        return False
    table.merge(
        summarize_by_date_and_hour(ticks, "Symbol"), _merge_hourly_summaries, change_id
    )
    return True


def _merge_hourly_summaries(hours: DataFrame) -> DataFrame:
    return hours.groupBy("Symbol", "TradeDate", "HourOfDay").agg(*merge_summary_aggs())

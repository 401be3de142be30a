"""Resumable backfill of the hourly job for every market and date.

A run covers one market on one UTC date and has its own CSV partition. Pending runs are identified
by scanning two columns, then processed in batches of dates, with each batch reading only its own
dates. A run is recorded in the ledger as soon as its batch's files are complete, so after an
interruption it is either skipped or fully recomputed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom import filesystem
from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.functions.times import (
    DAY,
    build_period_pushdown_filter,
    date_to_epoch_nanos,
)
from tickloom.operators.cleaning import trade_date, with_nanosecond_times
from tickloom.scratch import staged
from tickloom.sinks.csv import csv_writer
from tickloom.sources.csv import read_csv
from tickloom.sources.parquet import empty_table

_RUN_KEYS = ["RunMarket", "RunDate"]
_NO_MARKET = "no-market"
_LEDGER_SCHEMA = "RunMarket string, RunDate string, FinishedAt timestamp"
_OUTPUT_SCHEMA = """
    Market string, TradeDate date, HourOfDay int, TotalSaleValue double, TotalQuantity double,
    MaxPrice double, MinPrice double, RunMarket string, RunDate string
"""


def backfill(
    ticks: DataFrame,
    folder: str,
    since: date | None = None,
    before: date | None = None,
    dates_per_step: int = 14,
) -> int:
    """Process the runs that have not succeeded yet and return the number completed.

    ``since`` (inclusive) and ``before`` (exclusive) limit the date range and are pushed down to
    Parquet, so a long history can be split across several invocations. Ticks with a null timestamp
    are treated as later than any date.
    """
    spark = ticks.sparkSession
    ticks = with_nanosecond_times(ticks)
    sale_time = F.col("SaleDateTime")
    if since is not None:
        ticks = ticks.where(
            (sale_time >= date_to_epoch_nanos(since)) | sale_time.isNull()
        )
    if before is not None:
        ticks = ticks.where(sale_time < date_to_epoch_nanos(before))
    runs = _with_run_keys(ticks.select("Market", trade_date()).distinct())
    epoch_day = F.unix_date("TradeDate")
    num_completed = 0
    with staged(
        spark, runs.join(read_completed_runs(spark, folder), _RUN_KEYS, "left_anti")
    ) as pending:
        pending_days = (
            day for (day,) in pending.select(epoch_day).distinct().collect()
        )
        sorted_days = sorted(pending_days, key=lambda day: (day is None, day))
        for start in range(0, len(sorted_days), dates_per_step):
            batch = sorted_days[start : start + dates_per_step]
            batch_runs = pending.where(
                F.when(epoch_day.isNull(), None in batch).otherwise(
                    epoch_day.isin(batch)
                )
            )
            batch_ticks = ticks.where(
                build_period_pushdown_filter("SaleDateTime", batch, DAY)
            )
            hours = _with_run_keys(
                summarize_by_date_and_hour(batch_ticks, "Market").drop("TickCount")
            )
            _write_runs(hours.join(batch_runs, _RUN_KEYS, "left_semi"), folder)
            num_completed += _enter_in_ledger(batch_runs, folder)
    return num_completed


def read_completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger, which has one row per successful run."""
    ledger_path = f"{folder}/ledger"
    if not filesystem.is_folder(spark, ledger_path):
        return empty_table(spark, _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def read_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly summaries of all runs written so far."""
    summaries_path = f"{folder}/summaries"
    if filesystem.is_folder(spark, summaries_path):
        rows = read_csv(spark, summaries_path, _OUTPUT_SCHEMA)
    else:
        rows = empty_table(spark, _OUTPUT_SCHEMA)
    # CSV reads an empty market as null, so use the partition value to distinguish the two.
    market = F.when(F.col("RunMarket") != _NO_MARKET, F.coalesce("Market", F.lit("")))
    return rows.withColumn("Market", market).drop(*_RUN_KEYS)


def _with_run_keys(rows: DataFrame) -> DataFrame:
    """Add the run key columns, derived from ``Market`` and ``TradeDate``."""
    run_date = F.coalesce(F.col("TradeDate").cast("string"), F.lit("no-date"))
    return rows.withColumns(
        {"RunMarket": _market_partition_value(), "RunDate": run_date}
    )


def _write_runs(hours: DataFrame, folder: str) -> None:
    """Overwrite only the partitions of the runs in ``hours``, writing one file per run."""
    # The output is many small files, so use all cores regardless of data volume.
    num_partitions = hours.sparkSession.sparkContext.defaultParallelism
    by_run = hours.repartition(num_partitions, *_RUN_KEYS).sortWithinPartitions(
        *_RUN_KEYS, "HourOfDay"
    )
    writer = csv_writer(by_run).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_RUN_KEYS).csv(f"{folder}/summaries")


def _enter_in_ledger(runs: DataFrame, folder: str) -> int:
    """Record ``runs`` as completed in the ledger and return their count."""
    observation = Observation()
    runs = runs.select(*_RUN_KEYS).observe(observation, F.count("*").alias("Runs"))
    completed_runs = runs.withColumn("FinishedAt", F.current_timestamp())
    completed_runs.write.parquet(f"{folder}/ledger", mode="append")
    return observation.get["Runs"]


def _market_partition_value() -> Column:
    """Return the market's partition value: a simple code unchanged, other text as its SHA-256 hash.

    The feed may send arbitrary text, and file systems differ in name length limits, case
    sensitivity and supported characters.
    """
    market = F.col("Market")
    return (
        F.when(market.isNull(), _NO_MARKET)
        .when(market.rlike(r"\A[A-Z0-9]{1,32}\z"), market)
        .otherwise(F.sha2(market, 256))
    )

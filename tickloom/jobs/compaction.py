"""A date-partitioned archive of raw ticks with frequent appends and periodic compaction.

Plain Parquet cannot replace a partition's files atomically. The partitions to be compacted are
therefore first copied to a journal inside the archive, and Spark then overwrites them from that
copy. If the overwrite is interrupted, the next load or compaction replays it before doing anything
else. The archive supports only one writer at a time.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import filesystem
from tickloom.operators.cleaning import trade_date, with_nanosecond_times
from tickloom.operators.slices import with_boundary_index
from tickloom.sinks.parquet import NULL_DATE_PARTITION

MAX_ROWS_PER_FILE = 1_000_000

_SORT_COLUMNS = ("TradeDate", "Symbol", "SaleDateTime")
# Large partitions are split at sampled boundaries, so leave headroom per file for sampling error.
_TARGET_FILL_RATIO = 0.75
_SAMPLES_PER_FILE = 1_000


def append_load(ticks: DataFrame, archive: str) -> None:
    """Append ticks with all their columns to the archive, partitioned by UTC ``TradeDate``."""
    _recover_interrupted_compactions(ticks.sparkSession, archive)
    dated_ticks = with_nanosecond_times(ticks).select("*", trade_date())
    dated_ticks.write.parquet(archive, mode="append", partitionBy="TradeDate")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read a non-empty archive, adding each tick's source ``FileName``."""
    rows = spark.read.option("mergeSchema", True).parquet(archive)
    return rows.withColumns(
        {
            "TradeDate": F.col("TradeDate").cast("date"),
            "FileName": F.col("_metadata.file_name"),
        }
    )


def compact_archive(
    spark: SparkSession, archive: str, file_rows: int = MAX_ROWS_PER_FILE
) -> int:
    """Rewrite the date partitions that need compaction and return the number rewritten.

    A partition is compact if no file exceeds ``file_rows`` rows, it has a single file or its files
    are half full on average, and their (symbol, time) ranges do not overlap.
    """
    _recover_interrupted_compactions(spark, archive)
    if not filesystem.list_names(spark, archive):
        return 0
    rows = read_archive(spark, archive)
    dates_to_compact = _find_dates_to_compact(rows, file_rows)
    if dates_to_compact:
        journal_root = f"{archive}/_journal"
        with filesystem.temporary_folder(
            spark, journal_root, "run", kept_on_failure=True
        ) as journal:
            _filter_by_dates(rows, dates_to_compact).drop("FileName").write.parquet(
                f"{journal}/rows"
            )
            filesystem.write_text_atomic(spark, f"{journal}/begun", str(file_rows))
            _overwrite_from(spark, journal, archive)
    return len(dates_to_compact)


def _find_dates_to_compact(rows: DataFrame, file_rows: int) -> list[str]:
    """Return the dates whose files are poorly sized or have overlapping sort key ranges.

    Row counts decide most dates; symbols and timestamps are read only for the rest.
    """
    file_count = F.count("*")
    row_count = F.sum("count")
    max_files = F.when(row_count <= file_rows, 1).otherwise(
        F.ceil(2 * row_count / file_rows)
    )
    size_ok = (file_count <= max_files) & (F.max("count") <= file_rows)
    stats = (
        rows.groupBy(_day(), "FileName")
        .count()
        .groupBy("Day")
        .agg(size_ok, file_count)
        .collect()
    )

    sort_key = F.struct("Symbol", "SaleDateTime")
    previous_max = F.lag("Last").over(
        Window.partitionBy("Day").orderBy("First", "Last")
    )
    overlapping = (
        _filter_by_dates(
            rows,
            [day for day, size_ok, file_count in stats if size_ok and file_count > 1],
        )
        .groupBy(_day(), "FileName")
        .agg(F.min(sort_key).alias("First"), F.max(sort_key).alias("Last"))
        .select("Day", (previous_max > F.col("First")).alias("Overlaps"))
        .where("Overlaps")
        .distinct()
    )
    return [day for day, size_ok, _ in stats if not size_ok] + [
        day for day, _ in overlapping.collect()
    ]


def _overwrite_from(spark: SparkSession, journal: str, archive: str) -> None:
    file_rows = int(filesystem.read_text(spark, f"{journal}/begun"))
    rows = spark.read.parquet(f"{journal}/rows")
    writer = (
        _repartition_for_compaction(rows, file_rows)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .write
    )
    writer.options(maxRecordsPerFile=file_rows, partitionOverwriteMode="dynamic")
    writer.parquet(archive, mode="overwrite", partitionBy="TradeDate")
    filesystem.write_text_atomic(spark, f"{journal}/ended", "")


def _repartition_for_compaction(rows: DataFrame, file_rows: int) -> DataFrame:
    """Repartition by date, range-partitioning any date with more than ``file_rows`` rows."""
    target_rows = math.ceil(_TARGET_FILL_RATIO * file_rows)
    day_plans, total_files = [], 0
    for day, row_count in sorted(rows.groupBy(_day()).count().collect()):
        file_count = 1 if row_count <= file_rows else math.ceil(row_count / target_rows)
        day_plans.append(
            {"_day": day, "_files": file_count, "_first_file": total_files}
        )
        total_files += file_count
    plan = rows.sparkSession.createDataFrame(pa.Table.from_pylist(day_plans))

    # Hashing each row's position in the journal breaks ties between rows with the same symbol and
    # timestamp, and keeps the sample deterministic across retries.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("Place")
    keyed = rows.withColumns(
        {"_day": _day(), "_position": F.struct(*_SORT_COLUMNS[1:], tiebreaker)}
    )
    is_sampled = (
        F.col("_position.Place") % max(target_rows // _SAMPLES_PER_FILE, 1) == 0
    )
    sample = keyed.where(is_sampled).select("_day", "_position")
    boundaries = _compute_range_boundaries(
        sample.join(F.broadcast(plan.where("_files > 1")), "_day")
    )

    # The broadcast table holds only one boundary per output file.
    with_plan = keyed.join(F.broadcast(plan.join(boundaries, "_day", "left")), "_day")
    indexed = with_boundary_index(
        with_plan, max(day_plan["_files"] for day_plan in day_plans) - 1
    )
    file_id = (F.col("_first_file") + F.col("_passed")).cast("int")
    temp_columns = [name for name in indexed.columns if name not in rows.columns]
    with_file_id = indexed.withColumn("_file", file_id).drop(*temp_columns)
    return with_file_id.repartitionById(total_files, "_file").drop("_file")


def _compute_range_boundaries(sample: DataFrame) -> DataFrame:
    """Split each ``_day`` into ``_files`` equal ranges and return their upper ``_position`` bounds."""
    day_window = Window.partitionBy("_day")
    file_count = F.col("_files")
    row_number = F.row_number().over(day_window.orderBy("_position"))
    return (
        sample.withColumn(
            "_is_last",
            row_number * file_count % F.count("*").over(day_window) < file_count,
        )
        .where("_is_last")
        .groupBy("_day")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _recover_interrupted_compactions(spark: SparkSession, archive: str) -> None:
    for name in filesystem.list_names(spark, f"{archive}/_journal"):
        journal = f"{archive}/_journal/{name}"
        if filesystem.list_names(spark, journal) == ["begun", "rows"]:
            _overwrite_from(spark, journal, archive)


def _day():
    return F.coalesce(
        F.col("TradeDate").cast("string"), F.lit(NULL_DATE_PARTITION)
    ).alias("Day")


def _filter_by_dates(rows: DataFrame, days: list[str]) -> DataFrame:
    return rows.where(_day().isin(days))

"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import require_no_path_overlap
from tickloom.functions.times import UTC
from tickloom.jobs import backfill, compaction, corrections, incremental, ingest
from tickloom.jobs.hourly import run_hourly_job
from tickloom.operators.decode import preview
from tickloom.plans import REPORTS
from tickloom.sinks.parquet import write_parquet
from tickloom.sinks.versioned import VersionedTable
from tickloom.sources.parquet import scan_parquet, table_paths
from tickloom.streaming.catalog import STREAMING_JOBS

logger = logging.getLogger("tickloom")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# These jobs run unattended, so the Spark UI is disabled unless enabled with --conf.
_SESSION_DEFAULTS = {"spark.ui.enabled": "false"}

# Enough for all 24 hours plus the null hour.
_PREVIEW_ROWS = 25


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by ``argv`` and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with _spark_session(options) as spark:
            options.run(spark, options)
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    return 0


@contextmanager
def _spark_session(options: Options) -> Iterator[SparkSession]:
    """Yield the active session, or a new one that takes its master from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    builder = SparkSession.builder.appName(f"tickloom {options.command}")
    overrides = dict(setting.split("=", 1) for setting in options.conf)
    with builder.config(map=_SESSION_DEFAULTS | overrides).getOrCreate() as spark:
        yield spark


def _read_input(spark: SparkSession, options: Options) -> DataFrame:
    require_no_path_overlap(spark, options.input_path, options.output_path)
    return scan_parquet(spark, *options.input_path)


def _write_or_show(
    result: DataFrame, input_paths: Sequence[str], output_path: str | None
) -> None:
    if output_path:
        require_no_path_overlap(result.sparkSession, input_paths, output_path)
        write_parquet(result, output_path)
    else:
        result.show(_PREVIEW_ROWS)


def _run_hourly(spark: SparkSession, options: Options) -> None:
    """Summarize ticks by hour of day and write the result as CSV."""
    if options.verbose:
        ticks = _read_input(spark, options)
        ticks.printSchema()
        preview(ticks, zone=options.zone).show()
    has_csv_suffix = options.output_path.lower().endswith(".csv")
    is_file = options.layout == "file" if options.layout else has_csv_suffix
    summary = run_hourly_job(
        spark,
        options.input_path,
        options.output_path,
        options.zone,
        single_file=is_file,
    )
    if options.verbose:
        summary.show(_PREVIEW_ROWS)


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Run the hourly job for every market and date that has not been processed yet."""
    ticks = _read_input(spark, options)
    run_count = backfill.backfill(
        ticks, options.output_path, options.since, options.before
    )
    logger.info("completed %d runs", run_count)


def _run_archive(spark: SparkSession, options: Options) -> None:
    """Store ticks as Parquet with microsecond timestamps, partitioned by date."""
    ingest.archive_ticks(_read_input(spark, options), options.output_path)


def _run_append(spark: SparkSession, options: Options) -> None:
    """Append a load of raw ticks to a date-partitioned archive."""
    compaction.append_load(_read_input(spark, options), options.output_path)


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files written by 'append' into fewer, sorted files."""
    logger.info(
        "compacted %d dates",
        compaction.compact_archive(spark, options.path, options.rows),
    )


def _run_export(spark: SparkSession, options: Options) -> None:
    """Export all decoded ticks as CSV."""
    ingest.export_ticks(_read_input(spark, options), options.output_path, options.zone)


def _run_unify(spark: SparkSession, options: Options) -> None:
    """Load inputs with conflicting schemas into one table, labeling each by its path name."""
    require_no_path_overlap(spark, options.input_path, options.output_path)
    sources = {
        PurePosixPath(path).stem: scan_parquet(spark, path)
        for path in options.input_path
    }
    if len(sources) < len(options.input_path):
        raise ValueError("the input paths must end in different names")
    ingest.unify_schemas(sources, options.output_path)


def _run_validate(spark: SparkSession, options: Options) -> None:
    """Split ticks into the tables 'accepted' and 'quarantine'."""
    folder = options.output_path
    ingest.quarantine_ticks(
        _read_input(spark, options), f"{folder}/accepted", f"{folder}/quarantine"
    )


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge a load of ticks into the stored summary per symbol, date and hour."""
    if not incremental.merge_load(
        _read_input(spark, options), options.load, options.output_path
    ):
        logger.info("load %s had been merged before", options.load)


def _run_store(spark: SparkSession, options: Options) -> None:
    """Insert deduplicated ticks into a table that corrections can be merged into."""
    corrections.store_ticks(_read_input(spark, options), options.output_path)


def _run_correct(spark: SparkSession, options: Options) -> None:
    """Merge correction notices into a table created by 'store'."""
    if not corrections.merge_corrections(
        _read_input(spark, options), options.output_path
    ):
        logger.info("the notices brought nothing new")


def _run_publish(spark: SparkSession, options: Options) -> None:
    """Store the summary of the uncorrected ticks by date and hour."""
    corrections.publish_hours(_read_input(spark, options), options.output_path)


def _run_restate(spark: SparkSession, options: Options) -> None:
    """Recompute the hours affected by corrections in a table created by 'publish'."""
    notices = scan_parquet(spark, *options.corrections)
    restated = corrections.restate_hours(
        _read_input(spark, options), notices, options.output_path
    )
    logger.info("restated %d hours", restated.count())


def _run_table(spark: SparkSession, options: Options) -> None:
    """Show or export the current version of a table created by 'merge', 'store' or 'publish'."""
    if corrections.is_tick_table(spark, options.path):
        df = corrections.read_stored_ticks(spark, options.path)
    else:
        df = VersionedTable(spark, options.path).read()
    _write_or_show(df, [options.path], options.output_path)


def _run_obsolete(spark: SparkSession, options: Options) -> None:
    """List the folders of a versioned table that its current version no longer references."""
    subpaths = (
        ("/ticks", "/notices")
        if corrections.is_tick_table(spark, options.path)
        else ("",)
    )
    for subpath in subpaths:
        for folder in VersionedTable(spark, options.path + subpath).obsolete_folders():
            print(folder)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that arrive in INBOX/<feed>."""
    job = STREAMING_JOBS[options.job]
    job.start_on(
        spark, options.inbox, options.job_dir, options.every
    ).awaitTermination()


def _run_stream_result(spark: SparkSession, options: Options) -> None:
    """Show or export the current result of a streaming job."""
    result = STREAMING_JOBS[options.job].read(spark, options.job_dir)
    _write_or_show(result, [options.job_dir], options.output_path)


def _run_report(spark: SparkSession, options: Options) -> None:
    """Show or export a built-in report over a data folder."""
    report = REPORTS[options.name]
    kwargs = {
        name: value for name in ("zone", "cutoff") if (value := getattr(options, name))
    }
    if unsupported := sorted(
        kwargs.keys() - inspect.signature(report).parameters.keys()
    ):
        raise ValueError(f"{options.name} takes no --{unsupported[0]}")
    result = report(spark, options.data_dir, **kwargs)
    _write_or_show(result, table_paths(spark, options.data_dir), options.output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Stock tick jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return command

    _add_batch_commands(add_command)
    _add_stream_and_result_commands(add_command)
    return parser


def _add_batch_commands(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    def add_job(name: str, handler: Command) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--input-path",
            nargs="+",
            required=True,
            help="Parquet files, folders or globs",
        )
        command.add_argument("--output-path", required=True, help="a path or URI")
        return command

    hourly = add_job("hourly", _run_hourly)
    export = add_job("export", _run_export)
    for subparser in (hourly, export):
        subparser.add_argument(
            "--zone", default=UTC, help="an IANA time zone (default: UTC)"
        )
    hourly.add_argument(
        "--layout",
        choices=["file", "folder"],
        help="default: a file if the path ends in .csv",
    )
    hourly.add_argument(
        "--verbose", action="store_true", help="preview the input and the result"
    )
    backfill_cmd = add_job("backfill", _run_backfill)
    backfill_cmd.add_argument(
        "--since", type=date.fromisoformat, help="the first date to work on"
    )
    backfill_cmd.add_argument(
        "--before", type=date.fromisoformat, help="the first date to leave out"
    )
    add_job("archive", _run_archive)
    add_job("append", _run_append)
    compact = add_command("compact", _run_compact)
    compact.add_argument("path", help="the archive's path or URI")
    compact.add_argument(
        "--rows", type=int, default=compaction.MAX_ROWS_PER_FILE, help="limit per file"
    )
    add_job("unify", _run_unify)
    add_job("validate", _run_validate)
    add_job("merge", _run_merge).add_argument(
        "--load", required=True, help="a name for the load, so that it counts only once"
    )
    add_job("store", _run_store)
    add_job("correct", _run_correct)
    add_job("publish", _run_publish)
    add_job("restate", _run_restate).add_argument(
        "--corrections", nargs="+", required=True, help="all correction notices to date"
    )


def _add_stream_and_result_commands(
    add_command: Callable[[str, Command], argparse.ArgumentParser],
) -> None:
    table = add_command("table", _run_table)
    obsolete = add_command("obsolete", _run_obsolete)
    for command in (table, obsolete):
        command.add_argument("path", help="the table's path or URI")

    stream = add_command("stream", _run_stream)
    stream_result = add_command("stream-result", _run_stream_result)
    for command in (stream, stream_result):
        command.add_argument("job", choices=STREAMING_JOBS)
        command.add_argument(
            "--job-dir", required=True, help="the folder for state and results"
        )
    stream.add_argument(
        "--inbox", required=True, help="the folder with one subfolder per feed"
    )
    stream.add_argument(
        "--every", help="a trigger interval; without one, stop when caught up"
    )

    report = add_command("report", _run_report)
    help_lines = (
        f"  {name:31}{inspect.getdoc(fn).splitlines()[0]}"
        for name, fn in REPORTS.items()
    )
    report.epilog = "\n".join(["reports:", *help_lines])
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.add_argument("name", choices=REPORTS, metavar="REPORT")
    report.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet inputs"
    )
    report.add_argument(
        "--zone", help="an IANA time zone, for reports that are on a local clock"
    )
    report.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model's first held-out date"
    )

    for command in (table, stream_result, report):
        command.add_argument(
            "--output-path", help="write Parquet here instead of showing rows"
        )

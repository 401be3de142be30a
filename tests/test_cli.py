"""Tests that each CLI command runs its job and reports success or failure through its exit code."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tickloom
from tests.tables import make_correction, tick, write_file, write_tables
from tickloom.cli import main

TICKS = [
    tick(1, "2024-10-01 09:00", 10.0),
    tick(2, "2024-10-01 09:30", 99.0),
    tick(3, None),
]


@pytest.fixture
def data(tmp_path):
    cancellation = make_correction(1, "CANCEL", "2024-10-02", {"TickId": 2})
    return write_tables(tmp_path / "data", ticks=TICKS, tick_corrections=[cancellation])


@pytest.fixture
def run(spark, data, tmp_path):
    """Return a CLI runner that uses the test Spark session and substitutes ``{data}`` and ``{out}``."""
    return lambda command: main(
        [arg.format(data=data, out=tmp_path) for arg in command.split()]
    )


def values(path, column_name):
    return sorted(pq.read_table(path)[column_name].to_pylist())


def test_subprocess_resolves_bare_output_filename_against_working_directory(
    data, tmp_path
):
    arguments = (
        f"--input-path {data}/ticks.parquet --output-path output.csv --zone Asia/Tokyo"
    )
    subprocess.run(
        [sys.executable, "-m", "tickloom", "hourly", *arguments.split()],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(tickloom.__file__).parents[1])},
        check=True,
        timeout=300,
    )
    lines = (tmp_path / "output.csv").read_text().splitlines()
    assert lines[1:] == [",10.0,1.0,10.0,10.0", "18,109.0,2.0,99.0,10.0"]


def test_failure_returns_exit_code_one_and_logs_error(run, caplog):
    assert (
        run("hourly --input-path {data}/quotes.parquet --output-path {out}/summary")
        == 1
    )
    assert "missing required columns" in caplog.text
    assert run("hourly --input-path {data}/absent --output-path {out}/summary") == 1
    assert run("report hourly_summary --data-dir {data} --output-path {data}") == 1


def test_accepts_output_path_with_glob_characters(run):
    assert (
        run("hourly --input-path {data}/ticks.parquet --output-path {out}/out[1].csv")
        == 0
    )


def test_report_accepts_zone_and_cutoff_only_when_supported(run, tmp_path):
    path_args = "--data-dir {data} --output-path {out}/report"
    assert run(f"report hourly_summary --zone Asia/Tokyo {path_args}") == 0
    assert set(pq.read_table(tmp_path / "report")["HourOfDay"].to_pylist()) == {
        18,
        None,
    }
    assert run(f"report forecast_hourly_quantity --cutoff 2024-10-01 {path_args}") == 0
    assert values(tmp_path / "report", "ActualQuantity") == [2.0]
    assert run(f"report hourly_summary --cutoff 2024-10-01 {path_args}") == 1


def test_layout_is_configurable_and_verbose_prints_input_and_result(
    run, tmp_path, capsys
):
    path_args = "--input-path {data}/ticks.parquet --output-path {out}/summary.csv"
    assert run(f"hourly {path_args} --layout folder --verbose") == 0
    assert (tmp_path / "summary.csv").is_dir()
    stdout = capsys.readouterr().out
    assert "RawTime" in stdout and "TotalSaleValue" in stdout


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "backfill --before 2024-10-02",
            "summaries/RunMarket=M1/RunDate=2024-10-01/*.csv",
        ),
        ("archive", "TradeDate=2024-10-01/*.parquet"),
        ("export", "*.csv"),
        ("unify", "*.parquet"),
        ("validate", "quarantine/*.parquet"),
        ("merge --load monday", "manifests/*.json"),
    ],
)
def test_batch_commands_write_their_outputs(run, tmp_path, command, written):
    assert (
        run(command + " --input-path {data}/ticks.parquet --output-path {out}/result")
        == 0
    )
    assert list((tmp_path / "result").glob(written))


def test_corrects_stored_ticks_and_lists_obsolete_partitions(run, tmp_path, capsys):
    output_args = " --output-path {out}/table"
    assert run("store --input-path {data}/ticks.parquet" + output_args) == 0
    assert (
        run("correct --input-path {data}/tick_corrections.parquet" + output_args) == 0
    )
    assert run("table {out}/table --output-path {out}/copy") == 0
    assert values(tmp_path / "copy", "TickId") == [1, 3]
    next_load_path = write_file(
        tmp_path / "later.parquet", [tick(4, "2024-10-01 10:00")]
    )
    assert run(f"store --input-path {next_load_path}" + output_args) == 0
    assert run("obsolete {out}/table") == 0
    assert capsys.readouterr().out.strip().endswith("Day=2024-10-01")


def test_appended_loads_are_compacted(run, tmp_path):
    for _ in range(2):
        assert (
            run("append --input-path {data}/ticks.parquet --output-path {out}/archive")
            == 0
        )
    assert run("compact {out}/archive") == 0
    (part_file,) = tmp_path.glob("archive/TradeDate=2024-10-01/*.parquet")
    assert pq.ParquetFile(part_file).read()["TickId"].to_pylist() == [1, 1, 2, 2]


def test_published_hours_are_restated(run, tmp_path):
    path_args = "--input-path {data}/ticks.parquet --output-path {out}/table"
    assert run(f"publish {path_args}") == 0
    assert (
        run(f"restate {path_args} --corrections {{data}}/tick_corrections.parquet") == 0
    )
    assert run("table {out}/table --output-path {out}/copy") == 0
    assert values(tmp_path / "copy", "MaxPrice") == [10.0, 10.0]


def test_stream_processes_backlog_and_result_is_exported(run, tmp_path):
    write_file(tmp_path / "inbox" / "ticks" / "first.parquet", TICKS)
    assert run("stream price-board --inbox {out}/inbox --job-dir {out}/job") == 0
    assert (
        run("stream-result price-board --job-dir {out}/job --output-path {out}/board")
        == 0
    )
    assert values(tmp_path / "board", "LastPrice") == [99.0]


def test_report_prints_to_stdout_or_writes_to_output_path(run, tmp_path, capsys):
    assert run("report minute_bars --data-dir {data}") == 0
    assert "2024-10-01 09:30:00" in capsys.readouterr().out
    assert run("report minute_bars --data-dir {data} --output-path {out}/bars") == 0
    assert values(tmp_path / "bars", "ClosePrice") == [10.0, 99.0]

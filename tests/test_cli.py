"""Tests for the CLI, from staging delimited files to querying the data mart."""

import csv

import pytest

from firmledger.cli import all_jobs, main
from firmledger.sources.schemas import SOURCES
from tests.builders import make_register_row, make_finance_row, make_headcount_row
from tests.support import assert_rows_equal


def test_stage_refresh_and_query_end_to_end(spark, tmp_path, capsys):
    rows = [
        make_register_row("07", "2020-1-1", "2020-6-30"),
        make_finance_row("07", 2020, 9),
        make_headcount_row("07", 2020, 3),
    ]
    for source, row in zip(SOURCES, rows):
        with open(tmp_path / f"{source.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, source.columns, delimiter=";")
            writer.writeheader()
            writer.writerow(row)
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    output_path = f"{tmp_path}/result"

    assert main(["stage", f"--files={tmp_path}", warehouse_arg]) == 0
    assert main(["refresh", warehouse_arg, "--run-date=2025-01-01", "--strict"]) == 0
    assert main(["refresh", warehouse_arg, "--run-date=2025-01-01", "--layer=dm"]) == 0
    assert capsys.readouterr().out.count("published") == 13 + 1
    assert (
        main(
            [
                "sql",
                warehouse_arg,
                f"--output={output_path}",
                "TABLE dm_yearly_smb_metrics",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [(2020, 1, "North", "01", 1, 9.0, 0.0, 3)]
    )
    assert main(["unused", warehouse_arg]) == 0
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert "/dm/yearly_smb_metrics/" in unused_path


def test_job_accepts_parameters_as_cli_options(spark, inputs, capsys):
    data_arg = "--data=" + inputs(
        revexp=[make_finance_row("rose", 2020, 1), make_finance_row("rose", 2021, 9)]
    )
    assert (
        main(["run", "revenue_outliers", data_arg, "--factor=2.5", "--min-years=2"])
        == 0
    )
    assert "rose" in capsys.readouterr().out
    assert main(["run", "stream_finance_fact", data_arg, "--files-per-batch=1"]) == 0
    assert "2021" in capsys.readouterr().out


def test_failed_check_returns_exit_code_one(spark, awkward_dir, capsys):
    assert main(["run", "ods_empl", f"--data={awkward_dir}", "--strict"]) == 1
    assert "empl.year" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())

"""Tests for loading delimited files. The malformed files and edge-case values are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from firmledger import plans
from firmledger.errors import BadHeaderError
from firmledger.plans.staging import stage_folders, get_staging_table
from firmledger.runtime import create_local_df
from firmledger.sources.folders import read_csv_folder, write_csv_folder
from firmledger.sources.schemas import FINANCE, HEADCOUNT, SOURCES
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

HEADER = "tin;year;employees_count"


def write_files(folder, *contents: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(contents):
        (folder / f"file {index}.csv").write_bytes(content.encode())
    return str(folder)


def make_file_lines(file_id: int, source_name: str, *lines: str) -> list[dict]:
    metadata = {"file_id": file_id, "source_name": source_name}
    return [
        metadata | {"line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        *EDGE_CASE_TEXTS,
        None,
        "007",
        "\t",
        '""',
        '\\"',
        "\n",
        "\r",
        "\ufeff",
        "й" * 70_000,
        HEADER,
    ]
    rows = [(first, "x", last) for first in values for last in values] + [
        (None, None, None)
    ]
    write_csv_folder(
        create_local_df(spark, rows, HEADCOUNT.raw_schema), str(tmp_path / "empl")
    )
    expected = [
        [None if value in ("", "NuLl") else value for value in row] for row in rows
    ]
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path / "empl"), HEADCOUNT), expected
    )


@pytest.mark.parametrize(
    "split, ending", [("4k", "\n"), ("4k", "\r\n"), ("128m", "\n")]
)
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, settings, split, ending):
    settings({"spark.sql.files.maxPartitionBytes": split})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Map raw fields to parsed values. Some look like whole records or the end of a quoted value.
    fields = {'" a;""b""\r"': ' a;"b"\r', '"x\n1;2;3\r\n\n"': "x\n1;2;3\r\n\n"}
    fields |= {
        '5"': '5"',
        "\\": "\\",
        '"\n"': "\n",
        '";\n;"': ";\n;",
        '"""\n"""': '"\n"',
    }
    rng = random.Random(1)
    raw_records = [rng.choices(list(fields), k=3) for _ in range(2000)]
    multi_block_value = "1;2;3\n" * 3000
    fields[f'"{multi_block_value}"'] = multi_block_value
    raw_records[700][1] = f'"{multi_block_value}"'
    folder = write_files(
        tmp_path, ending.join([HEADER, "", *map(";".join, raw_records), ""])
    )
    rows = (
        read_csv_folder(spark, folder, HEADCOUNT)
        .select("*", spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [row[:3] for row in rows], [map(fields.get, record) for record in raw_records]
    )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 500


@pytest.mark.parametrize("split", ["4k", "128m"])
@pytest.mark.parametrize(
    "record, reason",
    [("   ", "field_count"), ('"a"b;;', "bad_quoting"), ('1;2;"3', "bad_quoting")],
)
def test_rejects_malformed_record_at_any_split_size(
    spark, tmp_path, settings, split, record, reason
):
    settings({"spark.sql.files.maxPartitionBytes": split})
    valid_csv = "1;2020;5\n" * 1000
    folder = write_files(tmp_path, f"{HEADER}\n{valid_csv}{record}\n{valid_csv}")
    with pytest.raises(Exception, match=f"{reason} in record 1002 of .*0.csv"):
        read_csv_folder(spark, folder, HEADCOUNT).collect()


@pytest.mark.parametrize("split", ["4k", "128m"])
def test_error_reports_record_number_not_line_number(spark, tmp_path, settings, split):
    settings({"spark.sql.files.maxPartitionBytes": split})
    valid_csv = ("1;2020;5\n" * 4 + '"a\n1;2;3\nb";2020;5\n') * 300
    folder = write_files(
        tmp_path, f"{HEADER}\n{valid_csv}1;2020;5\n1;2020\n{valid_csv}"
    )
    with pytest.raises(Exception, match="field_count in record 1503 of .*0.csv"):
        read_csv_folder(spark, folder, HEADCOUNT).collect()


def test_handles_null_duplicate_and_empty_records_without_broadcast(
    spark, tmp_path, many_tasks
):
    long_column_name = '"' + "a note\n" * 2500 + '"'
    folder = write_files(
        tmp_path,
        f"{HEADER}\n" + ';;\n\n1;2020;5\n1;2020;5\n"\n\n";null;""\n' * 400,
        f"{long_column_name};{HEADER}\n;2;2021;6",
    )
    repeated_rows = [
        (None, None, None),
        ("1", "2020", "5"),
        ("1", "2020", "5"),
        ("\n\n", None, None),
    ]
    assert_rows_equal(
        read_csv_folder(spark, folder, HEADCOUNT),
        [*repeated_rows * 400, ("2", "2021", "6")],
    )


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    folder = write_files(
        tmp_path,
        f"{HEADER}\n01;2020;1\n",
        '\ufeff"employees_count";note;year;tin\n2;"a;\nb";2021;02',
        f"{HEADER}\r\n03;2022;NULL\r\n",
        f"{HEADER}\n",
        "",
    )
    expected = [("01", "2020", "1"), ("02", "2021", "2"), ("03", "2022", None)]
    assert_rows_equal(read_csv_folder(spark, folder, HEADCOUNT), expected)


@pytest.mark.parametrize(
    "first_line", ["tin;year", f"{HEADER};tin", HEADER.upper(), "1;2020;5"]
)
def test_rejects_file_with_invalid_header(spark, tmp_path, first_line):
    folder = write_files(tmp_path, f"{HEADER}\n", f"{first_line}\n{HEADER}\n")
    with pytest.raises(BadHeaderError, match="1.csv"):
        read_csv_folder(spark, folder, HEADCOUNT)


def test_malformed_record_leaves_all_staging_tables_unchanged(warehouse, tmp_path):
    for source in SOURCES:
        write_files(tmp_path / source.name, ";".join(source.columns))
    stage_folders(warehouse, str(tmp_path))
    write_files(tmp_path / "revexp", "tin;year;revenue;expenditure\n1;2020;5;4\n")
    write_files(tmp_path / "empl", f"{HEADER}\n1;2020\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        stage_folders(warehouse, str(tmp_path))
    assert get_staging_table(warehouse, FINANCE).read().isEmpty()


def test_load_overwrites_its_tables_and_only_its_quarantine_partitions(
    spark, warehouse, inputs
):
    first_load = make_file_lines(
        1, "empl", HEADER, "1;2020;5", '"1;2020;5'
    ) + make_file_lines(2, "smb", "tin")
    plans.stage_smb(spark, inputs(file_lines=first_load), warehouse.root)
    plans.stage_yearly_figures(spark, inputs(file_lines=first_load), warehouse.root)
    second_load = make_file_lines(
        3, "empl", "year;tin;employees_count", '2021;" 0""2";null', "2021;3"
    )
    plans.stage_yearly_figures(spark, inputs(file_lines=second_load), warehouse.root)
    assert_rows_equal(
        get_staging_table(warehouse, HEADCOUNT).read(), [(3, 2, ' 0"2', "2021", None)]
    )
    assert_rows_equal(
        warehouse.table("quarantine", "file_lines").read(),
        [(2, 1, "smb", "bad_header", "tin"), (3, 3, "empl", "field_count", "2021;3")],
    )

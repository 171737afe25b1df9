"""Tests for reading CSV files and writing accepted and rejected rows. All input lines are synthetic."""

import re
from pathlib import Path

import pytest
from fitloom.operators.validation import InvalidInputError
from fitloom.plans import intake, preparation
from fitloom.runtime import create_local_df
from fitloom.sources.csv_files import read_csv, read_csv_lines
from fitloom.sources.datasets import AUTO_MPG, CSV_LINES, TRAINING_INPUTS, TWEETS
from fitloom.sources.tables import read_table
from tests import awkward_tables
from tests.support import assert_rows, run_sql, session_settings

FUEL_HEADER = ",".join(AUTO_MPG.csv_header)


def write_files(directory: Path, contents: dict[str, list[str]]) -> str:
    directory.mkdir()
    for name, lines in contents.items():
        (directory / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


def create_fuel_lines(spark, file_id, lines):
    rows = [
        (file_id, line_no, "auto_mpg", line)
        for line_no, line in enumerate([FUEL_HEADER, *lines], start=1)
    ]
    return create_local_df(spark, rows, CSV_LINES.schema)


def test_csv_columns_are_read_by_position_as_strings(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["X,Y,Z", '7,1,"Hi, there"', "8,,", "n/a,0,no id"]}
    )
    df = read_csv(spark, input_dir, TWEETS)
    assert dict(df.dtypes) == TWEETS.columns | {"broken_line": "string"}
    rows_by_text = {row.tweet: row for row in df.collect()}
    assert rows_by_text["Hi, there"] == (7, "1", "Hi, there", None, None, None)
    assert rows_by_text[None] == (8, None, None, None, None, None)
    assert rows_by_text["no id"].tweet_id is not None


@pytest.mark.parametrize("block_bytes", [300, 2**27])
def test_record_and_line_numbers_are_independent_of_partition_size(
    spark, tmp_path, block_bytes
):
    records = [f"20,4,100,90,2000,15,70,car {number}" for number in range(1, 101)]
    contents = {
        "a.csv": [FUEL_HEADER, *records[:70]],
        "b.csv": [FUEL_HEADER],
        "c.csv": [FUEL_HEADER, *records[70:]],
    }
    input_dir = write_files(tmp_path / "in", contents)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records_df = read_csv(spark, input_dir, AUTO_MPG).select("car_id", "car_name")
        assert_rows(records_df, [(number, f"car {number}") for number in range(1, 101)])
        lines_df = read_csv_lines(spark, input_dir, AUTO_MPG)
        expected = [
            entry for lines in contents.values() for entry in enumerate(lines, start=1)
        ]
        assert_rows(lines_df.select("line_no", "line_text"), expected)
        assert lines_df.select("file_id").distinct().count() == 3


def test_queries_accept_csv_directory_in_place_of_table(spark, tmp_path):
    write_files(
        tmp_path / "tweets.csv", {"a.csv": ["A,B,C", "1,10,Fine", "", '2,0,"torn']}
    )
    lines_df = intake.csv_read_tweets(spark, str(tmp_path)).drop("file_id")
    assert_rows(lines_df, [(2, False, "1", "10", "Fine"), (4, True, None, None, None)])
    assert_rows(preparation.tweets_clean(spark, str(tmp_path)), [(1, 1.0, "Fine")])


@pytest.mark.parametrize("block_bytes", [100, 2**27])
def test_header_report_detects_swapped_columns(spark, tmp_path, block_bytes):
    headers = {
        "a.csv": "\ufeffTWEET_ID,SENTIMENT,TWEET",
        "b.csv": "TWEET_ID,TWEET,SENTIMENT",
    }
    write_files(
        tmp_path / "tweets.csv",
        {name: [header] + ["1,0,fine"] * 50 for name, header in headers.items()},
    )
    write_files(tmp_path / "auto_mpg.csv", {"a.csv": [FUEL_HEADER]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = intake.csv_header_report(spark, str(tmp_path)).collect()
    assert len(rows) == 3 + 3 + 8
    expected_mismatches = [
        (2, "tweets", "SENTIMENT", "TWEET", "differs"),
        (3, "tweets", "TWEET", "SENTIMENT", "differs"),
    ]
    assert_rows(
        [row[1:] for row in rows if row.verdict != "match"], expected_mismatches
    )
    file_ids = {
        row.file_id for row in intake.csv_read_tweets(spark, str(tmp_path)).collect()
    }
    assert {row.file_id for row in rows if row.dataset == "tweets"} == file_ids


def test_load_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = intake.csv_load_mpg(spark, awkward_dir, str(tmp_path)).collect()
    initial_files = sorted(tmp_path.rglob("*.parquet"))
    assert_rows(intake.csv_load_mpg(spark, awkward_dir, str(tmp_path)), initial_rows)
    assert sorted(tmp_path.rglob("*.parquet")) == initial_files


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    lines = ["20,4,100,90,2000,15,70,same text", "bad"]
    intake.load_lines(create_fuel_lines(spark, 1, lines), AUTO_MPG, str(tmp_path))
    table = intake.load_lines(
        create_fuel_lines(spark, 1, lines).union(create_fuel_lines(spark, 2, lines)),
        AUTO_MPG,
        str(tmp_path),
    )
    assert_rows(table.accepted().select("file_id", "line_no"), [(1, 2), (2, 2)])
    assert_rows(table.rejected().select("file_id", "line_no"), [(1, 3), (2, 3)])


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    intake.input_quarantine(spark, awkward_dir, str(tmp_path))
    for dataset in TRAINING_INPUTS:
        accepted_df = spark.read.parquet(f"{tmp_path}/{dataset.name}/outcome=accepted")
        rejected_df = spark.read.parquet(f"{tmp_path}/{dataset.name}/outcome=rejected")
        assert rejected_df.where("reason IS NULL").isEmpty()
        combined_df = accepted_df.union(rejected_df).select(*dataset.columns)
        assert_rows(combined_df, read_table(spark, awkward_dir, dataset).collect())


def test_strict_validation_error_includes_table_column_and_value(spark, tmp_path):
    valid_row = (1, "20", "4", "100", "?", "2000", "15", "70", "")
    tables = {
        "tweets": [(1, "", "", None, None)],
        "auto_specs": [],
        "auto_mpg": [valid_row],
    }
    report = intake.input_validate(
        spark, awkward_tables.write(tmp_path, tables), strict=True
    )
    assert all(row.passed for row in report.collect())

    tables["auto_mpg"].append((2, "20", "4", "100", "90", "heavy", "15", "70", "x"))
    with pytest.raises(
        InvalidInputError, match=r"auto_mpg\.weight is malformed .* 'heavy'"
    ):
        intake.input_validate(
            spark, awkward_tables.write(tmp_path, tables), strict=True
        )

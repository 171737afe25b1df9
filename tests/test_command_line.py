"""Tests for the ``list`` and ``query`` CLI commands. The three job commands are covered by the job tests."""

import pytest

from fitloom import catalog, cli
from fitloom.operators.validation import InvalidInputError
from fitloom.plans import monitoring_sql
from fitloom.streaming import results_sql
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in lines] == list(catalog.QUERIES)
    assert all(description.endswith(".") for _, description in lines)


def test_query_prints_result_or_writes_parquet(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", "score_accuracy", awkward_dir])
    assert "one-sided" in capsys.readouterr().out
    cli.main(
        ["query", "score_accuracy", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_dir,
        monitoring_sql.ACCURACY,
    )


def test_streaming_query_resumes_from_checkpoint(spark, awkward_dir, tmp_path):
    for output in (str(tmp_path / "first"), str(tmp_path / "second")):
        cli.main(
            [
                "query",
                "stream_ridge_refit",
                awkward_dir,
                "--folder",
                str(tmp_path / "job"),
                "--output",
                output,
            ]
        )
        assert_matches_sql(
            spark.read.parquet(output), awkward_dir, results_sql.REFITTED_MODEL
        )
    assert len(list((tmp_path / "job/models").glob("0*"))) == 1


def test_stateless_query_rejects_folder_option(tmp_path):
    with pytest.raises(SystemExit, match="takes no --folder"):
        cli.main(["query", "score_accuracy", str(tmp_path), "--folder", str(tmp_path)])


def test_strict_option_raises_on_invalid_input(spark, awkward_dir):
    with pytest.raises(InvalidInputError, match=r"tweets\.(sentiment|tweet) is null"):
        cli.main(["query", "input_validate", awkward_dir, "--strict"])


def test_accepts_query_specific_options(spark, awkward_dir, tmp_path):
    options = [
        "--seeds",
        "0",
        "7",
        "--train-percent",
        "50",
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(["query", "ridge_repeated_splits", awkward_dir, *options])
    keys = brute_force.load_fuel_tests(awkward_dir)["car_id"]
    expected = [
        (seed, sum(brute_force.percentile(f"{seed}:{key}") < 50 for key in keys))
        for seed in (0, 7)
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).select("seed", "n_train"), expected
    )

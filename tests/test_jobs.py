"""End-to-end tests for the jobs, including their reports and persisted outputs."""

import json

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from fitloom import cli
from fitloom.jobs.cluster import (
    auto_cluster_job,
    load_cluster_model,
    segments_assign_job,
)
from fitloom.jobs.regress import load_fuel_model, mpg_regression_job
from fitloom.operators.validation import InvalidInputError
from fitloom.plans import exploration_sql, fuel_sql
from fitloom.sources.datasets import AUTO_MPG, AUTO_SPECS, TWEETS
from fitloom.streaming import results_sql
from tests import awkward_tables, brute_force
from tests.support import assert_rows, run_sql


def read_report(output_dir) -> dict[str, list[dict]]:
    return json.loads((output_dir / "report.json").read_text(encoding="utf-8"))


def values(section: list[dict]) -> list[tuple]:
    return [tuple(record.values()) for record in section]


def assert_intake_reported(spark, output_dir, data_dir, dataset, n_valid):
    report = read_report(output_dir)
    ((n_rows,),) = run_sql(data_dir, f"SELECT count(*) FROM {dataset.name}").fetchall()
    assert report["input_rows"] == [{"n_rows": n_rows, "n_rejected": n_rows - n_valid}]
    assert spark.read.parquet(str(output_dir / "rejected")).count() == n_rows - n_valid
    assert {
        column["column_name"]: column["data_type"] for column in report["input_schema"]
    } == dataset.columns
    assert [
        len(report[f"{stage}_preview"]) for stage in ("input", "clean", "prediction")
    ] == [5, 5, 5]


def export_csv(data_dir, dataset, path) -> str:
    columns = ", ".join(
        dataset.key if column == "raw_id" else column for column in dataset.csv_columns
    )
    run_sql(data_dir, f"SELECT {columns} FROM {dataset.name}").write_csv(
        str(path), escapechar="\\"
    )
    return str(path)


def test_clustering(spark, filled_dir, tmp_path):
    rows = sorted(auto_cluster_job(spark, filled_dir, str(tmp_path)).collect())
    keys, unscaled, points = brute_force.listings(filled_dir)
    assert_rows([(row.spec_id, *row[2:7]) for row in rows], zip(keys, *unscaled.T))
    assert sorted(row.row_id for row in rows) == list(range(1, len(keys) + 1))

    assert_intake_reported(spark, tmp_path, filled_dir, AUTO_SPECS, len(keys))
    report = read_report(tmp_path)
    centroids = [cluster["centre"] for cluster in report["clusters"]]
    clusters, distances = brute_force.find_nearest_centroids(points, centroids)
    assert_rows(
        [(row.spec_id, row.cluster, row.sq_distance) for row in rows],
        zip(keys, clusters, distances),
    )
    assert_rows(
        values(report["clusters"]), brute_force.cluster_costs(points, centroids)
    )
    assert report["vectors"] == [{"n_vectors": len(keys)}]
    assert report["cost"] == [{"wssse": pytest.approx(distances.sum())}]

    assert set(clusters) == {0, 1, 2, 3}
    cost_at_means = (
        (points - brute_force.cluster_means(points, clusters)[clusters]) ** 2
    ).sum()
    assert distances.sum() <= min(1.05 * cost_at_means, 0.6 * (points**2).sum())


def test_clustering_without_listings(spark, empty_dir):
    assert auto_cluster_job(spark, empty_dir).isEmpty()


def test_assigns_ingested_listings_using_saved_model(spark, awkward_dir, tmp_path):
    rows = segments_assign_job(spark, awkward_dir, str(tmp_path)).collect()
    _, centroids = load_cluster_model(spark, str(tmp_path / "model"))
    lines = run_sql(awkward_dir, results_sql.INGESTED_LISTINGS).fetchall()
    scaled = brute_force.standardize(
        np.array([line[2:] for line in lines]), brute_force.listings(awkward_dir)[1]
    )
    nearest = zip(lines, *brute_force.find_nearest_centroids(scaled, centroids))
    assert_rows(
        rows,
        [
            (*line[:2], cluster, centroids[cluster], distance)
            for line, cluster, distance in nearest
        ],
    )
    n_rejected = spark.read.parquet(str(tmp_path / "rejected_lines")).count()
    assert read_report(tmp_path)["delivered_lines"] == [
        {"n_rows": len(lines) + n_rejected, "n_rejected": n_rejected}
    ]
    assert n_rejected > 0


def test_assignment_is_empty_without_training_listings(spark, tmp_path):
    data_dir = awkward_tables.write(
        tmp_path, {"csv_lines": awkward_tables.build_tables()["csv_lines"]}
    )
    assert segments_assign_job(spark, data_dir).isEmpty()


def test_regression_report(spark, filled_dir, tmp_path):
    mpg_regression_job(spark, filled_dir, str(tmp_path))
    assert_intake_reported(
        spark,
        tmp_path,
        filled_dir,
        AUTO_MPG,
        len(brute_force.load_fuel_tests(filled_dir)),
    )
    report = read_report(tmp_path)
    correlations = run_sql(filled_dir, exploration_sql.MPG_CORRELATIONS).select(
        "feature, correlation"
    )
    assert_rows(values(report["correlations"]), correlations.fetchall())
    assert_rows(
        values(report["coefficients"]),
        run_sql(filled_dir, fuel_sql.COEFFICIENTS).fetchall(),
    )
    assert_rows(
        values(report["fit_quality"]),
        run_sql(filled_dir, fuel_sql.FIT_QUALITY).fetchall(),
    )

    training = (
        brute_force.load_fuel_tests(filled_dir)
        .query("split_name == 'train'")
        .set_index("car_id")
    )
    features = training[["displacement", "weight", "acceleration"]]
    assert_rows(
        values(report["scaling"]), zip(features, features.mean(), features.std())
    )
    assert [len(report[f"{stage}_preview"]) for stage in ("vector", "scaled")] == [5, 5]
    for row in report["scaled_preview"]:
        expected = (features.loc[row["car_id"]] - features.mean()) / features.std()
        assert row["scaled_features"] == pytest.approx(expected.tolist())
    assert_rows(
        load_fuel_model(spark, str(tmp_path / "model"))[1].terms(),
        values(report["coefficients"]),
    )


def test_rerun_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    mpg_regression_job(spark, awkward_dir, str(tmp_path))
    existing_paths = sorted(tmp_path.rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        mpg_regression_job(spark, awkward_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == existing_paths


@pytest.mark.parametrize(
    ("arguments", "dataset", "section", "n_records"),
    [
        (["classify"], TWEETS, "grid_search", 12),
        (["cluster", "--k", "3"], AUTO_SPECS, "clusters", 3),
        (["regress", "--reg-param", "0.5"], AUTO_MPG, "coefficients", 4),
    ],
)
def test_cli_runs_on_csv_files(
    spark, awkward_dir, tmp_path, arguments, dataset, section, n_records
):
    cli.main(
        [
            *arguments,
            export_csv(awkward_dir, dataset, tmp_path / "input.csv"),
            str(tmp_path / "out"),
        ]
    )
    assert len(read_report(tmp_path / "out")[section]) == n_records
    assert not spark.read.parquet(str(tmp_path / "out" / "predictions")).isEmpty()


def test_param_grid_and_positive_label_are_configurable(spark, awkward_dir, tmp_path):
    options = "--format parquet --num-features 20 --num-trees 3 5 --max-depth 2 --positive-label 1".split()
    cli.main(["classify", f"{awkward_dir}/tweets.parquet", str(tmp_path), *options])
    assert [
        grid_row[:3] for grid_row in values(read_report(tmp_path)["grid_search"])
    ] == [(20, 3, 2), (20, 5, 2)]
    sql = "SELECT tweet_id, (sentiment = '1')::DOUBLE FROM tweets WHERE sentiment IS NOT NULL AND tweet IS NOT NULL"
    held_out = [
        row
        for row in run_sql(awkward_dir, sql).fetchall()
        if brute_force.percentile(row[0]) >= 70
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "predictions")).select("tweet_id", "label"),
        held_out,
    )


def test_unknown_horsepower_fill_value_is_configurable(spark, tmp_path):
    data_dir = awkward_tables.write(
        tmp_path, {"auto_mpg": [(1, "20", "4", "100", "?", "2000", "15", "70", "car")]}
    )
    options = "--format parquet --unknown-horsepower 0".split()
    cli.main(
        ["regress", f"{data_dir}/auto_mpg.parquet", str(tmp_path / "out"), *options]
    )
    assert [row["hp"] for row in read_report(tmp_path / "out")["clean_preview"]] == [0]


def test_strict_mode_fails_before_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(InvalidInputError):
        cli.main(
            [
                "regress",
                "--strict",
                "--format",
                "parquet",
                f"{awkward_dir}/auto_mpg.parquet",
                str(tmp_path),
            ]
        )
    assert list(tmp_path.iterdir()) == []

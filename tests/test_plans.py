"""Check that physical plans stay efficient for large inputs."""

import re

import pytest
from fitloom.plans import exploration, intake, monitoring, preparation, text_features
from fitloom.plans.inputs import load_fuel_tests
from fitloom.sources.csv_files import read_csv
from fitloom.sources.datasets import AUTO_MPG, TWEETS
from fitloom.sources.tables import read_table, repartition_small_scan
from tests.support import physical_plan, session_settings

# Methods above this bytecode size are interpreted by the JVM rather than JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000

# Simulate large inputs: split files into many partitions and disable automatic broadcast joins.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def explain(df, mode: str, capsys) -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        intake.csv_read_tweets,
        intake.csv_header_report,
        preparation.tweets_clean,
        preparation.specs_clean,
        preparation.mpg_clean,
        preparation.tweets_split_folds,
        preparation.specs_scaled_vectors,
        preparation.mpg_scale_train_test,
        text_features.tweets_tokenize,
        text_features.tweets_hashed_tf,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    with session_settings(spark, LARGE_INPUT_CONF):
        assert not re.search(
            "Exchange|Python|Arrow", physical_plan(query(spark, sample_dir))
        )


@pytest.mark.parametrize(
    ("query", "columns", "pushed_filter"),
    [
        (
            preparation.specs_clean,
            "spec_id doors body hp rpm mpg_city",
            "IsNotNull(doors)",
        ),
        (text_features.tweets_tokenize, "tweet_id sentiment tweet", "IsNotNull(tweet)"),
        (
            monitoring.score_accuracy,
            "model_name score true_label",
            "LessThanOrEqual(score,1.0)",
        ),
        (
            intake.csv_read_tweets,
            "file_id line_no dataset line_text",
            "EqualTo(dataset,tweets)",
        ),
        (
            intake.csv_header_report,
            "file_id line_no dataset line_text",
            "EqualTo(line_no,1)",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, query, columns, pushed_filter
):
    plan = explain(query(spark, sample_dir), "formatted", capsys)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed_filter in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.parametrize(
    "query",
    [
        exploration.mpg_correlations,
        exploration.specs_correlation_matrix,
        exploration.approx_feature_quantiles,
        text_features.hash_width_collisions,
        text_features.approx_vocabulary_size,
        text_features.approx_frequent_terms,
        monitoring.score_auc_approx,
    ],
)
def test_statistics_are_computed_in_a_single_scan(spark, sample_dir, query):
    assert physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_repartitions_small_scans_but_skips_tiny_files(spark, sample_dir, awkward_dir):
    tiny_df, small_df = (
        read_table(spark, data_dir, TWEETS) for data_dir in (awkward_dir, sample_dir)
    )
    assert repartition_small_scan(tiny_df) is tiny_df
    assert ("RoundRobin" in physical_plan(repartition_small_scan(small_df))) == (
        spark.sparkContext.defaultParallelism > 1
    )


def test_csv_row_numbering_avoids_shuffle(spark, tmp_path):
    (tmp_path / "tests.csv").write_text(
        "header\n" + "20,4,100,90,2000,15,70,made-up car\n" * 200, encoding="utf-8"
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        assert "Exchange hashpartitioning" not in physical_plan(
            read_csv(spark, str(tmp_path), AUTO_MPG)
        )

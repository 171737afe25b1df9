"""Check that streaming results are consistent across micro-batch boundaries, restarts and batch replays."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fitloom.plans import intake_sql, sentiment
from fitloom.plans.inputs import load_labelled_documents, load_listings
from fitloom.runtime import create_local_df
from fitloom.sources.datasets import (
    AUTO_MPG,
    AUTO_SPECS,
    CSV_LINES,
    SCORE_LOG,
    TWEET_FEED,
    Dataset,
)
from fitloom.sources.tables import read_stream, read_table
from fitloom.sources.versions import VersionStore
from fitloom.streaming import results_sql
from fitloom.streaming.ingest import LineIngest
from fitloom.streaming.learning import StreamingRidge, StreamingKMeans, stream_kmeans
from fitloom.streaming.merged_table import MergeOnReadTable, merge_by_sum
from fitloom.streaming.monitors import (
    DailyAccuracy,
    HashedIdf,
    UnseenTerms,
    stream_hashed_idf,
)
from fitloom.streaming.retraining import stream_forest_retrain
from fitloom.streaming.scoring import stream_feed_score
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, physical_plan, run_sql

LATEST_MESSAGES_SQL = """
    SELECT DISTINCT ON (tweet_id) tweet_id, received_at, tweet FROM tweet_feed
    WHERE tweet IS NOT NULL ORDER BY received_at DESC, tweet DESC"""


def shuffled_parts(data_dir: str, dataset: Dataset, n_parts: int = 3):
    table = pq.read_table(f"{data_dir}/{dataset.name}.parquet")
    order = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(order[i::n_parts]) for i in range(n_parts)]


def run_with_crash_recovery(spark, work_dir: Path, dataset: Dataset, parts, create_job):
    """Process one part per micro-batch. Before the last part, simulate a crash between a batch's write and commit."""
    source_dir = work_dir / f"{dataset.name}.parquet"
    source_dir.mkdir()
    for batch_id, part in enumerate(parts):
        if batch_id == len(parts) - 1:
            for commit_file in (work_dir / "job/checkpoint/commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
        pq.write_table(part, source_dir / f"part-{batch_id}.parquet")
        job = create_job(str(work_dir / "job"))
        job.catch_up(read_stream(spark, str(work_dir), dataset))
    return job


def expected_idf(data_dir: str) -> list[tuple]:
    documents = run_sql(
        data_dir,
        "SELECT DISTINCT tweet_id, tweet FROM tweet_feed WHERE tweet IS NOT NULL",
    ).fetchall()
    doc_freq = Counter(
        bucket
        for _, text in documents
        for bucket in brute_force.bucket_counts(text, 1000)
    )
    return [
        (bucket, n, len(documents), brute_force.idf(len(documents), n))
        for bucket, n in doc_freq.items()
    ]


def test_line_ingest(spark, awkward_dir, tmp_path):
    parts = shuffled_parts(awkward_dir, CSV_LINES)
    job = run_with_crash_recovery(
        spark,
        tmp_path,
        CSV_LINES,
        parts,
        lambda job_dir: LineIngest(spark, job_dir, AUTO_SPECS),
    )
    assert_matches_sql(job.result(), awkward_dir, results_sql.INGESTED_LISTINGS)
    lines = run_sql(
        awkward_dir,
        f"WITH {intake_sql.data_lines_cte('auto_specs')} SELECT file_id, line_no FROM lines",
    )
    rejected = job.rejected_lines().collect()
    assert_rows(
        [row[:2] for row in job.result().collect() + rejected], lines.fetchall()
    )
    assert {row.reason for row in rejected} == {"broken", "null", "malformed"}


def test_daily_accuracy(spark, awkward_dir, tmp_path):
    parts = shuffled_parts(awkward_dir, SCORE_LOG)
    job = run_with_crash_recovery(
        spark, tmp_path, SCORE_LOG, parts, lambda job_dir: DailyAccuracy(spark, job_dir)
    )
    assert_matches_sql(job.result(), awkward_dir, results_sql.DAILY_ACCURACY)


def test_hashed_idf(spark, awkward_dir, tmp_path):
    parts = shuffled_parts(awkward_dir, TWEET_FEED)
    job = run_with_crash_recovery(
        spark, tmp_path, TWEET_FEED, parts, lambda job_dir: HashedIdf(spark, job_dir)
    )
    assert_rows(job.result(), expected_idf(awkward_dir))


def test_hashed_idf_on_full_table(spark, data_dir):
    assert_rows(stream_hashed_idf(spark, data_dir), expected_idf(data_dir))


def test_unseen_terms(spark, awkward_dir, tmp_path):
    train_df = load_labelled_documents(spark, awkward_dir)
    parts = shuffled_parts(awkward_dir, TWEET_FEED)
    job = run_with_crash_recovery(
        spark,
        tmp_path,
        TWEET_FEED,
        parts,
        lambda job_dir: UnseenTerms(spark, job_dir, train_df),
    )
    assert_matches_sql(job.result(), awkward_dir, results_sql.UNSEEN_TERMS)


def test_ridge_refit(spark, awkward_dir, tmp_path):
    first, *rest = shuffled_parts(awkward_dir, AUTO_MPG)
    parts = [first.slice(0, 1), first.slice(0, 0), first.slice(1), *rest]
    job = run_with_crash_recovery(
        spark, tmp_path, AUTO_MPG, parts, lambda job_dir: StreamingRidge(spark, job_dir)
    )
    assert_matches_sql(job.result(), awkward_dir, results_sql.REFITTED_MODEL)


def test_feed_scoring_on_full_table(spark, sample_dir):
    rows = stream_feed_score(spark, sample_dir).collect()
    assert_rows(
        [row[:3] for row in rows], run_sql(sample_dir, LATEST_MESSAGES_SQL).fetchall()
    )
    assert {(row.probability > 0.5, row.prediction) for row in rows} == {
        (False, 0),
        (True, 1),
    }
    assert brute_force.term_label_correlation(sample_dir, rows) >= 0.8


def test_streaming_kmeans_recovers_from_tiny_first_batch_and_counts_rows_once(
    spark, sample_dir, tmp_path
):
    cars_df = load_listings(spark, sample_dir)
    first, *rest = shuffled_parts(sample_dir, AUTO_SPECS)
    parts = [first.slice(0, 2), first.slice(2), *rest]
    job = run_with_crash_recovery(
        spark,
        tmp_path,
        AUTO_SPECS,
        parts,
        lambda job_dir: StreamingKMeans(spark, job_dir, cars_df),
    )

    _, _, points = brute_force.listings(sample_dir)
    clusters = sorted(job.result().collect())
    assert [row.cluster for row in clusters] == [0, 1, 2, 3]
    assert sum(row.n_rows for row in clusters) == len(points)
    assert (
        brute_force.find_nearest_centroids(points, [row.centre for row in clusters])[
            1
        ].sum()
        <= 0.7 * (points**2).sum()
    )


def test_streaming_kmeans_computes_costs_on_full_table(spark, filled_dir):
    rows = sorted(stream_kmeans(spark, filled_dir).collect())
    assert len(rows) == 4
    assert_rows(
        rows,
        brute_force.cluster_costs(
            brute_force.listings(filled_dir)[2], [row.centre for row in rows]
        ),
    )


def test_streaming_kmeans_starts_with_empty_baseline(
    spark, awkward_dir, empty_dir, tmp_path
):
    job = StreamingKMeans(
        spark, str(tmp_path), baseline=load_listings(spark, empty_dir)
    )
    rows = sorted(job.catch_up(read_stream(spark, awkward_dir, AUTO_SPECS)).collect())
    expected = brute_force.cluster_costs(
        brute_force.listings(awkward_dir)[2], [row.centre for row in rows]
    )
    assert len(rows) == 4
    assert_rows(rows, [cluster[:3] for cluster in expected])


def test_streaming_kmeans_without_listings(spark, empty_dir):
    assert stream_kmeans(spark, empty_dir).isEmpty()


def test_forest_retraining_evaluates_each_backlog_period_except_first(
    spark, sample_dir
):
    sql = """SELECT DATE '1970-01-01' + ((posted_at::DATE - DATE '1970-01-01') // 30 * 30)::INT, count(*) FROM tweets
             WHERE COLUMNS(['sentiment', 'tweet', 'posted_at']) IS NOT NULL GROUP BY 1 ORDER BY 1"""
    starts, counts = zip(*run_sql(sample_dir, sql).fetchall())
    rows = stream_forest_retrain(spark, sample_dir, window=2).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(starts[i], sum(counts[:i][-2:]), counts[i]) for i in range(1, len(counts))],
    )
    assert len(rows) >= 2
    assert all(row.auc > 0.7 and row.accuracy > row.majority_share for row in rows)


def test_small_upsert_does_not_shuffle_stored_table(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, n bigint", merge_by_sum(["id"]), max_changes=5
    )
    for batch_id, n_keys in enumerate((1000, 2)):
        table.upsert(spark.range(n_keys).selectExpr("id", "1L AS n"), batch_id)
    above_exchange, below_exchange = physical_plan(table.read()).split(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti, BuildRight" in above_exchange
        and "LeftSemi, BuildRight" in below_exchange
    )
    assert_rows(table.read(), [(key, 1 + (key < 2)) for key in range(1000)])


@pytest.mark.parametrize("max_changes", [0, 2])
def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path, max_changes):
    schema = "key string, n bigint"
    table = MergeOnReadTable(
        spark, str(tmp_path), schema, merge_by_sum(["key"]), max_changes
    )
    assert table.read().collect() == []
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4, 5, 6, 6):
        table.upsert(
            create_local_df(spark, [("a", 1), ("a", 1), (None, 5)], schema).coalesce(1),
            batch_id,
        )
        assert_rows(
            table.read(), [("a", 2 * (batch_id + 1)), (None, 5 * (batch_id + 1))]
        )
    assert len(list((tmp_path / "snapshots").glob("0*"))) <= 4


def test_partially_written_version_is_not_published(spark, tmp_path):
    def fail_during_write(path):
        Path(path).mkdir()
        raise OSError("disk full")

    store = VersionStore(spark, str(tmp_path))
    published_path = store.publish(0, lambda path: Path(path).mkdir())
    with pytest.raises(OSError):
        store.publish(1, fail_during_write)
    assert store.latest() == (0, published_path)


def test_cleanup_preserves_versions_from_other_runs(spark, tmp_path):
    previous_run_path = VersionStore(spark, str(tmp_path)).publish(
        0, lambda path: Path(path).mkdir()
    )
    store = VersionStore(spark, str(tmp_path))
    current_run_paths = [
        store.publish(number, lambda path: Path(path).mkdir()) for number in (1, 2)
    ]
    store.retire(before=2)
    assert [
        Path(path).exists() for path in (previous_run_path, *current_run_paths)
    ] == [True, False, True]
    assert [version.number for version in store.newest_first()] == [2, 0]


def test_retention_keeps_latest_distinct_versions(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path), keep=2)
    for number in (0, 1, 5, 9, 9):
        store.publish(number, lambda path: Path(path).mkdir())
    assert [version.number for version in store.newest_first()] == [9, 5]
    assert {int(path.name[:12]) for path in tmp_path.glob("0*")} == {5, 9}

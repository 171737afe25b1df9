"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Its result is written as Parquet to the shared directory
before the next stage starts, so losing an executor recomputes at most part of one stage.

Every stage processes untruncated texts, drops all extra columns, and returns an empty table for empty input.
The first stage filters out null and empty texts; later stages pass them through, and packing encodes each as an
EOS token. Nulls in other columns are preserved. Duplicate rows are removed in the second stage, and are processed
identically by the other stages.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import (
    line_quality,
    mixing,
    near_duplicates,
    packing,
    queries,
    sanitising,
    tables,
)
from fitloom.llm.tables import DOCUMENT_COLUMNS
from fitloom.runtime import releasing_scratch, write_temp_dir
from fitloom.sources.tables import repartition_small_scan

# Minimum fraction of clean tokens the mixture targets. A language with too few tokens falls short of its weight.
MIN_TOKEN_SHARE = 0.7


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line quality classifier on ``labels``, then drop rejected documents and texts without words."""
    model = line_quality.fit_line_quality(
        tables.read_documents(spark, sf_dir), tables.read(spark, sf_dir, "labels")
    )
    return (
        model.score(_select_document_columns(docs))
        .where("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return near_duplicates.drop_near_duplicates(_select_document_columns(docs))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal data and the terms that reveal it, and recompute ``n_chars``. No rows are dropped."""
    return (
        sanitising.sanitise(_select_document_columns(docs))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop("spans")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many documents as the target language weights allow, keeping all of the scarcest language.

    Documents are never upsampled, since they have just been deduplicated.
    """
    docs = _select_document_columns(docs)
    profiles = queries.fit_language_classifier(docs).with_membership(docs)
    weights = list(queries.LANGUAGE_WEIGHTS.values())
    docs_with_rates = mixing.with_sampling_rates(
        profiles, weights, MIN_TOKEN_SHARE, max_rate=1, use_up=True
    )
    return mixing.sample_mixture(docs_with_rates).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece, with its position and ``ids``."""
    return queries.piece_report(packing.pack(_select_document_columns(docs)), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    df = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = spark.read.parquet(
            write_temp_dir(spark, partial(_write_stage, stage, df, sf_dir))
        )
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitise, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the packed pieces")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.data_dir
    ).write.parquet(options.output)


@releasing_scratch()
def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    """Write a stage's output to ``path``, then delete its intermediate tables."""
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the document columns, repartitioning small inputs for parallelism."""
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))


if __name__ == "__main__":
    main()

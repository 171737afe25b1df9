"""Read and write a corpus as Huffman-coded token ids, in independently decodable files.

A token folder holds two Parquet tables, so Spark commits each file atomically on any storage it can write to.

``code``
    ``token_id``, ``n_uses``, ``n_bits``: the code lengths, which define the canonical Huffman code.
``blocks``
    One independent block per document, sorted by ascending ``doc_id`` across the part files: ``doc_id``,
    ``n_tokens``, ``payload`` (the codewords), ``checkpoints`` (the bit offset of every 256th id), ``part`` (the
    file's partition id) and ``start_in_part`` (the block's token offset within that file).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.huffman import CanonicalCode, compute_code_lengths
from fitloom.llm.ragged import Ragged, lengths_to_bounds, iter_slices, to_struct_array
from fitloom.llm.tables import compute_partition_offset
from fitloom.llm.tokens import (
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
    tokenise_batches,
)
from fitloom.runtime import releasing_scratch, materialize


@releasing_scratch()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    max_bits: int = 20,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids to a new ``folder``.

    The Huffman code is built from token frequencies across all documents, with codewords of at most ``max_bits``.

    A null or empty text is stored as just ``end_id``, and each text is one block regardless of length. Duplicate rows
    are kept; blocks with the same ``doc_id`` are ordered deterministically by content, and null ids sort first. Empty
    input gives a folder with no blocks. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    encoder = broadcast_encoder(tokenizer_file)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    tokens = texts.mapInArrow(
        lambda batches: tokenise_batches(batches, encoder(), end_id),
        "doc_id bigint, ids binary",
    )
    tokens = materialize(tokens, "zstd")
    counts = tokens.select("ids").mapInArrow(
        _count_token_ids, "token_id int, n_uses bigint"
    )
    # Collects at most one row per token id in the vocabulary.
    codebook = (
        counts.groupBy("token_id")
        .agg(F.sum("n_uses").alias("n_uses"))
        .toArrow()
        .sort_by("token_id")
    )
    codebook = codebook.append_column(
        "n_bits",
        pa.array(compute_code_lengths(codebook["n_uses"].to_numpy(), max_bits)),
    )
    docs.sparkSession.createDataFrame(codebook).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    # Encode before sorting, so the shuffle moves only a third of the bytes.
    blocks = (
        tokens.select("doc_id", _huffman_encode(codebook, "ids").alias("block"))
        .select("doc_id", "block.*")
        .repartitionByRange("doc_id", F.crc32("payload"))
        .sortWithinPartitions("doc_id", F.crc32("payload"), "payload")
        .withColumn("part", F.spark_partition_id())
    )
    blocks_with_offsets = blocks.mapInArrow(
        _with_start_offsets, f"{blocks.schema.toDDL()}, start_in_part bigint"
    )
    blocks_with_offsets.write.parquet(f"{folder}/blocks", compression="uncompressed")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and decoded ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A filter on ``doc_id`` skips non-matching files and blocks.
    """
    codebook = spark.read.parquet(f"{folder}/code").toArrow()
    blocks = spark.read.parquet(f"{folder}/blocks")
    start = compute_partition_offset(blocks, "part", F.col("n_tokens")) + F.col(
        "start_in_part"
    )
    return blocks.select(
        "doc_id",
        start.alias("start"),
        "n_tokens",
        _huffman_decode(codebook).alias("ids"),
    )


def _count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for rows in iter_slices(batch["ids"]):
            counts = np.bincount(
                Ragged.from_binary(batch["ids"][rows], TOKEN_ID_DTYPE).values,
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
    seen_ids = np.flatnonzero(totals)
    yield pa.record_batch(
        {"token_id": seen_ids.astype(np.int32), "n_uses": totals[seen_ids]}
    )


def _huffman_encode(codebook: pa.Table, ids_column: str) -> Column:
    code_args = codebook["token_id"].to_numpy(), codebook["n_bits"].to_numpy()

    def encode(code: CanonicalCode, token_ids: pa.Array) -> pa.Array:
        blocks = Ragged.from_binary(token_ids, TOKEN_ID_DTYPE)
        payloads, checkpoints = code.encode(blocks)
        return to_struct_array(
            n_tokens=blocks.lengths,
            payload=payloads.to_binary(),
            checkpoints=checkpoints.to_lists(),
        )

    @F.arrow_udf("n_tokens bigint, payload binary, checkpoints array<bigint>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code = CanonicalCode(*code_args)
        for batch in batches:
            yield pa.concat_arrays(
                [encode(code, batch[rows]) for rows in iter_slices(batch)]
            )

    return encode_udf(ids_column)


def _huffman_decode(codebook: pa.Table) -> Column:
    code_args = codebook["token_id"].to_numpy(), codebook["n_bits"].to_numpy()

    def decode(
        code: CanonicalCode,
        payloads: pa.Array,
        checkpoints: pa.Array,
        n_tokens: pa.Array,
    ) -> pa.Array:
        offsets = Ragged(
            checkpoints.flatten().to_numpy(),
            lengths_to_bounds(checkpoints.value_lengths().to_numpy()),
        )
        return code.decode(
            Ragged.from_binary(payloads), offsets, n_tokens.to_numpy()
        ).to_binary()

    @F.arrow_udf("binary")
    def decode_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        code = CanonicalCode(*code_args)
        for columns in batches:
            chunks = (
                [column[rows] for column in columns] for rows in iter_slices(columns[0])
            )
            yield pa.concat_arrays([decode(code, *chunk) for chunk in chunks])

    return decode_udf("payload", "checkpoints", "n_tokens")


def _with_start_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        bounds = offset + lengths_to_bounds(batch["n_tokens"].to_numpy())
        offset = bounds[-1]
        yield batch.append_column("start_in_part", pa.array(bounds[:-1]))

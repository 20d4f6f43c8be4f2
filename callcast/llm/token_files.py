"""Write a corpus as compressed token ids and read it back.

A token directory contains two Parquet tables. ``blocks`` has one row per block of whole documents: its ``part`` and
``block`` numbers, ``doc_ids``, their ``lengths`` in tokens, ``n_ids`` and a ``payload`` in the format described in
:mod:`callcast.llm.range_coder`. ``index`` stores each block's global token offset as ``start``. Each block can be
validated and decoded independently. Spark writes the files, so retried tasks leave no partial output.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from callcast.llm import range_coder
from callcast.llm.arrays import cut, to_list_array, lengths_to_offsets, slice_batches
from callcast.llm.tables import (
    cleanup_shuffle_files,
    with_running_total,
    select_text_columns,
)
from callcast.llm.token_ids import TextEncoder

BLOCKS_SCHEMA = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, payload binary"
INDEX_SCHEMA = "part int, block int, start bigint"
# Payloads are large and already compressed; by default Parquet would buffer 100 of them before checking the page size.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, nulls last. Rows with duplicate ids are all written, ordered by a
    hash of their text. A null or empty text produces only ``end_id``. A block is flushed once it reaches
    ``block_ids`` tokens, so a very long text produces a larger block. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
        encoder = tokenizer.value["encoder"]
        for block_idx, (doc_ids, lengths, ids) in enumerate(
            _tokenize_into_blocks(batches, encoder, end_id, block_ids)
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "block": pa.array([block_idx], pa.int32()),
                    "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                    "lengths": to_list_array(lengths, [0, len(lengths)]),
                    "n_ids": [len(ids)],
                    "payload": [
                        range_coder.encode(
                            ids, max(encoder.vocabulary_size, end_id + 1)
                        )
                    ],
                }
            )

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    # The source partition id only breaks ties between identical rows, which could otherwise cause heavy skew.
    partitioned = (
        select_text_columns(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
    )
    blocks = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, BLOCKS_SCHEMA
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")
    tokenizer.destroy()
    cleanup_shuffle_files(spark)

    sizes = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .select("part", "block", "n_ids")
    )
    with_running_total(sizes, "start", col("n_ids"), ["part", "block"]).drop(
        "n_ids"
    ).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory and return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the total token count of all preceding documents. ``ids`` contains little-endian unsigned 32-bit
    integers, including the end-of-document id. The read fails if a block fails either checksum.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    indexed_blocks = blocks.join(index.hint("shuffle_hash"), ["part", "block"])
    return indexed_blocks.mapInArrow(
        _decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each block."""
    buffer = []

    def flush_block() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for rows in slice_batches(batches, 4 * block_ids):
        ids, offsets = encoder.encode(rows["text"])
        buffer.append(
            (
                rows["doc_id"],
                np.diff(offsets).astype(np.int64) + 1,
                np.insert(ids, offsets[1:], end_id),
            )
        )
        if sum(len(chunk) for *_, chunk in buffer) >= block_ids:
            yield flush_block()
    if buffer:
        yield flush_block()


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for doc_ids, lengths, payload, start in zip(
            rows["doc_ids"], rows["lengths"], rows["payload"], rows["start"]
        ):
            ids = range_coder.decode(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "The lengths of a block's documents do not add up to its ids."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": cut(ids.view(np.uint8), 4 * offsets, pa.binary()),
                }
            )

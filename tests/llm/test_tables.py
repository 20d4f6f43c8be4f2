"""Test the helpers shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from callcast.llm.arrays import slice_batches
from callcast.llm.tables import hash_sample, deduplicate_by_id, with_running_total
from callcast.llm.words import karp_rabin_hash, plain_words, spaced_words
from tests.llm import made_up


def test_deduplicate_by_id_keeps_one_row_per_id(odd_docs):
    deduped_df = deduplicate_by_id(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    actual = sorted((row.doc_id, row.text or "") for row in deduped_df.collect())
    assert actual == [*made_up.texts_by_id(made_up.EDGE_CASE_ROWS).items()]


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(600).selectExpr(
        "id", "int(id % 5 = 0) AS kind", "id % 7 AS amount"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = (
            with_running_total(df, "before", col("amount"), ["id"], ["kind"])
            .orderBy("id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for kind in (0, 1):
        group_rows = [row for row in totals if row.kind == kind]
        assert [row.before for row in group_rows] == [
            0,
            *accumulate(row.amount for row in group_rows[:-1]),
        ]


def test_hash_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        sorted(
            hash_sample(spark.range(0, 5000, 1, num_partitions), 100, "id").collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second and 70 < len(first) <= 100


def test_slice_batches_preserves_rows_and_limits_slice_bytes():
    batch = pa.record_batch({"text": ["x" * 40, None, "", "y" * 500, *["z" * 30] * 20]})
    chunks = list(slice_batches([batch], 100))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) <= 100
        for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé É.’\n\x001", max_size=30), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    whitespace_tokens = [
        regex.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    alphanumeric_tokens = [regex.findall(r"[\pL\pN]+", text.lower()) for text in texts]
    for tokenize, expected in (
        (spaced_words, whitespace_tokens),
        (plain_words, alphanumeric_tokens),
    ):
        hashes, offsets = tokenize(pa.array(texts))
        all_words = [word for tokens in expected for word in tokens]
        assert np.diff(offsets).tolist() == list(map(len, expected))
        assert (
            len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
        )


def test_karp_rabin_hash_is_position_independent():
    hashes = karp_rabin_hash(
        np.array([5, 6, 7, 5, 6, 7, 6, 5], np.uint64), np.arange(7), 2
    ).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 1, 5, 6]

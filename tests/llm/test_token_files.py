"""Tests for lossless round trips of token IDs through the range coder and token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from callcast.llm import queries, range_coder, token_files
from callcast.llm.token_ids import TextEncoder
from tests.llm import made_up

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　 ",
    *"aZé漢😀7.,'!-€",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = Path(tokenizer_dir, name).read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(tokenizer, t) for t in texts
        ]

    assert_matches_reference()


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 300, 69_999]), max_size=60),
    st.sampled_from([1, 40]),
)
def test_range_coder_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, np.int64)
    assert range_coder.decode(range_coder.encode(ids, 70_000)).tolist() == ids.tolist()


def bits_per_id(ids: np.ndarray, vocabulary_size: int) -> float:
    block = range_coder.encode(ids, vocabulary_size)
    assert np.array_equal(range_coder.decode(block), ids)
    return 8 * len(block) / len(ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 32, (2, 100_000))
    assert bits_per_id(rng.integers(0, 2**16, 300_000), 2**16) < 17.5
    assert bits_per_id(first, 50_000) < 6
    # Order 1: every second ID is determined by the previous ID. Order 2: every third by the previous two.
    assert bits_per_id(np.column_stack([first, first + 32]).reshape(-1), 96) < 3.5
    assert (
        bits_per_id(
            np.column_stack([first, second + 32, (first ^ second) + 64]).reshape(-1), 96
        )
        < 5
    )


def test_range_coder_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = range_coder.encode(np.arange(50), 64)
    for offset in range(len(block)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(range_coder.CorruptBlockError):
                range_coder.decode(corrupted)
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([64]), 64)


def test_multi_block_round_trip_preserves_order_and_detects_corruption(
    spark, odd_docs, tokenizer_file, tmp_path
):
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_files.write_tokens(
        odd_docs, path, tokenizer_file, end_id=50_256, block_ids=100
    )
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [-7, 1, 2, 3, 4, 4, 5, 6, 6, 8, 2**62, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), 50_256])
        for doc_id, text, *_ in made_up.EDGE_CASE_ROWS
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    blocks_df = spark.read.parquet(f"{path}/blocks")
    corrupted_path = str(tmp_path / "copy")
    assert blocks_df.count() > 3
    # Simulate corruption by overwriting two bytes of each payload.
    blocks_df.withColumn("payload", overlay("payload", lit(b"??"), 30)).write.parquet(
        f"{corrupted_path}/blocks"
    )
    spark.read.parquet(f"{path}/index").write.parquet(f"{corrupted_path}/index")
    with pytest.raises(Exception, match="checksum"):
        token_files.read_tokens(spark, corrupted_path).collect()


def test_empty_input_exports_no_rows(no_docs):
    assert queries.export_and_verify_tokens(no_docs).count() == 0


def test_sample_document_checksums_match_reference_tokenizer(
    spark, small_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    start = 0
    for doc_id, text in made_up.texts_by_id(
        made_up.read_parquet_rows(small_dir)
    ).items():
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, small_dir).collect()) == expected

"""Vectorised tokenisation of texts into 64-bit word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callcast.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace, and return the token hashes and per-text offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _hash_runs(data, offsets, ~is_space(data))


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of Unicode alphanumeric tokens, ignoring case and punctuation."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    return _hash_runs(
        data, offsets, is_letter | ((data >= ord("0")) & (data <= ord("9")))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` from its length and its contents, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    excess_bytes = np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    ).astype(np.uint64)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        excess_bytes * np.uint64(8)
    )
    chunk_hashes = mix64(
        chunks + (chunk_offsets + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return mix64(
        segment_sums(chunk_hashes, lengths_to_offsets(chunk_counts))
        + lengths.astype(np.uint64)
    )


def karp_rabin_hash(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return the polynomial hash of each ``words[start:start + length]``, in O(1) per span using prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64))),
        ]
    )
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * np.cumprod(
        np.full(len(words), inverse)
    )[starts]


def _hash_runs(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)

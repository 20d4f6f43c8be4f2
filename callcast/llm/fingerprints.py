"""Fingerprint and diff documents using invertible Bloom lookup tables (IBLTs) of their paragraphs.

Each distinct paragraph's digest is added to one cell in each of a sketch's three rows. A cell stores a count, a sum
of digests and a sum of checksums. Subtracting two sketches cancels their shared paragraphs. The difference is decoded
by peeling: a pure cell holds a single recoverable digest, and removing that digest from its other cells can make
them pure too. If peeling stalls, the sketches were too small for the difference and are rebuilt at twice the size.
See Eppstein et al., "What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).

A paragraph is a line with surrounding whitespace trimmed. Blank lines, ordering and duplicates are ignored.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from callcast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    map_slices,
    mix64,
    lengths_to_offsets,
    split_rows_by_size,
)
from callcast.llm.tables import select_text_columns

DEFAULT_SKETCH_WIDTH = 16
# Match Spark's xxhash64 seed so that recovered digests can be mapped back to paragraphs in SQL.
DIGEST_SEED = 42
_SKETCH_DEPTH = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("check", "<u4"), ("digest", "<u8")])
_DIFF_SCHEMA = "removed array<bigint>, added array<bigint>, likeness double"
_SLICE_BYTES = 2**22

# Parallel arrays of text indices and paragraph digests.
ParagraphDigests = tuple[np.ndarray, np.ndarray]
# Parallel arrays of pair indices, digests and signs (1 if only in the old text, -1 if only in the new text).
PeeledDigests = tuple[np.ndarray, np.ndarray, np.ndarray]


def fingerprint(docs: DataFrame, width: int = DEFAULT_SKETCH_WIDTH) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and a Base64-encoded ``fingerprint`` of ``3 * width`` cells per row.

    Null and empty texts have no paragraphs and produce an all-zero sketch. Null and duplicate IDs are preserved.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        sketches = _build_sketches(
            _hash_paragraphs(batch["text"]), np.arange(len(batch)), width
        )
        return {
            "doc_id": batch["doc_id"],
            "n_paragraphs": _count_entries(sketches),
            "fingerprint": _serialize_sketches(sketches),
        }

    return map_slices(
        select_text_columns(docs),
        fingerprint_batch,
        "doc_id bigint, n_paragraphs bigint, fingerprint string",
        _SLICE_BYTES,
    )


def compare_fingerprints(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Diff two stored fingerprints, returning a struct of ``removed``, ``added`` and ``likeness``.

    The result is null if the difference is too large to decode (roughly ``2 * width`` paragraphs or more). Only
    those pairs need a text comparison with :func:`compare_versions`. A null fingerprint represents an empty text.
    """

    @arrow_udf(_DIFF_SCHEMA)
    def diff_fingerprints(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        old_sketches = _deserialize_sketches(old_batch, width)
        new_sketches = _deserialize_sketches(new_batch, width)
        peeled, is_decoded = _peel(old_sketches, new_sketches)
        fields = _build_diff_columns([peeled], _count_entries(old_sketches))
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(~is_decoded)
        )

    return diff_fingerprints(old, new)


def compare_versions(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Diff two texts, doubling the sketch width until the full difference is decoded.

    Return a struct with the sorted digests of ``removed`` and ``added`` paragraphs, ``likeness`` (Jaccard
    similarity, or 1 if neither text has paragraphs), ``old_fingerprint`` and ``new_fingerprint`` at the given
    ``width``, and the number of ``cells`` needed to decode. Null texts are treated as empty.
    """

    @arrow_udf(
        f"{_DIFF_SCHEMA}, old_fingerprint string, new_fingerprint string, cells bigint"
    )
    def diff_texts(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        sizes = np.diff(flatten_bytes(old_texts)[1]) + np.diff(
            flatten_bytes(new_texts)[1]
        )
        return pa.concat_arrays(
            [
                _reconcile(old_texts[rows], new_texts[rows], width)
                for rows in split_rows_by_size(sizes, _SLICE_BYTES)
            ]
        )

    return diff_texts(old.cast("string"), new.cast("string"))


def _reconcile(old_texts: pa.Array, new_texts: pa.Array, width: int) -> pa.StructArray:
    versions, pending = (
        _hash_paragraphs(old_texts),
        _hash_paragraphs(new_texts),
    ), np.arange(len(old_texts))
    old_sketches, new_sketches = sketches = [
        _build_sketches(version, pending, width) for version in versions
    ]
    peeled = []
    cell_counts = np.zeros(len(old_texts), np.int64)
    while len(pending):
        (pair_indices, digests, signs), is_decoded = _peel(*sketches)
        peeled.append((pending[pair_indices], digests, signs))
        cell_counts[pending] = _SKETCH_DEPTH * width
        pending, width = pending[~is_decoded], 2 * width
        sketches = [_build_sketches(version, pending, width) for version in versions]
    fields = _build_diff_columns(peeled, _count_entries(old_sketches))
    fields |= {
        "old_fingerprint": _serialize_sketches(old_sketches),
        "new_fingerprint": _serialize_sketches(new_sketches),
        "cells": cell_counts,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _hash_paragraphs(texts: pa.Array) -> ParagraphDigests:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = (
        pc.ascii_trim_whitespace(lines.flatten()).cast(pa.large_binary()).to_pylist()
    )
    indexed_lines = zip(pc.list_parent_indices(lines).to_numpy().tolist(), trimmed)
    unique_entries = {
        (text_index, xxh64_intdigest(line, DIGEST_SEED))
        for text_index, line in indexed_lines
        if line
    }
    text_indices, digests = np.array(list(unique_entries), np.uint64).reshape(-1, 2).T
    return text_indices.astype(np.int64), digests


def _build_sketches(
    paragraphs: ParagraphDigests, selected_indices: np.ndarray, width: int
) -> np.ndarray:
    """Build one sketch for each text in ``selected_indices``."""
    text_indices, digests = paragraphs
    mask = np.isin(text_indices, selected_indices)
    sketches = np.zeros((len(selected_indices), _SKETCH_DEPTH, width), _CELL_DTYPE)
    _update_sketches(
        sketches,
        np.searchsorted(selected_indices, text_indices[mask]),
        digests[mask],
        np.ones(mask.sum(), np.int32),
    )
    return sketches


def _update_sketches(
    sketches: np.ndarray, indices: np.ndarray, digests: np.ndarray, weights: np.ndarray
) -> None:
    width = sketches.shape[2]
    increments = {"count": 1, "check": _compute_checksums(digests), "digest": digests}
    for row in range(_SKETCH_DEPTH):
        columns = (
            mix64(digests + np.uint64(_SKETCH_DEPTH * width + row)) % np.uint64(width)
        ).astype(np.int64)
        for field, increment in increments.items():
            np.add.at(
                sketches[field],
                (indices, row, columns),
                increment * weights.astype(_CELL_DTYPE[field]),
            )


def _peel(
    old_sketches: np.ndarray, new_sketches: np.ndarray
) -> tuple[PeeledDigests, np.ndarray]:
    """Decode sketch differences, returning the digests of fully decoded pairs and a mask marking those pairs."""
    residual = old_sketches.copy()
    for field in _CELL_DTYPE.names:
        residual[field] -= new_sketches[field]
    peeled = []
    # Each valid digest permanently empties a cell, so only corrupt sketches reach this iteration limit.
    for _ in range(_SKETCH_DEPTH * residual.shape[2] + 1):
        cell_indices = np.nonzero(np.abs(residual["count"]) == 1)
        cells = residual[cell_indices]
        digests = cells["digest"] * cells["count"].astype(np.uint64)
        is_pure = _compute_checksums(digests) == cells["check"] * cells["count"].astype(
            np.uint32
        )
        entries = np.unique(
            np.column_stack([cell_indices[0], digests.view(np.int64), cells["count"]])[
                is_pure
            ],
            axis=0,
        )
        peeled.append(entries)
        if not len(entries):
            break
        _update_sketches(
            residual, entries[:, 0], entries[:, 1].astype(np.uint64), -entries[:, 2]
        )
    is_decoded = ~residual.view(np.uint64).any(axis=(1, 2))
    peeled = np.concatenate(peeled)
    return tuple(peeled[is_decoded[peeled[:, 0]]].T), is_decoded


def _build_diff_columns(peeled: list[PeeledDigests], old_sizes: np.ndarray) -> dict:
    pair_indices, digests, signs = map(np.concatenate, zip(*peeled))
    order = np.lexsort((digests, pair_indices))
    removed, added = (order[signs[order] == sign] for sign in (1, -1))
    n_removed, n_added = (
        np.bincount(pair_indices[indices], minlength=len(old_sizes))
        for indices in (removed, added)
    )
    union_sizes = old_sizes + n_added
    return {
        "removed": to_list_array(digests[removed], lengths_to_offsets(n_removed)),
        "added": to_list_array(digests[added], lengths_to_offsets(n_added)),
        "likeness": np.where(
            union_sizes > 0, (old_sizes - n_removed) / np.maximum(union_sizes, 1), 1.0
        ),
    }


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _count_entries(sketches: np.ndarray) -> np.ndarray:
    return sketches["count"][:, 0].sum(axis=1, dtype=np.int64)


def _serialize_sketches(sketches: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(sketch.tobytes()) for sketch in sketches], pa.string()
    )


def _deserialize_sketches(fingerprints: pa.Array, width: int) -> np.ndarray:
    empty_sketch = bytes(_SKETCH_DEPTH * width * _CELL_DTYPE.itemsize)
    sketches = [
        empty_sketch if encoded is None else base64.b64decode(encoded)
        for encoded in fingerprints.to_pylist()
    ]
    if any(len(sketch) != len(empty_sketch) for sketch in sketches):
        raise ValueError(f"A fingerprint does not have the width {width}.")
    return np.frombuffer(b"".join(sketches), _CELL_DTYPE).reshape(
        -1, _SKETCH_DEPTH, width
    )

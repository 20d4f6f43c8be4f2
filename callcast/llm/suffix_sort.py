"""Sort one bucket of suffixes with multikey quicksort and find its duplicate windows.

A suffix record represents consecutive windows that share an anchor. ``ahead`` is the text starting at the anchor
and ``behind`` is the preceding text, reversed. The windows start between ``nearest`` and ``farthest`` bytes before
the anchor, and bytes outside all of them are zeroed. Texts are compared in 8-byte tokens.
"""

import numpy as np
import pyarrow as pa

from callcast.llm.arrays import cut, mix64, lengths_to_offsets, concat_ranges

TOKEN_BYTES = 8
# Every window contains at least this many bytes starting at its anchor.
PREFIX_BYTES = 4 * TOKEN_BYTES
MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint, window binary"


def suffix_record_dtype(window_size: int) -> np.dtype:
    """Return the record dtype for ``window_size``. The bytes before ``nearest`` form a unique suffix sort key."""
    ahead_bytes, behind_bytes = (
        -(-length // TOKEN_BYTES) * TOKEN_BYTES
        for length in (window_size, window_size - PREFIX_BYTES)
    )
    key_fields = [("ahead", "u1", (ahead_bytes,)), ("doc_id", ">i8"), ("anchor", ">i4")]
    return np.dtype(
        [
            *key_fields,
            ("nearest", "<i2"),
            ("farthest", "<i2"),
            ("behind", "u1", (behind_bytes,)),
        ]
    )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``tokens``, following Bentley and Sedgewick (1997).

    Each segment is partitioned three ways around a pivot token, and only the equal partition advances to the next
    token. All unsorted segments are partitioned in one vectorized step instead of recursively.
    """
    order = np.arange(len(tokens))
    starts = np.array([0])
    sizes = np.array([len(tokens)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        bounds = lengths_to_offsets(sizes)
        row_idx = order[positions]
        keys = tokens[row_idx, np.repeat(depths, sizes)]
        pivot_offsets = mix64(
            (starts * len(tokens) + sizes + depths).astype(np.uint64)
        ) % sizes.astype(np.uint64)
        pivots = np.repeat(keys[bounds[:-1] + pivot_offsets.astype(np.int64)], sizes)
        partitions = []
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, bounds[:-1], dtype=np.int64)
            order[concat_ranges(starts, counts)] = row_idx[mask]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def find_repeated_windows(records: np.ndarray, window_size: int) -> pa.Table:
    """Return one bucket's duplicate spans and boundary candidates as ``MATCHES_SCHEMA`` rows.

    A row with a null ``window`` is a span duplicated within the bucket. A window that matches the first or last
    suffix from its anchor onward may also occur in an adjacent bucket; each distinct one is emitted with its bytes.
    """
    records = records[multikey_quicksort(_bytes_to_tokens(records["ahead"]))]
    prefixes = records["ahead"][:, :PREFIX_BYTES]
    same_prefix = np.concatenate(
        [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
    )
    records = records[same_prefix[:-1] | same_prefix[1:]]
    lcp_ahead = _compute_lcp_array(records["ahead"])
    order_behind = multikey_quicksort(_bytes_to_tokens(records["behind"]))
    lcp_behind = _compute_lcp_array(records["behind"][order_behind])
    rank_behind = np.argsort(order_behind)

    nearest = records["nearest"].copy()
    farthest = records["farthest"].copy()
    min_offset = np.full(len(records), window_size)
    max_offset = np.full(len(records), -1)
    boundary_windows = []
    for offset in range(window_size - PREFIX_BYTES + 1):
        row_idx = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        # Two windows are equal if they belong to the same run in both the forward and backward sort orders.
        run_ahead = np.cumsum(lcp_ahead < window_size - offset)
        run_behind = np.cumsum(lcp_behind < offset)
        run_keys = (
            run_ahead[row_idx] * (len(records) + 1) + run_behind[rank_behind[row_idx]]
        )
        _, first_idx, inverse, counts = np.unique(
            run_keys, return_index=True, return_inverse=True, return_counts=True
        )
        repeated = row_idx[counts[inverse] > 1]
        distinct = row_idx[first_idx]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
        boundary_idx = distinct[
            (run_ahead[distinct] == run_ahead[0])
            | (run_ahead[distinct] == run_ahead[-1])
        ]
        boundary_windows.append((boundary_idx, np.full(len(boundary_idx), offset)))

    matched = max_offset >= 0
    matches = _build_matches_table(
        records[matched],
        max_offset[matched],
        window_size - min_offset[matched],
        pa.nulls(matched.sum(), pa.binary()),
    )
    boundary_idx, offsets = map(np.concatenate, zip(*boundary_windows))
    candidates = _build_matches_table(
        records[boundary_idx],
        offsets,
        window_size - offsets,
        _extract_window_bytes(records[boundary_idx], offsets, window_size),
    )
    return pa.concat_tables([matches, candidates])


def _bytes_to_tokens(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each row and the previous row."""
    mismatches = rows[1:] != rows[:-1]
    return np.concatenate(
        [
            [0],
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]),
        ]
    )


def _extract_window_bytes(
    records: np.ndarray, anchor_offsets: np.ndarray, window_size: int
) -> pa.Array:
    data = np.hstack([records["behind"][:, ::-1], records["ahead"]])
    columns = (records["behind"].shape[1] - anchor_offsets)[:, None] + np.arange(
        window_size
    )
    return cut(
        np.take_along_axis(data, columns, axis=1),
        window_size * np.arange(len(records) + 1),
        pa.binary(),
    )


def _build_matches_table(
    records: np.ndarray, n_before: np.ndarray, n_after: np.ndarray, windows: pa.Array
) -> pa.Table:
    doc_ids = records["doc_id"].astype(np.int64)
    anchors = records["anchor"].astype(np.int64)
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": anchors - n_before,
            "end": anchors + n_after,
            "window": windows,
        }
    )

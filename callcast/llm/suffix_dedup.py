"""Remove duplicate substrings of a minimum length using a distributed sparse suffix array.

A window is a ``min_bytes``-byte substring of one text. Its anchor (minimizer) is the position whose 32-byte prefix
has the lowest hash. The anchor depends only on the window's content, so identical windows have the same anchor
offset and only the suffixes at anchors need sorting: one in 85 for 200-byte windows. Hashes are only used to select
suffixes; matching compares the actual bytes.

Suffixes are range-partitioned into buckets by their leading tokens using sampled splitters. Ties are broken by
position, so a heavily duplicated substring is spread evenly over many buckets. Each bucket is sorted and searched
independently, and the windows at both ends are then compared across bucket boundaries.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
)

from callcast.llm.arrays import (
    GOLDEN_RATIO_64,
    cut,
    flatten_bytes,
    to_list_array,
    map_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
    segment_sums,
)
from callcast.llm.suffix_sort import (
    MATCHES_SCHEMA,
    PREFIX_BYTES,
    suffix_record_dtype,
    find_repeated_windows,
)
from callcast.llm.tables import (
    hash_sample,
    deduplicate_by_id,
    cleanup_shuffle_files,
    with_running_total,
    materialize,
    select_text_columns,
)
from callcast.runtime import get_shuffle_partitions

# Size limit for the broadcast splitters. Once it is reached, buckets get larger instead.
MAX_SPLITTER_BYTES = 2**26
_SAMPLES_PER_BUCKET = 32
_EXCERPTS = 4096
_EXCERPT_BYTES = 1024
_COMMON_BITS = 22
_COMMON_COPIES = 3
_SEGMENT_BYTES, _PARCEL_BYTES = 2**16, 2**25


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each document.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in the input,
    including overlapping occurrences and those in the same text. All occurrences are removed. Matches never cross
    document boundaries. ``spans`` lists the maximal removed ranges by ``start`` and exclusive ``end``. ``kept`` is
    binary because a span boundary may split a multi-byte character.

    Null and empty texts have zero bytes. Rows with a null id are dropped and the rest are deduplicated by id. Each
    task sorts about ``bucket_suffixes`` suffixes at a time.
    """
    if not PREFIX_BYTES < min_bytes < 2**15:
        raise ValueError(
            f"min_bytes must lie between {PREFIX_BYTES + 1} and {2**15 - 1}."
        )
    docs, sc = (
        deduplicate_by_id(select_text_columns(docs)),
        docs.sparkSession.sparkContext,
    )
    frequent_prefixes = sc.broadcast(_find_frequent_prefixes(docs))
    splitters = sc.broadcast(
        _sample_splitters(docs, min_bytes, bucket_suffixes, frequent_prefixes)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(
            _generate_suffix_records(batches, min_bytes, frequent_prefixes.value)
        ):
            yield _compress_by_bucket(records, splitters.value)

    def find_bucket_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if data := b"".join(
            zstandard.decompress(payload.as_py())
            for rows in batches
            for payload in rows["parcel"]
        ):
            yield from find_repeated_windows(
                np.frombuffer(data, suffix_record_dtype(min_bytes)), min_bytes
            ).to_batches()

    buckets = docs.mapInArrow(
        partition_suffixes, "bucket int, parcel binary"
    ).repartitionById(len(splitters.value) + 1, "bucket")
    matches = materialize(buckets.mapInArrow(find_bucket_matches, MATCHES_SCHEMA))
    cleanup_shuffle_files(docs.sparkSession)

    candidates = matches.filter(col("window").isNotNull())
    boundary_matches = candidates.join(
        candidates.groupBy("window").count().filter("count > 1"), "window", "left_semi"
    )
    duplicates = matches.filter(col("window").isNull()).unionByName(boundary_matches)
    spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return map_slices(
        docs.join(spans.hint("shuffle_hash"), "doc_id", "left"), _remove_spans, schema
    )


def _hash_prefixes(data: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of every ``PREFIX_BYTES``-byte substring of ``data``."""
    hashes = np.ndarray(len(data) - 3, "<u4", np.ascontiguousarray(data), strides=1)
    hashed_bytes = 4
    while hashed_bytes < PREFIX_BYTES:
        hashes = hashes * np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> np.uint32(15)))[:-hashed_bytes] + hashes[
            hashed_bytes:
        ]
        hashed_bytes *= 2
    return hashes * np.uint32(0x85EBCA6B)


def _find_frequent_prefixes(docs: DataFrame) -> np.ndarray:
    """Return a boolean lookup table, indexed by hash, of the prefixes that are frequent in a bounded sample.

    A window is anchored at a frequent prefix only if it has no alternative, so the many distinct windows around a
    common substring do not all sort to the same position. This reduces skew and does not affect the result.
    """
    sample = hash_sample(docs, _EXCERPTS, "doc_id").select(
        "doc_id", col("text").cast("binary")
    )
    start = 1 + pmod(
        F.hash("doc_id"), greatest(length("text") - _EXCERPT_BYTES + 1, lit(1))
    )
    excerpts = sample.select(substring("text", start, _EXCERPT_BYTES)).collect()
    sample_bytes = np.frombuffer(
        b"".join(row[0] for row in excerpts).ljust(PREFIX_BYTES), np.uint8
    )
    hashes, counts = np.unique(_hash_prefixes(sample_bytes), return_counts=True)
    is_frequent = np.zeros(2**_COMMON_BITS, bool)
    is_frequent[hashes[counts >= _COMMON_COPIES] >> np.uint32(32 - _COMMON_BITS)] = True
    return is_frequent


def _select_anchors(
    data: np.ndarray, window_size: int, frequent_prefixes: np.ndarray
) -> np.ndarray:
    """Return the anchor position of each window in ``data``, choosing the leftmost when hashes tie."""
    hashes = _hash_prefixes(data).astype(np.int64)
    hashes += frequent_prefixes[hashes >> (32 - _COMMON_BITS)] * 2**32
    minima = (hashes << 24) | np.arange(len(hashes))
    width = 1
    n_candidates = window_size - PREFIX_BYTES + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & (2**24 - 1)


def _generate_suffix_records(
    batches: Iterable[pa.RecordBatch], window_size: int, frequent_prefixes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield suffix records that cover every window of every text exactly once."""
    dtype = suffix_record_dtype(window_size)
    (ahead_bytes,), (behind_bytes,) = dtype["ahead"].shape, dtype["behind"].shape
    for rows in slice_batches(batches):
        data, offsets = flatten_bytes(rows["text"])
        padded = np.pad(data, (behind_bytes, ahead_bytes))
        sizes = np.diff(offsets)
        tails = np.minimum(sizes, window_size - 1)
        has_window = np.repeat(
            np.tile([True, False], len(rows)),
            np.column_stack([sizes - tails, tails]).reshape(-1),
        )
        for base in range(0, len(data) - window_size + 1, _SEGMENT_BYTES):
            starts = np.flatnonzero(has_window[base : base + _SEGMENT_BYTES])
            anchors = _select_anchors(
                data[base : base + _SEGMENT_BYTES + window_size - 1],
                window_size,
                frequent_prefixes,
            )[starts]
            first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
            last_idx = np.flatnonzero(np.diff(anchors, append=-1))
            records = np.zeros(len(first_idx), dtype)
            positions = base + anchors[first_idx]
            doc_idx = np.searchsorted(offsets, positions, side="right") - 1
            records["doc_id"], records["anchor"] = (
                rows["doc_id"].to_numpy()[doc_idx],
                positions - offsets[doc_idx],
            )
            records["nearest"], records["farthest"] = (
                anchors[last_idx] - starts[last_idx],
                anchors[first_idx] - starts[first_idx],
            )
            mask = (
                np.arange(ahead_bytes, dtype=np.int16)
                < window_size - records["nearest"][:, None]
            )
            records["ahead"] = (
                sliding_window_view(padded, ahead_bytes)[positions + behind_bytes]
                * mask
            )
            mask = (
                np.arange(behind_bytes, dtype=np.int16) < records["farthest"][:, None]
            )
            records["behind"] = (
                sliding_window_view(padded, behind_bytes)[positions][:, ::-1] * mask
            )
            yield records


def _extract_sort_keys(records: np.ndarray) -> np.ndarray:
    _, key_bytes = records.dtype.fields["nearest"]
    return np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize)[:, :key_bytes]
    )


def _sample_splitters(
    docs: DataFrame,
    window_size: int,
    bucket_suffixes: int,
    frequent_prefixes: Broadcast,
) -> np.ndarray:
    """Return evenly spaced keys from a sample of all suffixes. Spark sorts the sample; only splitters are collected."""
    _, key_bytes = suffix_record_dtype(window_size).fields["nearest"]
    sample_interval = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _generate_suffix_records(
            batches, window_size, frequent_prefixes.value
        ):
            hashes = mix64(
                records["doc_id"].astype(np.uint64) * GOLDEN_RATIO_64
                + records["anchor"].astype(np.uint64)
            )
            keys = _extract_sort_keys(records[hashes % np.uint64(sample_interval) == 0])
            if len(keys):
                yield pa.record_batch(
                    {
                        "key": cut(
                            keys, key_bytes * np.arange(len(keys) + 1), pa.binary()
                        )
                    }
                )

    sampled = materialize(docs.mapInArrow(sample_keys, "key binary"))
    n_samples = sampled.count()
    target_buckets = max(
        n_samples // _SAMPLES_PER_BUCKET, get_shuffle_partitions(docs.sparkSession)
    )
    stride = n_samples // min(target_buckets, MAX_SPLITTER_BYTES // key_bytes) + 1
    ranked = with_running_total(sampled, "rank", lit(1), ["key"])
    splitter_rows = (
        ranked.filter(col("rank") % stride == stride - 1).select("key").collect()
    )
    return np.sort(np.array([bytes(key) for (key,) in splitter_rows], f"S{key_bytes}"))


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for array in arrays:
        buffer += array.tobytes()
        if len(buffer) >= _PARCEL_BYTES:
            yield np.frombuffer(buffer, array.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, array.dtype)


def _compress_by_bucket(records: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """Group records by bucket and compress each group, which halves the shuffle size compared with individual rows."""
    buckets = np.searchsorted(
        splitters, _extract_sort_keys(records).view(splitters.dtype)[:, 0]
    )
    order = np.argsort(buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=3)
    payloads = [
        compressor.compress(records.take(indices).tobytes())
        for indices in np.split(order, bucket_starts[1:])
    ]
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), "parcel": payloads})


def _remove_spans(rows: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(rows["text"])
    spans = rows["spans"].flatten()
    doc_idx = offsets_to_segment_ids(
        lengths_to_offsets(rows["spans"].value_lengths().fill_null(0).to_numpy())
    )
    # Leave a gap between texts so that spans from adjacent documents are not merged.
    shift = offsets[doc_idx] + doc_idx
    starts = spans.field("start").to_numpy()
    ends = np.maximum.accumulate(spans.field("end").to_numpy() + shift) - shift
    is_new_span = np.ones(len(spans) + 1, bool)
    is_new_span[1:-1] = (starts + shift)[1:] > (ends + shift)[:-1]
    starts = starts[is_new_span[:-1]]
    ends = ends[is_new_span[1:]]
    doc_idx = doc_idx[is_new_span[:-1]]

    bounds = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + offsets[doc_idx, None]).reshape(-1),
            [len(data)],
        ]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(rows) + 1))
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        "kept": cut(
            retained_bytes,
            offsets - lengths_to_offsets(segment_sums(ends - starts, span_offsets)),
            pa.binary(),
        ),
    }

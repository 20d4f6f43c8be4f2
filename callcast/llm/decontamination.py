"""Detect benchmark items in documents, even when their sentences are reordered or interleaved with other text.

Words are lowercase alphanumeric runs, and a seed is an n-gram of ``min_tile`` words. Documents and items are joined
on shared seeds and then compared by greedy string tiling. A document is contaminated if its tiles cover enough of
an item.

The corpus is scanned once and its text is not shuffled. A fixed-size Bloom filter identifies seeds that may occur in
the benchmark, and only the words they cover are retained. Every tile lies within those words, so this prefilter does
not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    posexplode,
    sequence,
    shiftright,
    size,
    when,
)

from callcast.llm.arrays import to_list_array, map_slices, mix64, concat_ranges
from callcast.llm.tables import (
    join_summary,
    deduplicate_by_id,
    materialize,
    select_text_columns,
)
from callcast.llm.tiling import find_greedy_tiles
from callcast.llm.words import karp_rabin_hash, plain_words

# Cap the Bloom filter at 32 MiB. A larger benchmark only sends more false positives to the join.
MAX_FILTER_BITS = 2**28
_BITS_PER_SEED, _PAGE_BITS = 1024, 2**18
_TILED = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_word int, doc_word int, n_words int>>"
_TILE_LIST = pa.list_(
    pa.struct({"item_word": pa.int32(), "doc_word": pa.int32(), "n_words": pa.int32()})
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_coverage`` of the item's words.

    ``coverage`` is the fraction covered, and ``tiles`` lists each tile's zero-based word offsets in the item and
    the document, plus its length. ``benchmark`` must have ``item_id`` and ``text`` columns. Both inputs are
    deduplicated by ID, and rows with a null ID are dropped. Null texts and texts shorter than ``min_tile`` words
    never match.
    """
    item_texts = deduplicate_by_id(
        select_text_columns(benchmark.select(col("item_id").alias("doc_id"), "text"))
    )
    items = materialize(
        _extract_candidate_excerpts(item_texts, min_tile, None).withColumnRenamed(
            "doc_id", "item_id"
        )
    )
    excerpts = materialize(
        _extract_candidate_excerpts(
            deduplicate_by_id(select_text_columns(docs)), min_tile, _seed_filter(items)
        )
    )

    doc_seeds = excerpts.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )
    seed_matches = doc_seeds.join(
        _select_discriminative_seeds(items, min_tile, min_coverage), "seed"
    )
    pairs = (
        seed_matches.select("doc_id", "item_id")
        .distinct()
        .join(excerpts.drop("seeds"), "doc_id")
    )
    pairs = pairs.join(
        items.select("item_id", col("words").alias("item_words")), "item_id"
    )

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item_words"], batch["words"], batch["places"])
            coverage, tiles = zip(
                *(
                    _tile_pair(*(cell.values.to_numpy() for cell in row), min_tile)
                    for row in rows
                )
            )
            tile_columns = {
                "coverage": pa.array(coverage),
                "tiles": pa.array(tiles, _TILE_LIST),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "item_id": batch["item_id"]} | tile_columns
            )

    return pairs.mapInArrow(tile_batches, _TILED).filter(
        col("coverage") >= min_coverage
    )


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Deduplicate by ID and drop documents flagged by :func:`find_contamination`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = (
        find_contamination(docs, benchmark, min_tile, min_coverage)
        .select("doc_id")
        .distinct()
    )
    return docs.join(contaminated_ids.hint("shuffle_hash"), "doc_id", "left_anti")


def _extract_candidate_excerpts(
    docs: DataFrame, min_tile: int, seed_filter: np.ndarray | None
) -> DataFrame:
    """Extract the ``seeds`` that pass the filter, the ``words`` they cover and the word positions (``places``).

    Documents with no such seeds are dropped.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        words, offsets = plain_words(batch["text"])
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_tile + 1, 0)
        )
        seeds = mix64(karp_rabin_hash(words, starts, min_tile)).view(np.int64)
        if (bits := broadcast_filter.value) is not None:
            for shift in (0, 32):
                bit_index = (seeds >> shift) & (8 * len(bits) - 1)
                is_set = (bits[bit_index >> 3] >> (bit_index & 7)) & 1 == 1
                starts, seeds = starts[is_set], seeds[is_set]
        covered_indices = np.unique(starts[:, None] + np.arange(min_tile))
        positions = (
            covered_indices
            - offsets[np.searchsorted(offsets, covered_indices, side="right") - 1]
        )
        return {
            "doc_id": batch["doc_id"],
            "seeds": to_list_array(seeds, np.searchsorted(starts, offsets)),
            "words": to_list_array(
                words[covered_indices].view(np.int64),
                np.searchsorted(covered_indices, offsets),
            ),
            "places": to_list_array(
                positions.astype(np.int32), np.searchsorted(covered_indices, offsets)
            ),
        }

    schema = (
        "doc_id bigint, seeds array<bigint>, words array<bigint>, places array<int>"
    )
    return map_slices(docs, extract_excerpts, schema).filter(size("seeds") > 0)


def _seed_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter indexed by both halves of each seed hash. Its pages are packed on the executors."""
    seeds = items.select(explode("seeds").alias("seed"))
    n_bits = min(
        max(2 ** (seeds.count() * _BITS_PER_SEED).bit_length(), _PAGE_BITS),
        MAX_FILTER_BITS,
    )
    bit_indices = array(
        *(shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in (0, 32))
    )
    set_bits = seeds.select(explode(bit_indices).alias("bit")).distinct()

    def pack_page(page: pa.Table) -> pa.Table:
        flags = (
            np.bincount(page["bit"].to_numpy() % _PAGE_BITS, minlength=_PAGE_BITS) > 0
        )
        return pa.table(
            {
                "page": page["page"][:1],
                "bits": [np.packbits(flags, bitorder="little").tobytes()],
            }
        )

    bits_by_page = set_bits.withColumn("page", expr(f"bit DIV {_PAGE_BITS}")).groupBy(
        "page"
    )
    pages = np.zeros((n_bits // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page, bits in bits_by_page.applyInArrow(
        pack_page, "page bigint, bits binary"
    ).collect():
        pages[page] = np.frombuffer(bits, np.uint8)
    return pages.reshape(-1)


def _select_discriminative_seeds(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys for each benchmark item.

    A phrase common to many items would join each of them to every document that contains it. To limit this
    fan-out, an item uses only its unique seeds when its shared seeds alone cannot reach ``min_coverage``.
    """
    seeds = items.select(
        "item_id",
        size("words").alias("size"),
        posexplode("seeds").alias("place", "seed"),
    )
    seed_summary = seeds.groupBy("seed").agg(
        (F.min("item_id") != F.max("item_id")).alias("shared")
    )
    shared_positions = when(
        col("shared"), sequence("place", col("place") + min_tile - 1)
    )
    shared_coverage = size(
        array_distinct(flatten(collect_list(shared_positions)))
    ) / F.max("size")
    unique_seeds = collect_set(when(~col("shared"), col("seed")))
    selected_seeds = when(shared_coverage < min_coverage, unique_seeds).otherwise(
        collect_set("seed")
    )
    seeds_by_item = (
        join_summary(seeds, seed_summary, "seed")
        .groupBy("item_id")
        .agg(selected_seeds.alias("seeds"))
    )
    return seeds_by_item.select("item_id", explode("seeds").alias("seed"))


def _tile_pair(
    item_words: np.ndarray, words: np.ndarray, places: np.ndarray, min_tile: int
) -> tuple[float, list]:
    # Insert a sentinel at each gap in the excerpt so that no tile spans omitted words.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    words, places = np.insert(words, gaps, 0), np.insert(places, gaps, -1)
    tiles = find_greedy_tiles(
        item_words.view(np.uint64), words.view(np.uint64), min_tile
    )
    return sum(length for *_, length in tiles) / len(item_words), sorted(
        (i, int(places[j]), n) for i, j, n in tiles
    )

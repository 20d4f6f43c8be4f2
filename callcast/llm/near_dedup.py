"""Cluster near-duplicate documents with a chosen-path similarity join.

1. Documents with identical shingle sets are deduplicated.
2. The rest are partitioned by independent chosen-path trees until their nodes are small. This step shuffles ids
   and MinHash signatures rather than texts.
3. Nodes with the same minimum document id mostly hold the same documents in different trees. They are merged into
   one candidate pool, whose texts are fetched once and compared exhaustively on their full shingle sets. Only
   spanning edges are emitted.
4. Branching cannot shrink a large cluster of near duplicates. Its pool is split into cells of bounded size, which
   connects most of it. Documents still outside its largest component are then compared with the whole pool, cell
   by cell, so a pair that shares a leaf is skipped only if it is already connected.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh3_128_digest

from callcast.llm import chosen_path
from callcast.llm.arrays import (
    cut,
    flatten_bytes,
    map_slices,
    offsets_to_segment_ids,
    slice_batches,
)
from callcast.llm.tables import (
    join_summary,
    deduplicate_by_id,
    cleanup_shuffle_files,
    materialize,
    select_text_columns,
)
from callcast.operators.components import connected_components
from callcast.runtime import repartition_for_parallelism

# Tree levels expanded in each stage. Node sizes are computed after every stage.
_LEVELS_PER_STAGE = (3, 3)
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, high bigint, low bigint, tokens binary"
)
_SET_DIGEST_COLUMNS = ["high", "low"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    cell_docs: int = 256,
    cell_shingles: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Words are delimited by ASCII whitespace, with A to Z lowercased. Two documents share an edge if their shingle
    sets have a Jaccard similarity of at least ``threshold``. Every edge is verified on the full sets, and a pair
    exactly at the threshold is found with probability at least ``recall``. Each component is identified by its
    minimum id, and that document is kept. A task compares about ``cell_docs`` documents or ``cell_shingles``
    shingles at a time.

    A text shorter than a shingle counts as one shingle. Texts that are null or have no words never match. Rows with
    a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(select_text_columns(docs))
    sketches = materialize(
        map_slices(
            docs, lambda batch: _build_sketches(batch, shingle_words), _SKETCH_SCHEMA
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    non_empty = materialize(
        join_summary(
            non_empty,
            non_empty.groupBy(_SET_DIGEST_COLUMNS).agg(
                F.min("doc_id").alias("original")
            ),
            _SET_DIGEST_COLUMNS,
        )
    )
    load = least(
        greatest(col("n_shingles") / cell_shingles, lit(1 / cell_docs)), lit(0.5)
    )
    representatives = non_empty.filter("doc_id = original").select(
        "doc_id", load.alias("load"), "tokens"
    )

    pools = _build_candidate_pools(
        _find_leaf_members(representatives, threshold, recall)
    )
    cleanup_shuffle_files(docs.sparkSession)
    candidate_docs = materialize(
        docs.join(pools.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    )
    cleanup_shuffle_files(docs.sparkSession)

    # Replicate each pool's minimum-id document to all of its cells so that components can connect across cells.
    cells = pools.select(
        xxhash64("pool", _assign_cell("total")).alias("cell"),
        explode(array("doc_id", "pool")),
    )
    edges = _compare_within_cells(
        cells.toDF("cell", "doc_id"), candidate_docs, shingle_words, threshold
    )
    components = connected_components(edges)
    oversized_pools = pools.filter("total > 1")
    if not oversized_pools.isEmpty():
        edges = edges.union(
            _compare_within_cells(
                _build_unresolved_cells(oversized_pools, components),
                candidate_docs,
                shingle_words,
                threshold,
            )
        )
        components = connected_components(edges)

    labels = non_empty.select("doc_id", "original").join(
        components.toDF("original", "component"), "original", "left"
    )
    labelled = sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    labelled = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, original, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, one row per id, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")


def _build_sketches(batch: pa.RecordBatch, shingle_words: int) -> dict:
    shingle_sets = chosen_path.build_shingle_sets(batch["text"], shingle_words)
    digests = np.frombuffer(
        b"".join(xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets),
        np.int64,
    )
    signatures = chosen_path.compute_minhash_signatures(shingle_sets).view(np.uint8)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "high": digests[0::2],
        "low": digests[1::2],
        "tokens": cut(
            signatures,
            signatures.shape[1] * np.arange(len(shingle_sets) + 1),
            pa.binary(),
        ),
    }


def _find_leaf_members(
    representatives: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return the members of non-singleton leaves, each with its ``load`` and the leaf's minimum id as ``pool``."""
    n_trees = chosen_path.required_tree_count(threshold, sum(_LEVELS_PER_STAGE), recall)
    frontier = representatives.withColumn(
        "nodes", array(*(xxhash64(lit(tree)) for tree in range(n_trees)))
    )
    leaves = []
    for levels in _LEVELS_PER_STAGE[:-1]:
        members = _descend(frontier, levels, threshold)
        leaves.append(members.filter("total <= 1"))
        oversized_nodes = (
            members.filter("total > 1")
            .groupBy("doc_id")
            .agg(collect_list("node").alias("nodes"))
        )
        frontier = representatives.join(oversized_nodes, "doc_id")
    return reduce(
        DataFrame.union, leaves, _descend(frontier, _LEVELS_PER_STAGE[-1], threshold)
    ).select("pool", "doc_id", "load")


def _descend(frontier: DataFrame, levels: int, threshold: float) -> DataFrame:
    """Expand each document's ``nodes`` by ``levels``, sum the load per resulting node and prune singleton nodes."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = (
                flatten_bytes(batch["tokens"])[0]
                .view("<u2")
                .reshape(-1, chosen_path.NUM_PERMUTATIONS)
            )
            row_indices = offsets_to_segment_ids(batch["nodes"].offsets.to_numpy())
            nodes = batch["nodes"].flatten().to_numpy()
            row_indices, nodes = chosen_path.expand_nodes(
                signatures, row_indices, nodes.view(np.uint64), levels, threshold
            )
            yield batch.select(["doc_id", "load"]).take(row_indices).append_column(
                "node", pa.array(nodes.view(np.int64))
            )

    members = frontier.mapInArrow(
        expand_batches, "doc_id bigint, load double, node bigint"
    )
    node_stats = members.groupBy("node").agg(
        _total_load(), F.min("doc_id").alias("pool"), F.max("doc_id").alias("last")
    )
    return materialize(
        join_summary(members, node_stats.filter("pool < last").drop("last"), "node")
    )


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Deduplicate ``members`` and add each pool's ``total`` load."""
    members = members.distinct()
    return materialize(
        join_summary(members, members.groupBy("pool").agg(_total_load()), "pool")
    )


def _total_load() -> Column:
    """Sum ``load``, measured in cells. Decimal arithmetic makes the result independent of row order."""
    return F.sum(col("load").cast("decimal(8, 7)")).alias("total")


def _assign_cell(total_col: str) -> Column:
    return pmod(xxhash64("pool", "doc_id"), ceil(total_col).cast("bigint"))


def _build_unresolved_cells(
    oversized_pools: DataFrame, components: DataFrame
) -> DataFrame:
    """Build cells that pair each document outside its pool's largest component with every other pool member.

    Pools with the same largest component are merged so that its documents are fetched only once.
    """
    labelled = oversized_pools.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled = materialize(labelled.withColumn("label", coalesce("label", "doc_id")))
    largest_components = (
        labelled.groupBy("pool", "label")
        .count()
        .groupBy("pool")
        .agg(expr("max((count, label)).label AS main"))
    )
    members = join_summary(labelled, largest_components, "pool")
    members = _build_candidate_pools(
        members.selectExpr("main AS pool", "doc_id", "load", "label != main AS outside")
    )
    members = join_summary(
        members,
        members.filter("outside").groupBy("pool").agg(_total_load().alias("outer")),
        "pool",
    )

    def explode_cell_indices(total_col: str) -> Column:
        return explode(
            sequence(lit(0).cast("bigint"), ceil(total_col).cast("bigint") - 1)
        )

    grid_row = _assign_cell("outer").alias("row")
    grid_column = _assign_cell("total").alias("column")
    unresolved_cells = members.filter("outside").select(
        "pool", grid_row, explode_cell_indices("total").alias("column"), "doc_id"
    )
    member_cells = members.select(
        "pool", explode_cell_indices("outer").alias("row"), grid_column, "doc_id"
    )
    return unresolved_cells.union(member_cells).select(
        xxhash64("pool", "row", "column").alias("cell"), "doc_id"
    )


def _compare_within_cells(
    cells: DataFrame, docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components within each cell."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in slice_batches(batches)
            for member in zip(
                batch["cell"].to_pylist(),
                batch["doc_id"].to_pylist(),
                chosen_path.build_shingle_sets(batch["text"], shingle_words),
            )
        )
        for _, cell_members in groupby(members, key=lambda member: member[0]):
            _, doc_ids, shingle_sets = zip(*cell_members)
            doc_ids = np.array(doc_ids)
            roots = doc_ids[chosen_path.cluster_by_jaccard(shingle_sets, threshold)]
            if (is_non_root := roots != doc_ids).any():
                yield pa.record_batch(
                    {"a": doc_ids[is_non_root], "b": roots[is_non_root]}
                )

    cells_by_doc = cells.groupBy("doc_id").agg(collect_set("cell").alias("cells"))
    cell_texts = docs.join(cells_by_doc.hint("shuffle_hash"), "doc_id").select(
        explode("cells").alias("cell"), *docs.columns
    )
    return materialize(
        repartition_for_parallelism(cell_texts, "cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(compare_partition, "a long, b long")
    )

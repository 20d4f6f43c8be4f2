"""Cluster calls that are close in space and time into events, avoiding all-pairs comparison in dense areas.

Space and time are divided into grid cells so small that any two calls in one cell are linked, and cells are grouped
into blocks. Calls in sparse blocks are compared pairwise, in one shuffle of narrow rows.

In and around dense blocks, only neighbouring cells need comparing, and their bounding boxes resolve nearly all of
those pairs (following Gan and Tao, "DBSCAN Revisited", 2015). Of the rest, a pair with a small cell is resolved by
comparing its calls, and a pair of two dense cells by subdividing both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from callcast.functions.clock import MINUTE_MS
from callcast.functions.geo import project_to_mercator, has_valid_coordinates
from callcast.operators.components import connected_components, reduce_to_spanning_edges
from callcast.operators.joins import join_lookup
from callcast.runtime import (
    materialize,
    materialize_with_metrics,
    estimate_num_partitions,
)

# Cell side as a fraction of the link radius. The diagonal is then within the radius; a link spans at most two cells.
_SIDE, _SPAN = 0.7, 2
# The neighbour search joins on blocks of cells, which bounds the size of a join group regardless of skew.
# Per axis, in cells: the block size, and how far a link extends backward and forward.
_BLOCKS = {"slot": (4, 0, 1), "east": (8, _SPAN, _SPAN), "north": (8, _SPAN, _SPAN)}
_QUIET_BLOCK_CALLS = 256
_CALLS_PER_TASK = 500_000
_SMALL_CELL_CALLS = 16
_SPLIT = 4


def link_incidents_into_events(
    bronze_df: DataFrame, metres: float = 100.0, window_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Label each incident that has valid coordinates and a call time with its event's minimum id and size.

    Two incidents are linked if any of their rows are within both thresholds; an event is a connected component.
    """
    calls = (
        bronze_df.filter(
            expr("incident_id IS NOT NULL AND called_at IS NOT NULL")
            & has_valid_coordinates()
        )
        .withColumns(project_to_mercator())
        .selectExpr("incident_id", "x", "y", "called_at AS t")
    )
    members_df = connected_components(_Grid(metres, window_ms).links(calls)).toDF(
        "incident_id", "event_id"
    )
    with_size_df = join_lookup(
        members_df, members_df.groupBy("event_id").count(), ["event_id"]
    )
    incidents_df = (
        calls.select("incident_id").distinct().join(with_size_df, "incident_id", "left")
    )
    return incidents_df.selectExpr(
        "incident_id",
        "coalesce(event_id, incident_id) AS event_id",
        "coalesce(count, 1) AS event_size",
    )


@dataclass(frozen=True)
class _Grid:
    """Spatiotemporal grid. A cell pair has bounding boxes ``p`` and ``q`` and would link incidents ``a`` and ``b``."""

    metres: float
    window_ms: int

    def links(self, calls: DataFrame) -> DataFrame:
        """Return enough edges between incidents to connect every event."""
        indexed_df = self._in_cells(calls, scale=1).select(*calls.columns, "cell.*")
        block_key = _block_key(
            f"floor({axis} / {size})" for axis, (size, _, _) in _BLOCKS.items()
        )
        keyed_df = indexed_df.selectExpr("*", block_key)
        dense_df = (
            keyed_df.groupBy("block")
            .count()
            .filter(f"count > {_QUIET_BLOCK_CALLS}")
            .select("block")
        )
        dense_df, (dense_count,) = materialize_with_metrics(dense_df, "count(*)")
        sparse_df = join_lookup(
            keyed_df, dense_df, ["block"], "left_anti", at_most=dense_count
        ).drop("block")
        edges_df = self._links_by_call(
            sparse_df,
            estimate_num_partitions(calls.sparkSession, calls.count(), _CALLS_PER_TASK),
        )
        if not dense_count:
            return edges_df
        nearby_df = join_lookup(
            _replicate_to_blocks(indexed_df, both_ways=True),
            dense_df,
            ["block"],
            "left_semi",
            at_most=dense_count,
        )
        return edges_df.union(
            self._links_by_cell(
                materialize(nearby_df.select(*calls.columns).distinct())
            )
        )

    def _links_by_call(self, calls: DataFrame, num_partitions: int) -> DataFrame:
        """Compare each pair of calls in their first shared block. Both sides of the self-join reuse one shuffle.

        The edge count grows quadratically with call density, so edges are reduced within each task.
        """
        replicated_df = (
            _replicate_to_blocks(calls)
            .select("block", "moved", "incident_id", "x", "y", "t")
            .repartition(num_partitions, "block")
        )
        is_close = f"abs(p.t - q.t) <= {self.window_ms} AND {self._reaches('p.x - q.x', 'p.y - q.y')}"
        pairs_df = replicated_df.alias("p").join(
            replicated_df.hint("merge").alias("q"), "block"
        )
        edges_df = pairs_df.filter(
            f"p.incident_id < q.incident_id AND (p.moved & q.moved) = 0 AND {is_close}"
        )
        return reduce_to_spanning_edges(
            edges_df.selectExpr("p.incident_id AS a", "q.incident_id AS b")
        )

    def _links_by_cell(self, calls: DataFrame) -> DataFrame:
        calls = self._in_cells(calls, scale=1)
        boxes_df = materialize(self._boxes(calls))
        pairs_df = self._within_reach(self._neighbours(boxes_df))
        unresolved_df = pairs_df.filter("NOT certain").selectExpr(
            "explode(array(p, q)) AS box"
        )
        cells_df = (
            unresolved_df.union(
                boxes_df.filter("calls > 1").selectExpr(_bounding_box_expr())
            )
            .select("box.cell", "box.lead")
            .distinct()
        )
        cell_calls_df = materialize(join_lookup(calls, cells_df, ["cell"]))
        intra_cell_edges_df = cell_calls_df.selectExpr("lead AS a", "incident_id AS b")
        return reduce(
            DataFrame.union,
            self._between_cells(pairs_df, cell_calls_df),
            intra_cell_edges_df,
        )

    def _between_cells(
        self, pairs_df: DataFrame, calls: DataFrame
    ) -> Iterator[DataFrame]:
        has_small_cell = f"least(p.calls, q.calls) <= {_SMALL_CELL_CALLS}"
        scale = 1
        while True:
            confirmed_df = pairs_df.filter("certain").select("a", "b")
            unresolved_df = pairs_df.filter("NOT certain")
            if scale > 1:
                unresolved_df = materialize(
                    unresolved_df.join(confirmed_df, ["a", "b"], "left_anti")
                )
            yield confirmed_df
            yield self._compare_calls(unresolved_df.filter(has_small_cell), calls)

            dense_pairs_df = unresolved_df.filter(f"NOT {has_small_cell}").selectExpr(
                "a", "b", "p.cell AS one", "q.cell AS other"
            )
            if dense_pairs_df.isEmpty():
                return
            scale *= _SPLIT
            cells_df = dense_pairs_df.selectExpr(
                "explode(array(one, other)) AS cell"
            ).distinct()
            calls = join_lookup(calls, cells_df, ["cell"], "left_semi").withColumn(
                "parent", col("cell")
            )
            calls = materialize(self._in_cells(calls, scale))
            subcells_df = materialize(
                self._boxes(calls, "parent").selectExpr("parent", _bounding_box_expr())
            )
            subcell_pairs_df = dense_pairs_df.join(
                subcells_df.toDF("one", "p"), "one"
            ).join(subcells_df.toDF("other", "q"), "other")
            pairs_df = self._within_reach(subcell_pairs_df)

    def _in_cells(self, calls: DataFrame, scale: int) -> DataFrame:
        east, north = (
            f"floor({axis} / {self.metres * _SIDE}D * {scale})" for axis in "xy"
        )
        cell_expr = f"struct(floor(t / {self.window_ms}) AS slot, {east} AS east, {north} AS north)"
        return calls.withColumn("cell", expr(cell_expr))

    def _boxes(self, calls: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute each cell's bounding box as a flat row; :func:`_bounding_box_expr` packs it into a struct."""
        bounds = (
            f"{agg}({axis}) AS {axis}{suffix}"
            for axis in "xyt"
            for suffix, agg in enumerate(("min", "max"))
        )
        grouped = calls.select("*", "cell.*").groupBy(*extra_keys, *_BLOCKS)
        return grouped.agg(
            *map(expr, ("min(incident_id) AS lead", "count(*) AS calls", *bounds))
        )

    def _neighbours(self, boxes_df: DataFrame) -> DataFrame:
        """Pair each cell with the later cells in the blocks within its link range.

        This is the only large join, so it uses flat rows and a single numeric join key, which sorts fastest.
        """
        left_df = right_df = boxes_df
        for axis, (size, lookback, lookahead) in _BLOCKS.items():
            block_range = f"sequence(floor(({axis} - {lookback}) / {size}), floor(({axis} + {lookahead}) / {size}))"
            left_df = left_df.selectExpr("*", f"explode({block_range}) AS {axis}_block")
            right_df = right_df.selectExpr(
                "*", f"floor({axis} / {size}) AS {axis}_block"
            )
        select_exprs = (
            *boxes_df.columns,
            _block_key(f"{axis}_block" for axis in _BLOCKS),
        )
        return (
            left_df.selectExpr(*select_exprs)
            .alias("p")
            .join(right_df.selectExpr(*select_exprs).hint("merge").alias("q"), "block")
            .filter("p.slot < q.slot OR (p.slot = q.slot AND p.lead < q.lead)")
            .selectExpr(
                "p.lead AS a",
                "q.lead AS b",
                f"{_bounding_box_expr('p.')} AS p",
                f"{_bounding_box_expr('q.')} AS q",
            )
        )

    def _within_reach(self, pairs_df: DataFrame) -> DataFrame:
        """Keep pairs whose bounding boxes allow a link; it is ``certain`` if their farthest corners are in range."""
        min_distances = (
            f"greatest(p.{axis}0 - q.{axis}1, q.{axis}0 - p.{axis}1, 0)"
            for axis in "xy"
        )
        max_distances = (
            f"greatest(p.{axis}1 - q.{axis}0, q.{axis}1 - p.{axis}0)" for axis in "xy"
        )
        candidates_df = pairs_df.filter(
            f"a != b AND q.t0 - p.t1 <= {self.window_ms} AND {self._reaches(*min_distances)}"
        )
        return materialize(
            candidates_df.selectExpr(
                "a", "b", "p", "q", f"{self._reaches(*max_distances)} AS certain"
            )
        )

    def _compare_calls(self, pairs_df: DataFrame, calls: DataFrame) -> DataFrame:
        """Join the calls of each pair's smaller cell to those of the larger cell and check both thresholds."""
        routes_df = pairs_df.selectExpr(
            "if(p.calls <= q.calls, p.cell, q.cell) AS cell",
            "struct(if(p.calls <= q.calls, q.cell, p.cell) AS target, a, b) AS trip",
        )
        source_calls_df = _join_on_cell(calls, routes_df, "trip")
        probes_df = source_calls_df.selectExpr(
            "trip.target AS cell", "struct(x, y, t, trip.a, trip.b) AS visitor"
        )
        is_close = f"abs(t - visitor.t) <= {self.window_ms} AND {self._reaches('x - visitor.x', 'y - visitor.y')}"
        return (
            _join_on_cell(calls, probes_df, "visitor")
            .filter(is_close)
            .select("visitor.a", "visitor.b")
        )

    def _reaches(self, east: str, north: str) -> str:
        return f"pow({east}, 2) + pow({north}, 2) <= {self.metres**2}D"


def _block_key(places: Iterable[str]) -> str:
    return f"xxhash64({', '.join(places)}) AS block"


def _replicate_to_blocks(calls: DataFrame, both_ways: bool = False) -> DataFrame:
    """Replicate each call to its own ``block`` and those in link range ahead of it, and behind if ``both_ways``.

    ``moved`` is a bitmask of the axes along which the block differs from the call's own.
    """
    replicated_df, bit_exprs = calls, []
    for bit, (axis, (size, _, lookahead)) in enumerate(_BLOCKS.items()):
        lookback = lookahead if both_ways else 0
        block_range = f"sequence(floor(({axis} - {lookback}) / {size}), floor(({axis} + {lookahead}) / {size}))"
        replicated_df = replicated_df.selectExpr(
            "*", f"explode({block_range}) AS {axis}_block"
        )
        bit_exprs.append(f"if({axis}_block = floor({axis} / {size}), 0, {2**bit})")
    block_key = _block_key(f"{axis}_block" for axis in _BLOCKS)
    return replicated_df.selectExpr(
        *calls.columns, block_key, f"{' + '.join(bit_exprs)} AS moved"
    )


def _bounding_box_expr(prefix: str = "") -> str:
    """Build a SQL struct of a cell's grid coordinates, minimum incident id, call count and bounds."""
    cell_fields = ", ".join(prefix + axis for axis in _BLOCKS)
    stat_fields = ", ".join(
        prefix + name for name in ("lead", "calls", "x0", "x1", "y0", "y1", "t0", "t1")
    )
    return f"struct(struct({cell_fields}) AS cell, {stat_fields})"


def _join_on_cell(calls: DataFrame, items_df: DataFrame, item_col: str) -> DataFrame:
    """Join each call to every ``item_col`` value for its cell. A cell's items come only from its neighbours."""
    items_by_cell_df = items_df.groupBy("cell").agg(
        expr(f"collect_list({item_col}) AS items")
    )
    joined_df = join_lookup(calls, items_by_cell_df, ["cell"], weight="size(items)")
    return joined_df.selectExpr("x", "y", "t", f"explode(items) AS {item_col}")

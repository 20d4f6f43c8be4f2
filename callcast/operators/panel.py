"""Sparse storage for regularly spaced time series that share one time range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    lag,
    lead,
    unix_date,
)
from pyspark.sql.types import DateType

from callcast.functions.clock import (
    DAY_HOURS,
    date_at,
    hour_at,
    to_epoch_hour,
    date_to_epoch_hour,
)
from callcast.operators.counts import hourly_counts
from callcast.runtime import (
    repartition_for_parallelism,
    materialize,
    materialize_with_metrics,
)
from callcast.schema import SERIES_KEYS


@dataclass(frozen=True)
class Panel:
    """Time series that all run from step ``first`` to step ``last``, with missing steps treated as 0.

    A step is the number of hours since the Unix epoch, or days for a daily panel. ``cells`` has the key columns,
    ``step`` and ``value``, with one row per series and step. Series length is therefore bounded by the time
    range regardless of call volume, so it is safe to use a window or collect a list per series.
    """

    cells: DataFrame
    keys: tuple[str, ...]
    first: int
    last: int
    time_col: str = "called_at_hour"
    value_col: str = "call_count"
    steps_per_day: int = DAY_HOURS

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        time_col: str = "called_at_hour",
        value_col: str = "call_count",
    ) -> Panel:
        """Build a panel from ``counts``, materializing them for downstream reuse and finding their time range.

        ``time_col`` holds hour-aligned timestamps or dates. Extra columns are kept as additional measures.
        """
        is_daily = counts.schema[time_col].dataType == DateType()
        step = (
            unix_date(time_col).cast("bigint") if is_daily else to_epoch_hour(time_col)
        )
        timestamped = counts.filter(isnotnull(time_col))
        with_steps = timestamped.withColumn(time_col, step).withColumnsRenamed(
            {time_col: "step", value_col: "value"}
        )
        cells, (first_step, last_step) = materialize_with_metrics(
            with_steps, "coalesce(min(step), 0)", "coalesce(max(step), -1)"
        )
        return cls(
            cells,
            tuple(keys),
            first_step,
            last_step,
            time_col,
            value_col,
            1 if is_daily else DAY_HOURS,
        )

    @property
    def span(self) -> int:
        """The number of steps in every series; 0 for an empty panel."""
        return max(self.last - self.first + 1, 0)

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by series and ordered by step."""
        return Window.partitionBy(*self.keys).orderBy("step")

    def horizon(self, days: int) -> int:
        """Return the step at which all forecasts end: 00:00 on the last step's date plus ``days``."""
        return (self.last // self.steps_per_day + days) * self.steps_per_day

    def time(self, step_expr: str = "step", name: str | None = None) -> Column:
        """Convert the SQL expression ``step_expr`` to a timestamp or date, aliased to ``time_col`` by default."""
        convert = date_at if self.steps_per_day == 1 else hour_at
        return convert(expr(step_expr)).alias(name or self.time_col)

    def future_steps(self, end_step: int) -> Column:
        """Return a generator column with one row per ``step`` from ``last + 1`` to ``end_step`` inclusive."""
        if end_step <= self.last:
            raise ValueError("The horizon must lie after the end of the history.")
        return expr(f"explode(sequence({self.last + 1}L, {end_step}L)) AS step")

    def up_to(self, last_step: int) -> Panel:
        """Return the panel as of ``last_step``, inclusive."""
        return replace(
            self, cells=self.cells.filter(f"step <= {last_step}"), last=last_step
        )

    def dense(self) -> DataFrame:
        """Return the cells with a zero-filled row for every missing step.

        Only the sparse rows are shuffled. Each is then exploded to fill the gap up to the next row.
        The result stays partitioned by series, so a window over a series needs no further shuffle.
        """
        measures = [
            name for name in self.cells.columns if name not in (*self.keys, "step")
        ]
        with_neighbours = repartition_for_parallelism(
            self.cells, *self.keys
        ).withColumns(
            {
                "_seen": col("step"),
                "_previous": lag("step").over(self.in_order),
                "_next": lead("step", 1, self.last + 1).over(self.in_order),
            }
        )
        steps = expr(
            f"explode(sequence(if(_previous IS NULL, {self.first}, step), _next - 1)) AS step"
        )
        filled_measures = (
            expr(f"if(step = _seen, {name}, 0) AS {name}") for name in measures
        )
        return with_neighbours.select(*self.keys, *measures, "_seen", steps).select(
            *self.keys, "step", *filled_measures
        )

    def sparse(self) -> DataFrame:
        """Return the sparse counts with their original column names."""
        return self.cells.select(
            *self.keys, self.time(), col("value").alias(self.value_col)
        )

    def zero_filled(self) -> DataFrame:
        """Return the zero-filled counts with their original column names."""
        return self.dense().select(
            *self.keys, self.time(), col("value").alias(self.value_col)
        )


def zero_filled_counts(
    silver: DataFrame, today: date, include_all_pairs: bool = False
) -> DataFrame:
    """Return zero-filled hourly counts per district and priority for complete days.

    The series keys and time range are derived from all calls, including today's and those without a timestamp,
    before today is excluded. ``include_all_pairs`` adds district and priority combinations absent from the data.
    """
    counts = materialize(hourly_counts(silver))
    panel = Panel.of(counts)
    last_step = min(panel.last, date_to_epoch_hour(today) - 1)
    series = (
        _cross_join_series_keys(counts)
        if include_all_pairs
        else counts.select(*panel.keys).distinct()
    )
    padded = panel.cells.unionByName(
        series.selectExpr("*", f"{panel.first}L AS step", "0L AS value")
    )
    in_range = padded.filter(f"step BETWEEN {panel.first} AND {last_step}")
    cells = (
        repartition_for_parallelism(in_range, *panel.keys)
        .groupBy(*panel.keys, "step")
        .agg(F.sum("value").alias("value"))
    )
    return replace(panel, cells=cells, last=last_step).zero_filled()


def _cross_join_series_keys(counts: DataFrame) -> DataFrame:
    # At most seven districts remain after cleaning, so they fit in a single array.
    districts = counts.agg(collect_set("council_district")).scalar()
    priorities = counts.select("priority").distinct().withColumn("districts", districts)
    return priorities.selectExpr("explode(districts) AS council_district", "priority")

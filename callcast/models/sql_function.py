"""Expose the additive forecast as a SQL user-defined table function (UDTF).

::

    SELECT * FROM forecast_series(
        TABLE(hourly_call_counts),
        horizon => DATE '2024-05-07',
        time_col => 'called_at_hour',
        value_col => 'call_count',
        group_col => array('council_district', 'priority'),
        parameters => '{"global_floor": 0}')

Timestamps produce hourly series and dates produce daily ones. Values within a step are summed and missing steps
are treated as 0. All groups share the table's full time range, so every forecast starts after the table's last
step. ``prediction_interval_width`` adds lower and upper bounds.

Spark calls a UDTF once per row and exposes the table only through expressions. The time range is therefore computed
with a global window, which scans all rows in a single JVM task before they are partitioned by group and fitted in
parallel. That is acceptable for aggregated counts, whose size is bounded by the calendar. For a large table there
are two optimizations:

- Pass the times and the values as arrays, one row per series, as produced by ``collect_list``. Python is then
  invoked once per series.
- Pass ``history_start`` and ``history_end``, which like ``horizon`` may be scalar subqueries. This skips the
  single-task scan.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import (
    ArrayType,
    DateType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.udtf import (
    AnalyzeArgument,
    AnalyzeResult,
    PartitioningColumn,
    SelectedColumn,
)

from callcast.functions.clock import DAY_HOURS, DAY_MS, EPOCH, HOUR_MS, date_to_epoch_ms
from callcast.functions.names import quoted
from callcast.models.additive import AdditiveModel, normal_critical_value

FUNCTION_NAME = "forecast_series"
# Input rows are small but expensive to process, so AQE should not coalesce partitions by size alone.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def register(spark: SparkSession, name: str = FUNCTION_NAME) -> None:
    """Register the UDTF for use in the session's SQL queries."""
    spark.udtf.register(name, udtf(ForecastSeries))


@dataclass
class _ForecastAnalyzeResult(AnalyzeResult):
    """Settings resolved from the constant arguments during analysis and passed to the tasks."""

    steps_per_day: int = DAY_HOURS
    floor: float = -math.inf
    reach: float | None = None


class ForecastSeries:
    """Forecasting UDTF. Each instance accumulates one group's totals per step and then emits its forecast."""

    _models: dict[tuple, AdditiveModel] = {}

    @staticmethod
    def analyze(
        observed: AnalyzeArgument,
        horizon: AnalyzeArgument,
        time_col: AnalyzeArgument,
        value_col: AnalyzeArgument,
        group_col: AnalyzeArgument | None = None,
        parameters: AnalyzeArgument | None = None,
        prediction_interval_width: AnalyzeArgument | None = None,
        history_start: AnalyzeArgument | None = None,
        history_end: AnalyzeArgument | None = None,
    ) -> _ForecastAnalyzeResult:
        input_schema = observed.dataType
        group_cols = [] if group_col is None else group_col.value
        group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
        missing = [
            name
            for name in (*group_cols, time_col.value, value_col.value)
            if name not in input_schema.names
        ]
        if missing:
            raise ValueError(f"The table has no columns {missing}.")
        time_type = input_schema[time_col.value].dataType
        is_array = isinstance(time_type, ArrayType)
        time_field = StructField(
            time_col.value, time_type.elementType if is_array else time_type
        )
        time_args = [time_field, horizon, history_start, history_end]
        if any(
            arg and arg.dataType not in (DateType(), TimestampType())
            for arg in time_args
        ):
            raise ValueError(
                "The time column, the horizon and the history's ends must be DATE or TIMESTAMP."
            )
        settings = json.loads(parameters.value) if parameters else {}
        floor = float(settings.pop("global_floor", -math.inf))
        if settings:
            raise ValueError(
                f"Unknown parameters {sorted(settings)}; only global_floor is supported."
            )
        critical_value = prediction_interval_width and normal_critical_value(
            float(prediction_interval_width.value)
        )

        output_schema = StructType(
            [*(input_schema[name] for name in group_cols), time_field]
        )
        for suffix in (
            ("forecast", "lower", "upper") if critical_value else ("forecast",)
        ):
            output_schema.add(f"{value_col.value}_{suffix}", "double")
        is_daily = time_field.dataType == DateType()
        times = quoted(time_col.value)
        values = quoted(value_col.value)
        if not is_array:
            times = f"array({times})"
            values = f"array({values})"
        steps = f"transform({times}, t -> {'unix_date(t)' if is_daily else f'floor(unix_millis(t) / {HOUR_MS})'})"
        global_span = (
            f"array(min(array_min({steps})) OVER (), max(array_max({steps})) OVER ())"
        )
        span = "array(0, 0)" if history_start and history_end else global_span
        return _ForecastAnalyzeResult(
            output_schema,
            # Partitioning expressions are evaluated before the shuffle; the first is then exposed as partition_by_0.
            partitionBy=[
                PartitioningColumn(expr) for expr in (span, *map(quoted, group_cols))
            ],
            select=[
                SelectedColumn(steps, "_steps"),
                SelectedColumn(f"CAST({values} AS array<double>)", "_values"),
                SelectedColumn("partition_by_0", "_span"),
                *(SelectedColumn(quoted(name)) for name in group_cols),
            ],
            steps_per_day=1 if is_daily else DAY_HOURS,
            floor=floor,
            reach=critical_value,
        )

    def __init__(self, analyze_result: _ForecastAnalyzeResult):
        self._call = analyze_result
        self._totals: dict[int, float] = defaultdict(float)

    def eval(
        self,
        observed: Row,
        horizon: date | None,
        time_col: str,
        value_col: str,
        group_col: object = None,
        parameters: str | None = None,
        prediction_interval_width: float | None = None,
        history_start: date | None = None,
        history_end: date | None = None,
    ) -> None:
        steps, values, self._span, *self._group = observed
        self._moments = (history_start, history_end, horizon)
        for step, value in zip(steps or [], values or [], strict=True):
            if step is not None and value is not None and math.isfinite(value):
                self._totals[step] += value

    def terminate(self) -> Iterator[tuple]:
        if not self._totals:
            return
        history_start, history_end, horizon = self._moments
        first_step = self._step(history_start) if history_start else self._span[0]
        last_step = self._step(history_end) if history_end else self._span[1]
        horizon_step = self._step(horizon) if horizon else last_step
        if not first_step <= last_step < horizon_step:
            return
        steps = np.array(list(self._totals))
        values = np.array(list(self._totals.values()))
        in_history = (first_step <= steps) & (steps <= last_step)
        predictions = self._model(first_step, last_step, horizon_step)(
            steps[in_history], values[in_history]
        )
        expected = predictions[:, :-1].sum(axis=1)
        stddev = predictions[:, -1]
        results = [expected]
        if self._call.reach:
            results += [
                expected - self._call.reach * stddev,
                expected + self._call.reach * stddev,
            ]
        clipped = np.maximum(np.column_stack(results), self._call.floor)
        for step, row in enumerate(clipped.tolist(), last_step + 1):
            yield *self._group, self._moment(step), *row

    def _model(
        self, first_step: int, last_step: int, horizon_step: int
    ) -> AdditiveModel:
        """Return the model for this time range and frequency, cached for the task's next group."""
        cache_key = (first_step, last_step, horizon_step, self._call.steps_per_day)
        if cache_key not in self._models:
            self._models.clear()
            self._models[cache_key] = AdditiveModel(*cache_key)
        return self._models[cache_key]

    def _step(self, dt: date) -> int:
        epoch_ms = (
            dt.timestamp() * 1000 if isinstance(dt, datetime) else date_to_epoch_ms(dt)
        )
        return int(epoch_ms // (DAY_MS // self._call.steps_per_day))

    def _moment(self, step: int) -> date:
        if self._call.steps_per_day == 1:
            return EPOCH + timedelta(days=step)
        return datetime.fromtimestamp(step * HOUR_MS // 1000, UTC)

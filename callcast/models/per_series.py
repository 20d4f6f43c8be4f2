"""Run a small NumPy model on every series of a panel, in parallel across the cluster."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from callcast.operators.panel import Panel
from callcast.runtime import repartition_for_parallelism

# Takes one series' steps and values, in any order; returns a row per future step and a column per output.
Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


def forecast_per_series(
    panel: Panel,
    until: int,
    model_factory: Callable[[], Predictor],
    outputs: Sequence[str],
) -> DataFrame:
    """Return the keys, ``step`` and ``outputs`` of every series for each future step through ``until``.

    Each series is sent to Python as one row holding its non-empty steps, with many series per Arrow batch.
    ``model_factory`` runs once per task, so work that depends only on the time grid is shared by the task's series.
    """
    if until <= panel.last:
        raise ValueError("The horizon must lie after the end of the history.")
    keys = list(panel.keys)
    future_steps = np.arange(panel.last + 1, until + 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            predict = predict or model_factory()
            histories = zip(batch["_steps"], batch["_values"])
            predictions = np.concatenate(
                [
                    predict(steps.values.to_numpy(), values.values.to_numpy())
                    for steps, values in histories
                ]
            )
            repeated_keys = batch.select(keys).take(
                np.repeat(np.arange(len(batch)), len(future_steps))
            )
            columns = [
                *repeated_keys.columns,
                np.tile(future_steps, len(batch)),
                *predictions.T,
            ]
            yield pa.record_batch(columns, names=[*keys, "step", *outputs])

    histories = (
        repartition_for_parallelism(
            panel.cells.filter("step IS NOT NULL AND value IS NOT NULL"), *keys
        )
        .groupBy(*keys)
        .agg(expr("collect_list(struct(step, double(value) AS value)) AS _history"))
        .filter("size(_history) > 0")
        .select(
            *keys, expr("_history.step AS _steps"), expr("_history.value AS _values")
        )
    )
    schema = StructType([panel.cells.schema[name] for name in (*keys, "step")])
    for name in outputs:
        schema.add(name, "double")
    return histories.mapInArrow(predict_batches, schema)

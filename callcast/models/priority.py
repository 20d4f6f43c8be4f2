"""Impute missing or invalid call priorities.

The model is naive Bayes over call type and response time. Training is one grouped count and
scoring is one lookup join per feature, so both stay in the JVM.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callcast.functions.codes import PRIORITIES, violates_rule, is_valid_priority
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize_with_metrics

# Features are never null: missing values get their own category.
FEATURES = {
    "call_kind": "coalesce(upper(trim(call_type)), '')",
    "response_band": "coalesce(floor(log2(nanvl(response_minutes, NULL))), -9999)",
}
# Smoothing pseudocount for each feature value, distributed according to the class priors.
PRIOR_CALLS = 1.0


class ImputationResult(NamedTuple):
    """Predictions for the rows outside the training set, and the accuracy on those that are labelled."""

    rows: DataFrame
    accuracy: float | None


def impute_priorities(bronze: DataFrame, train_before: date) -> ImputationResult:
    """Train on labelled rows loaded before ``train_before`` and predict all others."""
    is_labelled = ~violates_rule(is_valid_priority(strict=True))
    is_training = is_labelled & (col("load_day") < train_before.isoformat())
    predictions = predict_priorities(
        bronze.filter(is_training), bronze.filter(~is_training)
    )
    result = predictions.select(
        "incident_id",
        "called_at",
        "call_type",
        "priority",
        is_labelled.alias("held_out"),
        "predicted_priority",
    )
    accuracy_sql = "avg(if(held_out, int(priority = string(predicted_priority)), NULL))"
    rows, (accuracy,) = materialize_with_metrics(result, accuracy_sql)
    return ImputationResult(rows, accuracy)


def predict_priorities(training: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``predicted_priority`` to ``calls``. Feature values unseen in training do not affect the prediction."""
    features = {name: F.expr(expr) for name, expr in FEATURES.items()}
    counts, class_totals = materialize_with_metrics(
        training.withColumns(features).groupBy("priority", *FEATURES).count(),
        *(
            f"coalesce(sum(if(priority = '{code}', count, 0)), 0) + 1"
            for code in PRIORITIES
        ),
    )
    priors = {
        code: total / sum(class_totals) for code, total in zip(PRIORITIES, class_totals)
    }
    lifts_sql = ", ".join(
        f"(sum(if(priority = '{code}', count, 0)) / {prior}D + {PRIOR_CALLS}D) / (sum(count) + {PRIOR_CALLS}D)"
        for code, prior in priors.items()
    )
    scored = calls.withColumns(features)
    for name in FEATURES:
        lift_lookup = counts.groupBy(name).agg(
            F.expr(f"array({lifts_sql}) AS {name}_lifts")
        )
        scored = join_lookup(scored, lift_lookup, [name], "left")
    scores_sql = ", ".join(
        " * ".join(
            [
                f"{prior}D",
                *(f"coalesce({name}_lifts[{class_index}], 1)" for name in FEATURES),
            ]
        )
        for class_index, prior in enumerate(priors.values())
    )
    return scored.withColumn("scores", F.expr(f"array({scores_sql})")).select(
        *calls.columns,
        F.expr("int(array_position(scores, array_max(scores))) AS predicted_priority"),
    )

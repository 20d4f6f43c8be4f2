"""Track source corrections to each incident's priority and district as an SCD Type 2 history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from callcast.functions.clock import MINUTE_MS, parse_date, utc_midnight
from callcast.operators.joins import join_lookup
from callcast.runtime import materialize
from callcast.sources.feed import parse_records

TRACKED_COLUMNS = ("priority", "council_district")


def get_incident_observations(bronze: DataFrame, pages: DataFrame) -> DataFrame:
    """Return all incident observations, with timestamps derived from the row's load day or the page's fetch time."""
    loaded_at = utc_midnight(date_sub(parse_date("load_day"), 1))
    stored = bronze.select(loaded_at.alias("seen_at"), "incident_id", *TRACKED_COLUMNS)
    fetched = parse_records(
        pages, "fetched_at", fields=["incident_id", *TRACKED_COLUMNS]
    )
    return (
        stored.unionByName(fetched.withColumnRenamed("fetched_at", "seen_at"))
        .filter("incident_id IS NOT NULL AND seen_at IS NOT NULL")
        .withColumn("council_district", expr("nanvl(council_district, NULL)"))
    )


def build_version_history(observations: DataFrame) -> DataFrame:
    """Return one row per run of unchanged values in an incident's observations, with its validity interval.

    An incident may appear on every page, so a window over all its observations would be skewed. Runs are found
    per minute, and only each minute's first and last runs go to a single task to be merged and numbered.
    Interior runs are numbered by their offset from the first run in their minute.
    """
    runs = materialize(_find_runs_per_minute(observations))
    boundary_runs = runs.filter("place = 1 OR next_run IS NULL")
    interior_runs = runs.filter("place > 1 AND next_run IS NOT NULL")
    matched_boundary_runs = join_lookup(
        boundary_runs,
        interior_runs.select("incident_id").distinct(),
        ["incident_id"],
        "left_semi",
    )
    first_versions = (
        _merge_runs_across_minutes(matched_boundary_runs)
        .filter("place = 1")
        .select("incident_id", "minute", "version_no")
    )
    interior_versions = interior_runs.join(
        first_versions, ["incident_id", "minute"]
    ).withColumns(
        {"version_no": expr("version_no + place - 1"), "valid_to": col("next_run")}
    )
    columns = [
        "incident_id",
        "version_no",
        *TRACKED_COLUMNS,
        "seen_at AS valid_from",
        "valid_to",
    ]
    return (
        _merge_runs_across_minutes(boundary_runs)
        .filter("NOT repeated")
        .selectExpr(*columns)
        .union(interior_versions.selectExpr(*columns))
    )


def _find_runs_per_minute(observations: DataFrame) -> DataFrame:
    """Return the first observation of each run within a minute.

    ``place`` is the run's position in the minute and ``next_run`` is the start time of the following run.
    """
    minute_window = Window.partitionBy("incident_id", "minute").orderBy(
        "seen_at", *TRACKED_COLUMNS
    )
    return (
        observations.distinct()
        .withColumn("minute", expr(f"unix_millis(seen_at) div {MINUTE_MS}"))
        .withColumn("repeated", _matches_previous_row(minute_window))
        .filter("NOT repeated")
        .withColumns(
            {
                "place": row_number().over(minute_window),
                "next_run": lead("seen_at").over(minute_window),
            }
        )
        .drop("repeated")
    )


def _merge_runs_across_minutes(boundary_runs: DataFrame) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and a ``repeated`` flag for runs that continue from an earlier minute."""
    incident_window = Window.partitionBy("incident_id").orderBy("minute", "place")
    flagged = boundary_runs.withColumn(
        "repeated", expr("place = 1") & _matches_previous_row(incident_window)
    )
    version_no = expr("sum(if(place = 1, int(NOT repeated), place - 1))").over(
        incident_window
    )
    next_version_start = expr(
        "lead(if(repeated, next_run, seen_at)) IGNORE NULLS"
    ).over(incident_window)
    return flagged.withColumns(
        {
            "version_no": version_no.cast("int"),
            "valid_to": coalesce("next_run", next_version_start),
        }
    )


def _matches_previous_row(window: WindowSpec) -> Column:
    values = struct(*TRACKED_COLUMNS)
    return values.eqNullSafe(lag(values).over(window))

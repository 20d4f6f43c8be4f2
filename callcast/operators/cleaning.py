"""Transform raw calls (bronze) into cleaned calls (silver). Stateless, so it works in batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnull, timestamp_millis, when

from callcast.functions.clock import truncate_to_hour, utc_date
from callcast.functions.codes import (
    district_key,
    violates_rule,
    priority_key,
    is_valid_district,
    is_valid_priority,
)
from callcast.schema import REQUIRED_FIELDS


def validate_required_columns(bronze_df: DataFrame) -> DataFrame:
    """Fail fast if any columns required for cleaning are missing, listing all of them in the error."""
    missing = [name for name in REQUIRED_FIELDS if name not in bronze_df.columns]
    if missing:
        raise ValueError(
            f"The raw calls lack the required columns: {', '.join(missing)}"
        )
    return bronze_df


def filter_valid_calls(bronze_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw rows that have a valid priority and district, unchanged."""
    return validate_required_columns(bronze_df).filter(
        is_valid_priority(strict) & is_valid_district()
    )


def clean_calls(bronze_df: DataFrame, strict: bool = False) -> DataFrame:
    """Keep valid calls, normalize district and priority to keys, and add the timestamp, UTC date and hour.

    Duplicates, null ids, null times and all other columns pass through.
    """
    call_timestamp = timestamp_millis("called_at")
    return filter_valid_calls(bronze_df, strict).withColumns(
        {
            "priority": priority_key(),
            "council_district": district_key(),
            "called_at_timestamp": call_timestamp,
            "called_at_date": utc_date(call_timestamp),
            "called_at_hour": truncate_to_hour(call_timestamp),
        }
    )


def clean_timestamped_calls(bronze_df: DataFrame) -> DataFrame:
    """Return the cleaned calls that have a non-null call time."""
    return clean_calls(bronze_df).filter("called_at IS NOT NULL")


def split_valid_and_rejected(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into cleaned valid calls and rejected raw rows with comma-separated ``reasons``."""
    rejection_rules = {
        "no_id": isnull("incident_id"),
        "no_time": isnull("called_at"),
        "bad_priority": violates_rule(is_valid_priority(strict=True)),
        "bad_district": violates_rule(is_valid_district()),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    flagged_df = validate_required_columns(bronze_df).withColumn("reasons", reasons)
    valid_df = flagged_df.filter("reasons = ''").drop("reasons")
    return clean_calls(valid_df, strict=True), flagged_df.filter("reasons != ''")

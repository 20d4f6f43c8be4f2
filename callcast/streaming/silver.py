"""The silver table of cleaned calls, partitioned by call date and streamed from the raw table."""

from pyspark.sql import DataFrame

from callcast.functions.names import quoted
from callcast.operators.cleaning import clean_calls
from callcast.schema import CALL_DATE, SILVER
from callcast.sources.warehouse import Warehouse


def update_silver(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    strict: bool = False,
    full_refresh: bool = False,
) -> DataFrame:
    """Clean and append the raw rows added since the last run, then return the silver table.

    ``full_refresh`` rebuilds the table from a new checkpoint. Readers see the old data until the rebuild completes.
    """
    cleaned = clean_calls(raw_stream.drop(CALL_DATE), strict)
    silver = warehouse.append_stream(
        SILVER, cleaned, CALL_DATE, start_over=full_refresh
    )
    return silver.select(*map(quoted, cleaned.columns))

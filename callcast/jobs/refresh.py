"""The scheduled job and its stages: feed to bronze, silver, gold and forecasts."""

import logging
import time
from datetime import date

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from callcast.jobs.ingest import Feed, ingest
from callcast.jobs.merge import update_gold
from callcast.models import additive
from callcast.operators.counts import gold_counts
from callcast.operators.panel import Panel
from callcast.operators.serving import future_forecasts, recent_actuals
from callcast.schema import BRONZE, CALL_DATE, FORECASTS, GOLD
from callcast.sources.warehouse import Warehouse
from callcast.streaming.silver import update_silver

RETRIES = 2

log = logging.getLogger(__name__)


def publish_gold(warehouse: Warehouse, silver: DataFrame, today: date) -> DataFrame:
    """Overwrite the gold table with the hourly counts for all complete days."""
    return warehouse.replace(GOLD, gold_counts(silver, today))


def publish_forecasts(
    warehouse: Warehouse, gold: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Overwrite the forecasts for every series up to a shared horizon, floored at 0 and rounded to two decimals."""
    return warehouse.replace(
        FORECASTS, additive.forecast(Panel.of(gold), horizon_days, floor=0, decimals=2)
    )


def read_gold(warehouse: Warehouse) -> DataFrame:
    """Read the published hourly counts, dropping the date partition column if present."""
    return warehouse.read(GOLD).drop(CALL_DATE)


def read_published_views(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the dashboard's actuals and forecasts from the published tables."""
    gold = read_gold(warehouse)
    return recent_actuals(gold), future_forecasts(warehouse.read(FORECASTS), gold)


def refresh_counts(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    today: date,
    strict: bool = False,
    full_refresh: bool = False,
) -> DataFrame:
    """Update silver from the raw stream, then recompute the affected gold partitions and return gold.

    Changing ``strict`` affects new rows only; ``full_refresh`` applies it to the full history.
    """
    update_silver(warehouse, raw_stream, strict, full_refresh)
    update_gold(warehouse, today, rebuild=full_refresh)
    return read_gold(warehouse)


def refresh(
    warehouse: Warehouse,
    feed: Feed,
    today: date,
    strict: bool = False,
    full_refresh: bool = False,
    all_fields: bool = True,
    retry_wait_seconds: float = 0,
) -> int:
    """Ingest the feed, then update silver, gold and the forecasts. Return the number of rows ingested.

    An ingest failure aborts the job. Later stages are retried without re-ingesting. Each page is ingested only
    once, so the job can be safely restarted, or rerun on the same day to pick up new pages.
    """
    ingested_count = ingest(warehouse, feed, today, all_fields=all_fields).row_count
    if not warehouse.exists(BRONZE):
        log.warning(
            "The feed has delivered no calls yet, so there is nothing to refresh"
        )
        return 0
    for retries_left in range(RETRIES, -1, -1):
        try:
            gold = refresh_counts(
                warehouse, warehouse.stream(BRONZE), today, strict, full_refresh
            )
            publish_forecasts(warehouse, gold)
            break
        except (PySparkException, Py4JError, OSError):
            if not retries_left:
                raise
            log.exception(
                "The refresh failed and is tried again in %s seconds",
                retry_wait_seconds,
            )
            time.sleep(retry_wait_seconds)
    return ingested_count

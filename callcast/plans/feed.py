"""Plans that read and validate saved responses from the call feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callcast.plans import inputs
from callcast.runtime import materialize
from callcast.sources.feed import profile_field_types
from callcast.sources.pulls import PAGE_SIZE, SavedFeed

PAGES_TO_FETCH = "pages_to_fetch"


def feed_paged_scan(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Read the feed as a table, paginating each pull by its reported count and filtering by its start date."""
    return SavedFeed.open(spark, data_dir, since, page_size).scan()


def feed_page_plan(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return the fetch status of every expected page, and write the missing or failed pages to a table."""
    page_plan = materialize(SavedFeed.open(spark, data_dir).page_plan())
    inputs.warehouse(spark, namespace).replace(
        PAGES_TO_FETCH, page_plan.filter("status != 'ok'")
    )
    return page_plan


def feed_pull_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pull's reported count with the records received."""
    return SavedFeed.open(spark, data_dir).reconciliation()


def feed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields and JSON types to detect schema drift before it reaches a table."""
    return profile_field_types(inputs.pages(spark, data_dir))

"""Plans that ingest the feed into the bronze table and the tables that track its corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callcast.functions.clock import date_or_today
from callcast.jobs import ingest, merge
from callcast.jobs.upkeep import update_id_filter
from callcast.operators.ingest import get_load_day
from callcast.operators.quality import column_fill
from callcast.operators.versions import get_incident_observations, build_version_history
from callcast.plans import inputs
from callcast.schema import BRONZE
from callcast.sources.feed import parse_records

VERSION_HISTORY = "incident_versions"


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the daily incremental load of the declared fields and return the appended rows."""
    warehouse = inputs.warehouse_with_calls(spark, data_dir, namespace)
    return ingest.ingest(
        warehouse, inputs.pages(spark, data_dir), date_or_today(today), all_fields=False
    ).read()


def ingest_cold_start(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the initial load of the feed's last 90 days into a warehouse with no calls."""
    warehouse = inputs.warehouse(spark, namespace)
    return ingest.ingest(
        warehouse, inputs.pages(spark, data_dir), date_or_today(today), all_fields=False
    ).read()


def ingest_rerun_safe(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest deduplicated records, quarantine invalid input and return all rows added by the day's runs."""
    warehouse = inputs.warehouse_with_calls(spark, data_dir, namespace)
    today = date_or_today(today)
    ingest.ingest_distinct(warehouse, inputs.pages(spark, data_dir), today)
    seed_rows = inputs.read_bronze(spark, data_dir)
    is_load_day = col("load_day") == get_load_day(today)
    return (
        warehouse.read(BRONZE)
        .filter(is_load_day)
        .select(seed_rows.columns)
        .exceptAll(seed_rows.filter(is_load_day))
    )


def ingest_new_fields(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest with schema evolution for new feed fields and return each column's resulting completeness."""
    warehouse = inputs.warehouse_with_plain_copy(spark, data_dir, namespace)
    ingest.ingest(warehouse, inputs.pages(spark, data_dir), date_or_today(today))
    return column_fill(
        warehouse.read(BRONZE),
        inputs.read_bronze(spark, data_dir, as_stored=True).columns,
    )


def ingest_late_backfill(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Backfill late-arriving calls missed by the daily lookback window and return the appended rows."""
    warehouse = inputs.warehouse_with_calls(spark, data_dir, namespace)
    return ingest.backfill(
        warehouse, inputs.pages(spark, data_dir), date_or_today(today)
    ).read()


def ingest_upsert(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Upsert feed records into the current incidents table, keeping one row per incident."""
    warehouse = inputs.warehouse(spark, namespace)
    if not warehouse.exists(merge.CURRENT_INCIDENTS):
        merge.build_current_incidents(warehouse, inputs.read_bronze(spark, data_dir))
    return merge.merge_incidents(warehouse, inputs.pages(spark, data_dir))


def incident_version_history(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each incident's priority and district, with validity intervals."""
    observations = get_incident_observations(
        inputs.read_bronze(spark, data_dir), inputs.pages(spark, data_dir)
    )
    return inputs.warehouse(spark, namespace).replace(
        VERSION_HISTORY, build_version_history(observations)
    )


def approx_known_ids(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Check which feed IDs may already be stored, using a persisted approximate membership filter."""
    id_filter = update_id_filter(
        inputs.warehouse(spark, namespace), inputs.read_bronze(spark, data_dir)
    )
    return id_filter.screen(
        parse_records(inputs.pages(spark, data_dir), fields=["incident_id"])
    )

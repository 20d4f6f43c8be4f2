"""Read, validate and reconcile the raw responses saved from pulls of the paginated feed.

A pull requests all calls since a date: one count request, then one request per page.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc, expr, isnull, lit, row_number, unix_millis

from callcast.functions.clock import parse_date, utc_midnight
from callcast.operators.joins import join_lookup
from callcast.runtime import repartition_for_parallelism, materialize
from callcast.schema import FEED_FIELDS
from callcast.sources.dataset import read_table
from callcast.sources.feed import (
    parse_announced_count,
    parse_pages,
    parse_records,
    explode_records,
)

PAGE_SIZE = 2000
PAGE_KEYS = ["pull_id", "result_offset"]

_PAGES_PER_BLOCK = 1000


def plan_pages(pulls: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Expand each pull into one row per ``result_offset`` needed to cover its announced count.

    Offsets extend one page past the count to catch calls that arrive during the pull. They are first
    distributed in blocks so that a very large pull is not exploded in a single task.
    """
    with_last_page = pulls.withColumn(
        "_last_page", ceil(parse_announced_count() / page_size)
    )
    blocks = with_last_page.selectExpr(
        "*", f"explode(sequence(0, _last_page, {_PAGES_PER_BLOCK})) AS _block"
    )
    block_end = f"least(_block + {_PAGES_PER_BLOCK - 1}, _last_page)"
    offsets = f"explode(sequence(_block * {page_size}, {block_end} * {page_size}, {page_size}))"
    return repartition_for_parallelism(blocks, "pull_id", "_block").selectExpr(
        *pulls.columns, f"{offsets} AS result_offset"
    )


@dataclass(frozen=True)
class SavedFeed:
    """A feed source backed by saved responses.

    ``since`` overrides the start date of every pull; ``page_size`` is the step between offsets.
    """

    pulls: DataFrame
    pages: DataFrame
    since: date | None = None
    page_size: int = PAGE_SIZE

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        since: date | None = None,
        page_size: int = PAGE_SIZE,
    ) -> SavedFeed:
        """Load saved responses from the ``feed_pulls`` and ``feed_pages`` tables in ``folder``."""
        # Preserve extra pull columns, such as the URL needed to resume a pull.
        pulls = read_table(spark, folder, "feed_pulls", as_stored=True)
        return cls(pulls, read_table(spark, folder, "feed_pages"), since, page_size)

    def save(self, folder: str) -> None:
        """Write the responses to a new folder that :meth:`open` can read."""
        self.pulls.write.parquet(f"{folder}/feed_pulls.parquet")
        self.pages.write.parquet(f"{folder}/feed_pages.parquet")

    def scan(self) -> DataFrame:
        """Return records after each pull's start date, using the latest parseable response per planned page."""
        return (
            explode_records(self._best_replies(), *PAGE_KEYS, "start")
            .filter("called_at > start")
            .drop("start")
        )

    def until_exhausted(self) -> tuple[DataFrame, DataFrame]:
        """Return the valid pages before each pull's end, and each pull's ``end_offset`` and ``complete`` flag.

        A pull ends at its first parseable page with no new records. It is complete if it has an announced count,
        all pages within that count were received before the end, and all but the last of them are full.
        """
        responses = materialize(
            self._best_replies(*self.pages.drop(*PAGE_KEYS).columns).filter(
                "features IS NOT NULL"
            )
        )
        by_record = explode_records(responses, *PAGE_KEYS).groupBy(
            "pull_id", *FEED_FIELDS
        )
        first_seen_pages = (
            by_record.agg(F.min("result_offset").alias("result_offset"))
            .select(*PAGE_KEYS)
            .distinct()
        )
        end_candidates = (
            responses.select(*PAGE_KEYS)
            .join(first_seen_pages, PAGE_KEYS, "left_anti")
            .groupBy("pull_id")
        )
        pulls = self.pulls.select("pull_id", parse_announced_count().alias("announced"))
        pulls = materialize(
            pulls.join(
                end_candidates.agg(F.min("result_offset").alias("end_offset")),
                "pull_id",
                "left",
            )
        )

        valid_pages = join_lookup(responses, pulls, ["pull_id"]).filter(
            "end_offset IS NULL OR result_offset < end_offset"
        )
        is_full_or_last = f"size(features) >= {self.page_size} OR result_offset + {self.page_size} >= announced"
        page_counts = (
            valid_pages.filter("result_offset < announced")
            .filter(is_full_or_last)
            .groupBy("pull_id")
            .count()
        )
        is_complete = (
            f"coalesce(count, 0) <=> ceil(announced / {self.page_size}) AS complete"
        )
        pull_status = pulls.join(page_counts, "pull_id", "left").selectExpr(
            "pull_id", "end_offset", is_complete
        )
        return valid_pages.select(*self.pages.columns), pull_status

    def page_plan(self) -> DataFrame:
        """Return every planned page with its response count and status: 'ok', 'failed' or 'missing'."""
        response_counts = (
            parse_pages(self.pages, fields=["incident_id"])
            .groupBy(*PAGE_KEYS)
            .agg(expr("count(*) AS replies"), expr("count(features) AS readable"))
        )
        planned_pages = plan_pages(self.pulls, self.page_size).join(
            response_counts, PAGE_KEYS, "left"
        )
        return planned_pages.selectExpr(
            *PAGE_KEYS,
            "coalesce(replies, 0) AS replies",
            "CASE WHEN readable > 0 THEN 'ok' WHEN replies > 0 THEN 'failed' ELSE 'missing' END AS status",
        )

    def reconciliation(self) -> DataFrame:
        """Compare each pull's announced count with the records received across all of its responses."""
        record_versions = (
            parse_records(self.pages, "pull_id")
            .groupBy("pull_id", *FEED_FIELDS)
            .count()
        )
        received_counts = record_versions.groupBy("pull_id").agg(
            expr("sum(count) AS received"),
            expr("count(*) AS distinct_records"),
            expr("count(DISTINCT incident_id) AS distinct_ids"),
        )
        return (
            self.pulls.select("pull_id", parse_announced_count().alias("announced"))
            .join(received_counts, "pull_id", "left")
            .fillna(0, ["received", "distinct_records", "distinct_ids"])
            .selectExpr("*", "announced - distinct_records AS shortfall")
        )

    def _best_replies(self, *extra_columns: str) -> DataFrame:
        """Deduplicate to one parsed response per planned page, adding the pull's ``start`` in epoch milliseconds."""
        since = lit(self.since) if self.since else parse_date("since_date")
        pulls = self.pulls.select(
            "pull_id",
            parse_announced_count().alias("announced"),
            unix_millis(utc_midnight(since)).alias("start"),
        )
        planned_pages = join_lookup(self.pages, pulls, ["pull_id"]).filter(
            f"""result_offset >= 0 AND result_offset % {self.page_size} = 0
                AND result_offset - {self.page_size} < announced"""
        )
        dedup_window = Window.partitionBy(*PAGE_KEYS).orderBy(
            isnull("features"), desc("fetched_at"), desc("page_id")
        )
        ranked = parse_pages(
            repartition_for_parallelism(planned_pages, *PAGE_KEYS)
        ).withColumn("choice", row_number().over(dedup_window))
        return ranked.filter("choice = 1").select(
            *PAGE_KEYS, *extra_columns, "start", "features"
        )

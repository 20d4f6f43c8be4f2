"""HTTP client for the live feed. Requests run on executors, so responses never pass through the driver."""

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import reduce
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from callcast.runtime import materialize, materialize_with_metrics
from callcast.sources.feed import parse_announced_count
from callcast.sources.pulls import PAGE_KEYS, PAGE_SIZE, SavedFeed, plan_pages

# API query parameters: those common to all requests, then those specific to count and page requests.
QUERY = {
    "where": "called_at>'{since}'",
    "outFields": "*",
    "returnGeometry": "false",
    "f": "json",
}
COUNT_QUERY = {"returnCountOnly": "true"}
PAGE_QUERY = {"resultOffset": "{offset}", "resultRecordCount": "{page_size}"}

_REPLY_SCHEMA = "pull_id bigint, result_offset bigint, fetched_at timestamp, body string, ends boolean"
_REPLY_ARROW_SCHEMA = pa.schema(
    {
        "pull_id": pa.int64(),
        "result_offset": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
        "ends": pa.bool_(),
    }
)


class IncompletePull(RuntimeError):
    """Raised when the feed returns partial data, since loading it would hide the gap from later incremental pulls."""


def http_get(url: str) -> str:
    """Send a GET request and return the response body."""
    with urlopen(url, timeout=60) as response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class FeedClient:
    """Feed API client with pagination, throttling and retries.

    A pull's pages are grouped into runs of ``pages_per_pause``. Runs are distributed across ``connections``
    tasks, which also caps the number of concurrent requests. A run sleeps after its first page and stops
    at a page with no new records. Runs are submitted in rounds, and exhausted pulls are left out of later rounds.
    A page that is malformed, or empty despite the reported count, is requested up to ``attempts`` times.
    """

    transport: Callable[[str], str] = http_get
    page_size: int = PAGE_SIZE
    pages_per_pause: int = 10
    pause_seconds: float = 1.0
    attempts: int = 3
    connections: int = 4

    def pull(self, requests_df: DataFrame) -> SavedFeed:
        """Fetch the record count and pages for each ``(pull_id, url, since_date)`` row of ``requests_df``.

        Responses are checkpointed so that downstream steps and executor loss do not repeat the requests.
        """
        counts_df = self._send(
            requests_df.repartition(self.connections, "pull_id"), self._fetch_count
        )
        counts_df = counts_df.selectExpr(
            "pull_id", "fetched_at AS pulled_at", "body AS count_body"
        )
        pulls_df = requests_df.join(counts_df, "pull_id").select(
            "pull_id", "pulled_at", "since_date", "count_body", "url"
        )
        pages_df = self._fetch_pages(plan_pages(pulls_df, self.page_size))
        return SavedFeed(pulls_df, pages_df, page_size=self.page_size)

    def resume(self, feed: SavedFeed) -> SavedFeed:
        """Fetch only the pages still missing from this client's interrupted or failed pulls."""
        feed = replace(feed, page_size=self.page_size)
        missing_pages_df = (
            feed.page_plan().filter("status != 'ok'").join(feed.pulls, "pull_id")
        )
        return replace(
            feed, pages=feed.pages.unionByName(self._fetch_pages(missing_pages_df))
        )

    def pages_since(self, spark: SparkSession, url: str, since: date) -> DataFrame:
        """Run a single pull and return its pages.

        Raises :class:`IncompletePull` if :meth:`SavedFeed.until_exhausted` reports the pull as incomplete.
        """
        request_rows = [(uuid.uuid4().int >> 65, url, since.isoformat())]
        feed = self.pull(
            spark.createDataFrame(
                request_rows, "pull_id bigint, url string, since_date string"
            )
        )
        pages_df, status_df = feed.until_exhausted()
        if not status_df.first().complete:
            raise IncompletePull(
                f"The feed gave no count of the calls since {since}, or fewer pages than it counted."
            )
        return pages_df

    def _fetch_pages(self, page_plan_df: DataFrame) -> DataFrame:
        """Fetch pages in rounds, starting with the earliest run. Rounds grow so that long pulls need only a few."""
        runs_df = (
            page_plan_df.selectExpr(
                "*", f"result_offset div {self.page_size * self.pages_per_pause} AS run"
            )
            .groupBy(
                "pull_id",
                "run",
                "url",
                "since_date",
                parse_announced_count().alias("announced"),
            )
            .agg(expr("sort_array(collect_list(result_offset)) AS offsets"))
        )
        runs_df, (first_run,) = materialize_with_metrics(
            runs_df, "coalesce(min(run), 0)"
        )
        response_dfs, round_size = [], 1
        while first_run is not None:
            in_round = col("run") < first_run + round_size
            requests_df = runs_df.filter(in_round).repartition(
                self.connections, "pull_id", "run"
            )
            response_dfs.append(self._send(requests_df, self._fetch_run))
            pending_df = runs_df.filter(~in_round).join(
                response_dfs[-1].filter("ends").select("pull_id"),
                "pull_id",
                "left_anti",
            )
            runs_df = materialize(pending_df)
            round_size = max(2 * round_size, self.connections)
            first_run = runs_df.agg(F.min("run")).first()[0]
        pages_df = reduce(DataFrame.union, response_dfs).drop("ends")
        return pages_df.select(xxhash64(*PAGE_KEYS, "fetched_at").alias("page_id"), "*")

    def _send(
        self, requests_df: DataFrame, fetch: Callable[[dict], Iterator[tuple]]
    ) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    for offset, body, is_exhausted in fetch(request):
                        response_row = (
                            request["pull_id"],
                            offset,
                            datetime.now(UTC),
                            body,
                            is_exhausted,
                        )
                        yield pa.record_batch(
                            [[value] for value in response_row], _REPLY_ARROW_SCHEMA
                        )

        return materialize(requests_df.mapInArrow(fetch_partition, _REPLY_SCHEMA))

    def _fetch_count(self, pull: dict) -> Iterator[tuple[None, str | None, bool]]:
        body, _ = self._ask(self._address(pull, COUNT_QUERY), "count", int)
        yield None, body, False

    def _fetch_run(self, run: dict) -> Iterator[tuple[int, str | None, bool]]:
        seen_records = set()
        for offset in run["offsets"]:
            url = self._address(run, PAGE_QUERY, offset)
            body, features = self._ask(
                url, "features", list, may_be_empty=offset >= run["announced"]
            )
            page_records = {
                json.dumps(feature, sort_keys=True) for feature in features or []
            }
            is_exhausted = features is not None and page_records <= seen_records
            yield offset, body, is_exhausted
            if is_exhausted:
                return
            seen_records |= page_records
            if offset == run["offsets"][0]:
                time.sleep(self.pause_seconds)

    def _address(self, pull: dict, query: dict[str, str], offset: int = 0) -> str:
        values = {
            "since": pull["since_date"],
            "offset": offset,
            "page_size": self.page_size,
        }
        query_params = {
            name: template.format(**values)
            for name, template in (QUERY | query).items()
        }
        return (
            pull["url"] + ("&" if "?" in pull["url"] else "?") + urlencode(query_params)
        )

    def _ask(
        self, url: str, field: str, expected_type: type, may_be_empty: bool = True
    ) -> tuple[str | None, object]:
        """Request ``url``, retrying with exponential backoff.

        Returns the last valid response body and its ``field`` value, or the last body and ``None`` if none was valid.
        """
        body = last_valid = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2**attempt)
            try:
                body = self.transport(url)
                payload = json.loads(body)
            except (OSError, HTTPException, ValueError):
                continue
            if isinstance(payload, dict) and isinstance(
                payload.get(field), expected_type
            ):
                last_valid = body, payload[field]
                if may_be_empty or payload[field]:
                    break
        return last_valid or (body, None)

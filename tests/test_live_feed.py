"""Tests for the HTTP client, using a fake transport that runs inside Spark tasks without network access."""

import json
import math
import time
from datetime import date
from urllib.parse import parse_qs, urlsplit

import pytest

from callcast.sources.feed import parse_records
from callcast.sources.live import FeedClient, IncompletePull, http_get
from callcast.sources.pulls import SavedFeed
from tests.compare import collect_sorted_values
from tests.made_up import to_epoch_ms

FEED_URL = "https://feed.example/query"
SINCE = date(2024, 4, 30)


def make_fake_transport(
    log_path,
    calls: int,
    announced=None,
    failures=None,
    empties=None,
    repeats_last_page=False,
    most=math.inf,
):
    """Return a transport that logs each request to a file and serves up to ``most`` records per page.

    For each page, the first ``failures[offset]`` requests fail and the first ``empties[offset]`` return no records.
    """
    called_at = to_epoch_ms("2024-05-01")

    def handle_request(url: str) -> str:
        query = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        offset = int(query["resultOffset"]) if "resultOffset" in query else None
        with open(log_path, "a") as log_file:
            log_file.write(
                json.dumps({"offset": offset, "query": query, "time": time.time()})
                + "\n"
            )
        attempt = log_path.read_text().count(f'"offset": {json.dumps(offset)},')
        if attempt <= (failures or {}).get(offset, 0):
            if attempt == 1:
                raise ConnectionError("reset")
            return '{"error": {"code": 429}}'
        if offset is None:
            return json.dumps({"count": calls if announced is None else announced})
        page_size = (
            0
            if attempt <= (empties or {}).get(offset, 0)
            else min(int(query["resultRecordCount"]), most)
        )
        start = min(offset, calls - page_size) if repeats_last_page else offset
        ids = range(start, min(start + page_size, calls))
        return json.dumps(
            {
                "features": [
                    {"attributes": {"incident_id": n, "called_at": called_at}}
                    for n in ids
                ]
            }
        )

    return handle_request


def read_logged_requests(log_path) -> list[dict]:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests.jsonl"


@pytest.fixture
def one_slice(spark):
    return spark.createDataFrame(
        [(1, FEED_URL, str(SINCE))], "pull_id bigint, url string, since_date string"
    )


@pytest.mark.parametrize("calls", [0, 10, 255])
def test_records_are_fetched_once_across_repeated_actions(spark, log, calls):
    pages_df = FeedClient(
        make_fake_transport(log, calls), page_size=10, pause_seconds=0
    ).pages_since(spark, FEED_URL, SINCE)

    for _ in range(2):
        assert collect_sorted_values(parse_records(pages_df), "incident_id") == list(
            range(calls)
        )
    count_request, *page_requests = read_logged_requests(log)
    assert sorted(request["offset"] for request in page_requests) == list(
        range(0, calls + 10, 10)
    )
    assert count_request["query"]["returnCountOnly"] == "true"
    assert {request["query"]["where"] for request in read_logged_requests(log)} == {
        "called_at>'2024-04-30'"
    }


def test_pagination_stops_at_page_with_no_new_records(log, one_slice):
    transport = make_fake_transport(
        log, calls=30, announced=150, repeats_last_page=True
    )
    feed = FeedClient(transport, page_size=10, pause_seconds=0).pull(one_slice)

    pages_df, outcomes_df = feed.until_exhausted()
    assert collect_sorted_values(parse_records(pages_df), "incident_id") == list(
        range(30)
    )
    assert outcomes_df.collect() == [(1, 30, False)]
    assert {request["offset"] for request in read_logged_requests(log)} == {
        None,
        0,
        10,
        20,
        30,
    }


def test_empty_page_within_reported_count_is_retried(spark, log):
    client = FeedClient(
        make_fake_transport(log, 300, empties={20: 2}), page_size=10, pause_seconds=0
    )
    assert collect_sorted_values(
        parse_records(client.pages_since(spark, FEED_URL, SINCE)), "incident_id"
    ) == list(range(300))


@pytest.mark.parametrize(
    "fault", [{"empties": {20: 3}}, {"empties": {120: 3}}, {"most": 6}]
)
def test_missing_records_raise_incomplete_pull(spark, log, fault):
    with pytest.raises(IncompletePull):
        FeedClient(
            make_fake_transport(log, 300, **fault), page_size=10, pause_seconds=0
        ).pages_since(spark, FEED_URL, SINCE)


def test_client_pauses_every_ten_pages(log, one_slice):
    FeedClient(
        make_fake_transport(log, 250), page_size=10, pause_seconds=0.5, connections=1
    ).pull(one_slice)

    request_times = {
        request["offset"]: request["time"] for request in read_logged_requests(log)
    }
    offsets_before_batch_end = [
        offset for offset in range(0, 250, 10) if offset % 100 < 90
    ]
    paused_after = [
        offset
        for offset in offsets_before_batch_end
        if request_times[offset + 10] - request_times[offset] >= 0.5
    ]
    assert paused_after == [0, 100, 200]


def test_transient_failures_are_retried(spark, log):
    client = FeedClient(
        make_fake_transport(log, 25, failures={None: 1, 10: 2}),
        page_size=10,
        pause_seconds=0,
    )
    assert collect_sorted_values(
        parse_records(client.pages_since(spark, FEED_URL, SINCE)), "incident_id"
    ) == list(range(25))


@pytest.mark.parametrize("offset", [None, 10])
def test_persistent_failure_raises_incomplete_pull(spark, log, offset):
    client = FeedClient(
        make_fake_transport(log, 25, failures={offset: 3}),
        page_size=10,
        pause_seconds=0,
    )
    with pytest.raises(IncompletePull):
        client.pages_since(spark, FEED_URL, SINCE)


def test_resume_fetches_only_missing_pages(spark, log, one_slice, tmp_path):
    client = FeedClient(
        make_fake_transport(log, 25, failures={10: 3}), page_size=10, pause_seconds=0
    )
    client.pull(one_slice).save(str(tmp_path))
    initial_request_count = len(read_logged_requests(log))

    resumed = client.resume(SavedFeed.open(spark, str(tmp_path)))

    assert [
        request["offset"]
        for request in read_logged_requests(log)[initial_request_count:]
    ] == [10]
    assert collect_sorted_values(resumed.scan(), "incident_id") == list(range(25))


def test_http_get_returns_response_as_text(tmp_path):
    response_path = tmp_path / "reply.json"
    response_path.write_text('{"count": 3, "note": "Straße"}', encoding="utf-8")
    assert json.loads(http_get(response_path.as_uri())) == {
        "count": 3,
        "note": "Straße",
    }

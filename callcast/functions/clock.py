"""UTC date and time arithmetic on epoch values, so results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import accumulate, batched
from time import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    regexp_extract,
    rint,
    timestamp_millis,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_millis,
)

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DAY_HOURS = 24
WEEK_HOURS = 168
EPOCH = date(1970, 1, 1)


def date_or_today(day: date | None) -> date:
    """Return ``day``, defaulting to the current UTC date."""
    return day or datetime.fromtimestamp(time(), UTC).date()


def date_to_epoch_ms(day: date) -> int:
    """Return 00:00 UTC on ``day`` in epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


def date_to_epoch_hour(day: date) -> int:
    """Return 00:00 UTC on ``day`` in hours since the epoch."""
    return (day - EPOCH).days * DAY_HOURS


def to_epoch_hour(timestamp: str | Column) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return floor(unix_millis(timestamp) / HOUR_MS)


def hour_at(number: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_millis(number.cast("bigint") * HOUR_MS)


def date_at(number: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(number.cast("int"))


def truncate_to_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return hour_at(to_epoch_hour(timestamp))


def utc_date(timestamp: str | Column) -> Column:
    """Return a timestamp's UTC date."""
    return date_at(floor(unix_millis(timestamp) / DAY_MS))


def utc_month(timestamp: str | Column) -> Column:
    """Return the first date of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: str | Column) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return timestamp_millis(unix_date(day).cast("bigint") * DAY_MS)


def local_date(timestamp: str | Column, time_zone: str) -> Column:
    """Return a timestamp's local date in ``time_zone``."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_day_hours(day: str | Column, time_zone: str) -> Column:
    """Return the length of a day in ``time_zone``: 24 hours, or 23 or 25 on a DST transition."""
    start, end = (
        to_utc_timestamp(utc_midnight(bound), time_zone)
        for bound in (day, date_add(day, 1))
    )
    return ((unix_millis(end) - unix_millis(start)) / HOUR_MS).cast("int")


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string column, returning null for other formats and invalid dates."""
    return regexp_extract(text, r"\A\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def build_range_filter(
    ms_col: str,
    spans: Iterable[tuple[int, int]],
    max_ranges: int = 32,
    until: str | None = None,
) -> Column:
    """Build a filter on an epoch-millisecond column that covers at least the half-open ``spans``.

    The filter uses a few simple range predicates, which a Parquet scan can push down to skip files. A single
    late-arriving call adds its own short range instead of forcing a scan of everything since. If ``until`` names
    an end-time column, rows match when their interval overlaps a span.
    """
    sorted_spans = sorted(spans)
    if not sorted_spans:
        return lit(False)
    max_ends = list(accumulate((end for _, end in sorted_spans), max))
    gaps = [
        (end, start)
        for end, (start, _) in zip(max_ends, sorted_spans[1:])
        if end < start
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [
            sorted_spans[0][0],
            max_ends[-1],
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    return expr(
        " OR ".join(
            f"{until or ms_col} >= {a} AND {ms_col} < {b}"
            for a, b in batched(bounds, 2)
        )
    )


def nearest_bucket(timestamp: str | Column, width_hours: int | Column) -> Column:
    """Round a timestamp to the nearest multiple of ``width_hours`` since the epoch, rounding half to even."""
    return hour_at(rint(unix_millis(timestamp) / (width_hours * HOUR_MS)) * width_hours)


def floor_bucket(timestamp: str | Column, width_hours: int | Column) -> Column:
    """Round a timestamp down to a multiple of ``width_hours`` since the epoch, giving equal-width buckets."""
    return hour_at(
        floor(unix_millis(timestamp) / (width_hours * HOUR_MS)) * width_hours
    )

"""Tests for parsing responses and scanning saved pulls. All responses are synthetic, many deliberately corrupted."""

import json
import random
from datetime import date

from callcast.sources.feed import (
    profile_field_types,
    parse_pages,
    parse_records,
    parse_records_with_extras,
)
from callcast.sources.pulls import SavedFeed, plan_pages
from tests.compare import assert_same_rows, collect_sorted_rows, collect_sorted_values
from tests.made_up import body, make_input_df, page, pages, pull, record


def test_type_mismatches_become_null_without_affecting_other_fields(spark):
    response_body = body(
        {"incident_id": "7", "priority": 3, "council_district": 3, "remarks": "3"},
        {
            "incident_id": 8,
            "priority": "2",
            "council_district": "NaN",
            "remarks": {"a": [1]},
        },
        {
            "incident_id": 10**30,
            "priority": True,
            "council_district": [1],
            "remarks": "",
        },
    )
    result_df = parse_records(
        pages(spark, response_body),
        "place",
        fields=["incident_id", "priority", "council_district", "remarks"],
    )
    assert collect_sorted_rows(result_df) == [
        (0, None, None, 3.0, "3"),
        (1, 8, "2", None, None),
        (2, None, None, None, ""),
    ]


def test_page_validity_matches_standard_json_parser(spark):
    rng = random.Random(3)
    valid_body = body(
        record(1, remarks='a "b"', extra=[True]), None, record(2, latitude=None)
    )
    mutated_bodies = [
        valid_body + suffix
        for suffix in (',"x":1', ",{}", "]", '],"x":[1', " ", "}", valid_body, "]}")
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_body) + 1)
        insertion = rng.choice(
            [
                "",
                "{",
                "}",
                "[",
                "]",
                ",",
                ":",
                '"',
                "'",
                "\\",
                "\t",
                "x",
                "0",
                "NaN",
                "null",
            ]
        )
        mutated_bodies.append(
            valid_body[:offset]
            + insertion
            + valid_body[offset + rng.choice([0, 1, 1, 5, 1000]) :]
        )

    def is_valid_page(text: str) -> bool:
        try:
            document = json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return isinstance(document, dict) and isinstance(document.get("features"), list)

    actual = collect_sorted_values(
        parse_pages(pages(spark, *mutated_bodies)).filter("features IS NOT NULL"),
        "body",
    )
    assert set(actual) == set(filter(is_valid_page, mutated_bodies))


def test_parsed_records_match_with_and_without_extras(spark, awkward_dir):
    pages_df = SavedFeed.open(spark, awkward_dir).pages
    assert_same_rows(
        parse_records_with_extras(pages_df).drop("extras"), parse_records(pages_df)
    )


def test_skips_invalid_features_and_keeps_valid_records(spark):
    response_body = '{"features": [1, "x", [], null, {"attributes": 2}, {}, {"attributes": {"incident_id": 5}}]}'
    assert collect_sorted_rows(
        parse_records(pages(spark, response_body), "place", fields=["incident_id"])
    ) == [(6, 5)]


def test_parses_escapes_and_long_strings_losslessly(spark):
    remarks = 'é "quoted"\n🚧\\' * 5000
    response_body = body(record(1, remarks=remarks)).replace(
        '"remarks"', '"rem\\u0061rks"'
    )
    assert collect_sorted_values(
        parse_records(pages(spark, response_body)), "remarks"
    ) == [remarks]


def test_duplicate_json_keys_use_last_value(spark):
    pages_df = pages(
        spark,
        '{"features":[{"attributes":{"priority":1,"priority":"2","x":1,"x":null,"y":1,"y":"b"}}]}',
    )
    assert collect_sorted_rows(
        profile_field_types(pages_df).select("field", "json_type", "record_count")
    ) == [
        ("priority", "string", 1),
        ("x", "null", 1),
        ("y", "string", 1),
    ]
    assert parse_records_with_extras(pages_df).select(
        "priority", "extras"
    ).collect() == [("2", {"y": ("other", "b")})]


def test_planned_offsets_extend_one_page_past_record_count(spark):
    counts = [0, 2000, 4500, 1_998_000, 2_000_001, "<html>"]
    planned_df = plan_pages(
        make_input_df(
            spark,
            "feed_pulls",
            [pull(pull_id, count) for pull_id, count in enumerate(counts)],
        )
    )
    expected = [
        (pull_id, offset)
        for pull_id, count in enumerate(counts[:-1])
        for offset in range(0, count + 2000, 2000)
    ]
    assert (
        collect_sorted_rows(planned_df.select("pull_id", "result_offset")) == expected
    )


def test_saved_feed_respects_start_date_and_page_size(spark, tmp_path):
    page_rows = [
        page(1, body(record(1, "2024-05-01 00:00"), record(2, "2024-05-02 00:00"))),
        page(2, body(record(3, "2024-05-02 00:01")), offset=2),
    ]
    feed = SavedFeed(
        make_input_df(spark, "feed_pulls", [pull(1, 3)]),
        make_input_df(spark, "feed_pages", page_rows),
    )
    feed.save(str(tmp_path))

    assert_same_rows(SavedFeed.open(spark, str(tmp_path)).scan(), feed.scan())
    assert collect_sorted_values(feed.scan(), "incident_id") == [1, 2]
    assert collect_sorted_values(
        SavedFeed.open(spark, str(tmp_path), page_size=2).scan(), "incident_id"
    ) == [1, 2, 3]
    assert collect_sorted_values(
        SavedFeed.open(spark, str(tmp_path), date(2024, 5, 2), 2).scan(), "incident_id"
    ) == [3]

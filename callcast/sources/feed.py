"""Parse feed responses into rows.

A page is ``{"features": [{"attributes": {...}}, ...]}`` and each ``attributes`` object is one call record.
Error objects, HTML, and truncated or empty responses are treated as malformed and yield no records.
All parsing runs in the JVM and supports both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    map_filter,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from callcast.functions.documents import (
    infer_variant_kind,
    variant_to_text,
    cast_variant_strict,
    json_type,
    allow_duplicate_json_keys,
    get_json_field,
    variant_string_or_null,
    with_exact_numbers,
)
from callcast.schema import FEED_FIELDS


def parse_announced_count(count_body: str | Column = "count_body") -> Column:
    """Parse the record count from a response like ``{"count": 24}``; null unless it is a non-negative integer."""
    count = get_json_field(count_body, "count", "bigint")
    return when(count >= 0, count)


def parse_pages(pages_df: DataFrame, fields: Iterable[str] = FEED_FIELDS) -> DataFrame:
    """Parse each page into a ``features`` column, which is null if and only if the page is malformed.

    Only the requested ``fields`` of the feed schema are parsed.
    """
    # Spark coerces any JSON value to a string, so read string fields as variants and validate them afterwards.
    fields_ddl = ", ".join(
        f"{name}: {FEED_FIELDS[name].replace('string', 'variant')}" for name in fields
    )
    allow_duplicate_json_keys(pages_df.sparkSession)
    return pages_df.withColumn("features", _parse_features(f"struct<{fields_ddl}>"))


def explode_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed pages into one row per record. Fields that are missing or have the wrong type are null.

    ``keep_cols`` lists page columns to pass through and may include ``place``, the record's index in its page.
    """
    record_type = (
        parsed_df.schema["features"].dataType.elementType["attributes"].dataType
    )
    record_cols = [
        (
            variant_string_or_null(col(f"record.{name}")).alias(name)
            if FEED_FIELDS[name] == "string"
            else f"record.{name}"
        )
        for name in record_type.names
    ]
    return _explode_features(parsed_df).select(*keep_cols, *record_cols)


def parse_records(
    pages_df: DataFrame, *keep_cols: str, fields: Iterable[str] = FEED_FIELDS
) -> DataFrame:
    """Return the records from all valid pages, with the columns described in :func:`explode_records`."""
    return explode_records(parse_pages(pages_df, fields), *keep_cols)


def parse_records_with_extras(pages_df: DataFrame) -> DataFrame:
    """Return the records plus ``extras``, a map of non-null fields outside the schema, parsing each page once.

    Each entry holds the JSON type (``kind``) and value (``text``). Strings are kept as is; other values are
    serialized as JSON with full numeric precision.
    """
    allow_duplicate_json_keys(pages_df.sparkSession)
    parsed_df = pages_df.select(
        _parse_features("variant", with_exact_numbers("body")).alias("features")
    )
    records_df = _explode_features(parsed_df).selectExpr(
        "explode(array(try_cast(record AS map<string, variant>))) AS members"
    )
    declared_cols = (
        cast_variant_strict(try_element_at("members", lit(name)), data_type)
        for name, data_type in FEED_FIELDS.items()
    )
    undeclared_fields = map_filter(
        "members",
        lambda name, value: ~name.isin(*FEED_FIELDS)
        & variant_to_text(value).isNotNull(),
    )
    extras = transform_values(
        undeclared_fields,
        lambda _, value: struct(
            infer_variant_kind(value).alias("kind"),
            variant_to_text(value).alias("text"),
        ),
    )
    return (
        records_df.filter("members IS NOT NULL")
        .select(*declared_cols, extras)
        .toDF(*FEED_FIELDS, "extras")
    )


def profile_field_types(pages_df: DataFrame) -> DataFrame:
    """Return the record count, page count and first-seen timestamp for each field name and JSON type."""
    allow_duplicate_json_keys(pages_df.sparkSession)
    fields_df = _explode_features(
        pages_df.withColumn("features", _parse_features("variant"))
    ).selectExpr(
        "page_id",
        "fetched_at",
        "explode(try_cast(record AS map<string, variant>)) AS (field, value)",
    )
    per_page_df = fields_df.groupBy(
        "page_id", "fetched_at", "field", json_type("value").alias("json_type")
    ).count()
    return per_page_df.groupBy("field", "json_type").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("page_count"),
        F.min("fetched_at").alias("first_seen"),
    )


def _parse_features(record_type: str, body: str | Column = "body") -> Column:
    feature_type = f"struct<attributes: {record_type}>"
    # A single scalar in the array fails the direct parse; only those pages fall back to per-element parsing.
    fallback_features = transform(
        get_json_field(body, "features", "array<variant>"),
        lambda x: from_json(to_json(x), feature_type),
    )
    return coalesce(
        get_json_field(body, "features", f"array<{feature_type}>"), fallback_features
    )


def _explode_features(parsed_df: DataFrame) -> DataFrame:
    # With a non-outer explode, the optimizer would infer a filter that parses every page a second time.
    features_df = parsed_df.selectExpr(
        "*", "posexplode_outer(features) AS (place, feature)"
    )
    return features_df.selectExpr("*", "feature.attributes AS record").filter(
        "record IS NOT NULL"
    )

"""Strict parsing of JSON documents that may be truncated, malformed or inconsistent with the declared schema."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    exists,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that input documents cannot collide with or spoof the key.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"

_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+"
# A variant would round numbers that have an exponent or 38 digits, and would drop the sign of zero.
_LOSSY_NUMBER_PATTERN = (
    rf"{_DECIMAL_PATTERN}[eE][-+]?\d++|(?=[-.\d]{{38}}){_DECIMAL_PATTERN}|-0\.0++(?!\d)"
)
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++|(?!{_LOSSY_NUMBER_PATTERN})[-\d][-+.\deE]*+)*+)({_LOSSY_NUMBER_PATTERN})'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key, as structs do, instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_json_field(document: str | Column, name: str, data_type: str) -> Column:
    """Extract a top-level JSON field as ``data_type``; null unless the whole document is one valid JSON value.

    ``from_json`` alone ignores trailing text and returns partial results for malformed input. The document is
    therefore wrapped in an array with a sentinel, which parses as the second element only if the document is a
    single valid value. This validates and decodes in one pass. Only documents flagged as corrupt records are parsed
    again, without decoding, to distinguish a type mismatch from malformed JSON.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), document, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )

    def parse(fields_ddl: str) -> Column:
        schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl} {_SENTINEL_KEY}: boolean>>, complaint string"
        return from_json(
            envelope,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "complaint"},
        )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["complaint"].isNull() & get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        )

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            is_valid(parsed) | exists(array(parse("")), is_valid),
            get(parsed[_SENTINEL_KEY], 0)[name],
        )

    return transform(array(parse(f"{name}: {data_type},")), extract_if_valid)[0]


def with_exact_numbers(document: str | Column) -> Column:
    """Wrap numbers that a variant cannot store losslessly as tagged strings, which the functions below decode."""
    return regexp_replace(
        document, _NEXT_LOSSY_NUMBER_PATTERN, f'$1{{"{_SENTINEL_KEY}":"$2"}}'
    )


def variant_to_text(value: Column) -> Column:
    """Convert a ``with_exact_numbers`` variant to text: strings unquoted, other non-null values as JSON."""
    return regexp_replace(
        value.try_cast("string"), rf'\{{"{_SENTINEL_KEY}":"([^"]*)"\}}', "$1"
    )


def infer_variant_kind(value: Column) -> Column:
    """Classify a ``with_exact_numbers`` variant as 'boolean', 'integer' (a 64-bit literal), 'number' or 'other'."""
    kinds = {
        "BOOLEAN": "boolean",
        "BIGINT": "integer",
        "DECIMAL": "number",
        f"OBJECT<{_SENTINEL_KEY}: STRING>": "number",
    }
    kind_map = create_map(*(lit(text) for pair in kinds.items() for text in pair))
    return coalesce(
        try_element_at(kind_map, substring_index(schema_of_variant(value), "(", 1)),
        lit("other"),
    )


def cast_variant_strict(value: Column, data_type: str) -> Column:
    """Cast a ``with_exact_numbers`` variant to 'string', 'bigint' or 'double'; null on a JSON type mismatch."""
    if data_type == "string":
        return variant_string_or_null(value)
    if data_type == "bigint":
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    native_number = when(
        substring(schema_of_variant(value), 1, 3).isin("BIG", "DEC"),
        value.try_cast(data_type),
    )
    return native_number.otherwise(
        try_variant_get(value, f"$.{_SENTINEL_KEY}", data_type)
    )


def json_type(value: str | Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = expr(
        "map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    )
    return coalesce(
        try_element_at(type_names, substring(schema_of_variant(value), 1, 3)),
        lit("number"),
    )


def variant_string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))

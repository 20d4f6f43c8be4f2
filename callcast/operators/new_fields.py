"""Promote new feed fields to their own columns, inferring a lossless data type for each."""

import json
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count_distinct,
    every,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from callcast.functions.names import quoted
from callcast.schema import FEED_FIELDS

_RESERVED_COLUMNS = {
    *FEED_FIELDS,
    "",
    "load_day",
    "called_at_timestamp",
    "called_at_date",
    "called_at_hour",
}
_DECIMAL_DIGITS = 38
_KIND_BY_TYPE = {
    BooleanType: "boolean",
    LongType: "integer",
    DoubleType: "number",
    DecimalType: "number",
}


def promote_extras_to_columns(
    batch: DataFrame, existing_schema: StructType
) -> DataFrame:
    """Promote the ``extras`` map to columns compatible with the raw table's ``existing_schema``.

    A new column is a boolean, bigint, double or decimal if the cast is lossless, otherwise a string. Fields are
    processed in descending code point order. Each name is lowercased and prefixed with ``feed_`` until it is unique.
    The column comment records the source field so that later batches reuse the column. If their values no longer
    fit its type, another column is added under the same naming rule.
    """
    columns = {}
    for stats in sorted(_compute_field_stats(batch).collect(), reverse=True):
        comment = f"Feed field {json.dumps(stats.field)}"
        for name in (
            "feed_" * prefix_count + stats.field.lower() for prefix_count in count()
        ):
            if name in _RESERVED_COLUMNS or name in columns:
                continue
            existing_field = next(
                (field for field in existing_schema if field.name.lower() == name), None
            )
            data_type = (
                existing_field.dataType
                if existing_field
                else _infer_narrowest_type(stats)
            )
            existing_comment = (
                existing_field.metadata.get("comment", "") if existing_field else ""
            )
            if (
                existing_comment == comment
                or not existing_comment.startswith("Feed field ")
            ) and _can_represent(data_type, stats):
                value = try_element_at("extras", lit(stats.field))["text"].cast(
                    data_type
                )
                columns[name] = value.alias(
                    existing_field.name if existing_field else name,
                    metadata={"comment": comment},
                )
                break
    return batch.select(*FEED_FIELDS, *(columns[name] for name in sorted(columns)))


def profile_added_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Return each given column's type category, non-null count, distinct count and total row count."""
    entries = (
        struct(lit(name), col(quoted(name)).cast("string")) for name in column_names
    )
    unpivoted = df.select(
        inline(array(*entries).cast("array<struct<column_name: string, text: string>>"))
    )
    stored_as = lit("string")
    for name in column_names:
        if kind := _KIND_BY_TYPE.get(type(df.schema[name].dataType)):
            stored_as = when(col("column_name") == name, kind).otherwise(stored_as)
    counts = unpivoted.groupBy("column_name").agg(
        F.count("text").alias("filled_rows"),
        count_distinct("text").alias("distinct_values"),
        F.count("*").alias("total_rows"),
    )
    return counts.select(
        "column_name", stored_as.alias("stored_as"), *counts.columns[1:]
    )


def _compute_field_stats(batch: DataFrame) -> DataFrame:
    """Return one row per field with the statistics needed for type inference."""
    values = batch.selectExpr("explode(extras) AS (field, value)").select(
        "field", "value.*"
    )
    is_number = col("kind").isin("integer", "number")
    number = when(is_number, col("text"))
    # An exponent that overflows a smallint is out of range for any decimal, regardless of sign.
    exponent = regexp_extract(concat(number, lit("e0")), r"[eE]([-+]?\d+)", 1).try_cast(
        "smallint"
    )
    integer_digits, fraction_digits = (
        length(regexp_extract(number, pattern, 1))
        for pattern in (r"^-?0?(\d*)", r"\.(\d*[1-9])")
    )
    return values.groupBy("field").agg(
        every(col("kind") == "boolean").alias("booleans"),
        every(col("kind") == "integer").alias("integers"),
        every(
            is_number
            & (
                _significant_digits(number)
                == _significant_digits(number.try_cast("double").cast("string"))
            )
        ).alias("doubles"),
        every(exponent.isNotNull()).alias("decimals"),
        greatest(F.max(integer_digits + exponent), lit(0)).alias("whole"),
        greatest(F.max(fraction_digits - exponent), lit(0)).alias("scale"),
    )


def _significant_digits(number: Column) -> Column:
    """Extract the significant digits from a numeric string."""
    return btrim(regexp_replace(number, r"[eE].*|[-.]", ""), lit("0"))


def _infer_narrowest_type(stats: Row) -> DataType:
    decimal_type = DecimalType(_DECIMAL_DIGITS, min(stats.scale, _DECIMAL_DIGITS))
    candidate_types = (
        BooleanType(),
        LongType(),
        DoubleType(),
        decimal_type,
        StringType(),
    )
    return next(
        data_type for data_type in candidate_types if _can_represent(data_type, stats)
    )


def _can_represent(data_type: DataType, stats: Row) -> bool:
    if isinstance(data_type, DecimalType):
        return (
            stats.decimals
            and stats.scale <= data_type.scale
            and stats.whole <= data_type.precision - data_type.scale
        )
    is_lossless_by_type = {
        BooleanType: stats.booleans,
        LongType: stats.integers,
        DoubleType: stats.doubles,
        StringType: True,
    }
    return is_lossless_by_type.get(type(data_type), False)

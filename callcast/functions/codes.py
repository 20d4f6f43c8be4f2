"""District and priority codes in their three formats: raw (3.0, '2'), key ('D3', 'P2') and display name."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, substring

PRIORITIES = ("1", "2", "3", "4", "5")
HIGH_PRIORITIES = (4, 5)
FIRST_DISTRICT, LAST_DISTRICT = 1, 7


def is_valid_priority(strict: bool = False) -> Column:
    """Check whether the raw ``priority`` is valid.

    The default is a lexicographic range check, which accepts '10' and '2A'. ``strict`` accepts only the five codes.
    """
    priority = col("priority")
    return (
        priority.isin(*PRIORITIES)
        if strict
        else priority.between(PRIORITIES[0], PRIORITIES[-1])
    )


def is_valid_district() -> Column:
    """Check whether the raw ``council_district`` is in range. NaN sorts above every number, so it fails."""
    return expr(f"council_district BETWEEN {FIRST_DISTRICT} AND {LAST_DISTRICT}")


def violates_rule(rule: Column) -> Column:
    """Return true where ``rule`` is false or null."""
    return ~coalesce(rule, lit(False))


def district_key() -> Column:
    """Convert the raw ``council_district`` to a key: 3.9 gives 'D3'."""
    return expr("concat('D', try_cast(council_district AS int))")


def priority_key() -> Column:
    """Convert the raw ``priority`` to a key: '2' gives 'P2'."""
    return expr("concat('P', priority)")


def has_high_priority_key() -> Column:
    """Check whether ``priority`` exactly matches a high-priority key."""
    return col("priority").isin(*(f"P{level}" for level in HIGH_PRIORITIES))


def district_name(key: str | Column) -> Column:
    """Return the display name of a district key or map label: 'D3' gives 'District 3'."""
    return concat(lit("District "), substring(key, 2, 1))


def priority_number(key: str | Column) -> Column:
    """Extract the trailing digit of a priority key: 'P2' gives 2, 'P10' gives 0 and 'P2A' gives null."""
    return substring(key, -1, 1).try_cast("int")


def priority_name(number: str | Column) -> Column:
    """Return the display name of a priority number: 2 gives 'Priority 2'."""
    return concat(lit("Priority "), number)

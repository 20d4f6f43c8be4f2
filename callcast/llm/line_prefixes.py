"""Order each line's tokens from rare to frequent, and derive the keys on which similar lines must meet."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

# Tokens are counted by hash, in a table of a few slots per document that never exceeds 2**22 slots or 32 MiB.
_SLOTS_PER_DOCUMENT = 4
_LEAST_SLOT_BITS = 16
_MOST_SLOT_BITS = 22
# A token's rank is its level, three steps to each doubling of its count, above 56 bits of its hash.
_LEVELS_PER_DOUBLING = 3
_TOP_LEVEL = 127
_HASH_BITS = 56
# Sorted along with each line's tokens, a mark divides them in two, which is cheaper than testing every token.
_MARK = "0L"
_OTHER_SPACES = "\t\v\f\r"


def pieces(line: str) -> Column:
    """A line's words in lower case, and an empty string wherever two spaces meet."""
    # Looking for single characters and splitting at one are several times faster than any pattern.
    has_others = greatest(*(col(line).contains(space) for space in _OTHER_SPACES))
    spaced = when(
        has_others, regexp_replace(line, f"[{_OTHER_SPACES}]", " ")
    ).otherwise(col(line))
    return split(lower(spaced), " ")


def build_line_signatures(
    docs: DataFrame, percent: int, frequent_from: int
) -> DataFrame:
    """A row for the earliest line with each set of tokens, with what a join at ``percent`` needs of it.

    A later copy matches that line, and matches no line that it does not. Each line without words has its own row.
    ``size`` counts the distinct tokens, and each of them flips one of the 128 bits in ``bits0`` and ``bits1``.
    Two lines that match share at least one key: a rare token in ``lone``, or a token and the next in ``paired``.
    """
    slot_bits = min(
        max((docs.count() * _SLOTS_PER_DOCUMENT).bit_length(), _LEAST_SLOT_BITS),
        _MOST_SLOT_BITS,
    )
    frequent_level = min(
        math.ceil(_LEVELS_PER_DOUBLING * math.log2(max(frequent_from, 1))), _TOP_LEVEL
    )
    lines = _deduplicate_token_sets(_tokenize_lines(docs))
    # Counting and ranking are one query, so both read the same shuffle and the texts are split into words only once.
    levels = _compute_frequency_levels(lines, slot_bits, frequent_level).scalar()
    ranked = _with_key_counts(
        _with_ranks(_with_bitmaps(lines), levels, slot_bits, frequent_level), percent
    )
    neighbours = "slice(stretch, 1, n_paired), slice(stretch, 2, n_paired)"
    return ranked.selectExpr(
        "*", "slice(ranks, first_paired + 1, n_paired + 1) AS stretch"
    ).selectExpr(
        "doc_id",
        "line_no",
        "size",
        "bits0",
        "bits1",
        "slice(ranks, 1, n_lone) AS lone",
        "first_paired",
        f"zip_with({neighbours}, (token, next) -> xxhash64(token, next) | shiftleft(1L, 63)) AS paired",
    )


def build_prefix_keys(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lone and the paired keys of the described ``lines``, with a row for each ``key``.

    Paired keys are negative, and only they can be hot. ``place`` is the position of the key's token in its line.
    """

    def listed(keys: str) -> DataFrame:
        numbered = lines.selectExpr("*", f"posexplode({keys}) AS (number, key)")
        place = "if(key < 0, first_paired + number, number) AS place"
        return numbered.selectExpr(
            "key", "doc_id", "line_no", "size", "bits0", "bits1", place
        )

    return listed("lone"), listed("paired")


def _tokenize_lines(docs: DataFrame) -> DataFrame:
    """Each line with its ``tokens``: the hashes of its distinct words and the mark, sorted."""
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashes = array_except(
        transform(pieces("line"), lambda word: xxhash64(word)), array(xxhash64(lit("")))
    )
    return lines.select(
        "doc_id",
        "line_no",
        sort_array(concat(hashes, array(expr(_MARK)))).alias("tokens"),
    )


def _deduplicate_token_sets(lines: DataFrame) -> DataFrame:
    """Of the ``lines`` with the same words only the earliest, and all that have none."""
    digested = lines.selectExpr(
        "*",
        "if(size(tokens) > 1, xxhash64(tokens), doc_id) AS high",
        "if(size(tokens) > 1, xxhash64(size(tokens), tokens), line_no) AS low",
    )
    turn = row_number().over(
        Window.partitionBy("high", "low").orderBy("doc_id", "line_no")
    )
    return digested.withColumn("turn", turn).filter("turn = 1").select(lines.columns)


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add the ``size``, and the bits that the tokens on either side of the mark flip."""
    middle = f"int(array_position(tokens, {_MARK}))"
    # As columns the halves are cut in generated code. Cut within a function with a lambda, all tokens would be boxed.
    halved = lines.selectExpr(
        "*",
        f"slice(tokens, 1, {middle} - 1) AS half0",
        f"slice(tokens, {middle} + 1, size(tokens)) AS half1",
    )
    flips = "aggregate(half{0}, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token))) AS bits{0}"
    return halved.selectExpr(
        *lines.columns,
        "bigint(size(half0) + size(half1)) AS size",
        *map(flips.format, (0, 1)),
    )


def _slot(token: Column, slot_bits: int) -> Column:
    return shiftrightunsigned(token, 64 - slot_bits)


def _compute_frequency_levels(
    lines: DataFrame, slot_bits: int, frequent_level: int
) -> DataFrame:
    """One array: for each slot, the bits that turn the top of its tokens' hashes into the level of its count.

    The mark's slot has ``frequent_level``, so that the mark ranks between the rare and the frequent tokens.
    """
    tokens = lines.select(explode("tokens").alias("token"))
    seen = (
        tokens.groupBy(_slot(col("token"), slot_bits).alias("slot"))
        .count()
        .hint("shuffle_hash")
    )
    counts = (
        lines.sparkSession.range(2**slot_bits).toDF("slot").join(seen, "slot", "left")
    )
    counted = (
        f"least(ceil({_LEVELS_PER_DOUBLING} * log2(greatest(count, 1))), {_TOP_LEVEL})"
    )
    change = f"if(slot = 0, {frequent_level}, {counted}) ^ shiftright(slot, {slot_bits + _HASH_BITS - 64})"
    in_order = (
        f"sort_array(collect_list(shiftleft(slot, {64 - _HASH_BITS}) | ({change})))"
    )
    return counts.selectExpr(
        f"transform({in_order}, entry -> shiftleft(entry, {_HASH_BITS}))"
    )


def _with_ranks(
    lines: DataFrame, levels: Column, slot_bits: int, frequent_level: int
) -> DataFrame:
    """Add the tokens' sorted ``ranks`` and how many are rare (``n_rare``). Rarer tokens rank lower."""

    def rank(token: Column) -> Column:
        # The optimizer folds the column into the lambda, so the table is looked into and never copied into a row.
        own = col("levels")[_slot(token, slot_bits)].bitwiseXOR(token)
        # Only an array that cannot hold nulls is sorted as plain numbers.
        return coalesce(own, lit(0).cast("bigint"))

    marked = lines.withColumn("levels", levels).withColumn(
        "ranks", sort_array(transform("tokens", rank))
    )
    mark = f"{frequent_level << _HASH_BITS}L"
    return marked.selectExpr(
        *lines.columns,
        f"int(array_position(ranks, {mark})) - 1 AS n_rare",
        f"array_remove(ranks, {mark}) AS ranks",
    )


def _with_key_counts(lines: DataFrame, percent: int) -> DataFrame:
    """Add how many tokens are keys alone (``n_lone``), and how many from ``first_paired`` on with the next.

    A rare token of the prefix is a key by itself. Lines that share none have spent that much of their allowance
    for differences, which shortens the stretch in which they must share two neighbours. Lines too long for the
    bitmap filter pair all their tokens.
    """
    spare, twice_spare = (
        f"int(size * {times * (100 - percent)} DIV 100)" for times in (1, 2)
    )
    # Up to this size matches differ in 36 tokens at most, so that 128 bits tell them from other lines.
    short = 18 * (100 + percent) // max(100 - percent, 1)
    return lines.selectExpr(
        "*",
        f"if(size * {percent} <= {100 * short}, least(n_rare, {spare} + 1), 0) AS n_lone",
        f"if(size > {short}, 0, n_rare) AS first_paired",
    ).selectExpr(
        "*",
        f"if(first_paired <= {spare}, {twice_spare} + 1 - 2 * first_paired, 0) AS n_paired",
    )

"""Remove near-duplicate lines using an exact set-similarity join built from DataFrame functions.

Each line's tokens are sorted by ascending frequency. Similar lines must then have overlapping prefixes, so the join
uses prefix keys only. Length and positional filters (Xiao et al., 2008) and a bitmap filter (Sandes et al., 2020)
prune candidates in the join condition, and the remaining pairs are verified against their actual tokens. None of
the filters can drop a pair that meets the threshold.

Three optimizations avoid all-pairs comparisons within large groups:

- Lines with identical token sets are deduplicated first, keeping the earliest.
- A frequent token is combined with the next token to form a composite join key. Similar lines have fewer
  differences than shared tokens, so they share one such pair within twice the usual prefix length.
- One earlier match is enough to remove a line. A semi join first finds the keys on which a line has candidates.
  The line is compared with each key's earliest line, then the next few, and the rest only if still unmatched.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_remove,
    bool_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
)

from callcast.llm.line_prefixes import build_line_signatures, pieces, build_prefix_keys
from callcast.llm.tables import (
    deduplicate_by_id,
    cleanup_shuffle_files,
    materialize,
    select_text_columns,
)

_LINE = ["doc_id", "line_no"]
# Number of earliest lines per key to compare against before falling back to the rest.
_LEADERS = 32
# Maximum number of keys to broadcast (8 MB).
_BROADCAST_KEYS = 1_000_000
# Bloom filters use at least 16 bits per value, stored in 32-bit entries, up to a cap of 2**22 entries (32 MiB).
_VALUES_PER_ENTRY, _MOST_ENTRY_BITS = 2, 22


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, freq_threshold: int = 512, n_passes: int = 2
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` per document.

    A line's tokens are its distinct lowercase words. A line is removed if its Jaccard similarity with any earlier
    line is at least ``percent``, even if that earlier line is also removed. Lines are ordered by ``doc_id``, then
    by zero-based line number. Lines without words are kept, and a null text is treated as one empty line. Rows are
    deduplicated by ID, null IDs are dropped, and other columns are ignored. Empty input produces no rows.

    The remaining parameters only affect performance. Tokens with roughly ``freq_threshold`` or more occurrences
    are considered frequent. The join runs in ``n_passes`` passes, with only one pass's shuffle on disk at a time.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100.")
    docs = deduplicate_by_id(select_text_columns(docs))
    unique_lines = materialize(build_line_signatures(docs, percent, freq_threshold))
    candidates = _find_candidate_keys(
        *build_prefix_keys(unique_lines), percent, freq_threshold, n_passes
    )
    return _rebuild_documents(
        docs,
        unique_lines.select(_LINE),
        _find_duplicate_lines(
            candidates, _get_candidate_texts(docs, candidates), percent
        ),
    )


def _passes_filters(percent: int) -> Column:
    """Build the join condition: key equality plus the bitmap, length and positional filters."""
    # Each differing bit implies at least one token that appears in only one of the lines.
    hamming_distance = "bit_count(a.bits0 ^ b.bits0) + bit_count(a.bits1 ^ b.bits1)"
    # Before the first common key, each shared token is followed by a mismatch. None precede a single-token key.
    max_prior_overlap = (
        "if(a.key < 0, least(a.place, b.place, (a.place + b.place) DIV 3), 0)"
    )
    max_overlap = f"{max_prior_overlap} + least(a.size - a.place, b.size - b.place)"
    return expr(
        "a.key = b.key"
        f" AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
        f" AND 100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"
        f" AND {100 + percent} * ({max_overlap}) >= {percent} * (a.size + b.size)"
    )


def _find_candidate_keys(
    single_keys: DataFrame,
    pair_keys: DataFrame,
    percent: int,
    hot_key_threshold: int,
    n_passes: int,
) -> DataFrame:
    """Find each line's candidate keys, with its rank per key (``turn``) and its ``previous`` candidate key.

    Hot keys are always treated as candidates, which bounds the group size in the semi join. The same key counts
    identify token pairs that occur in only one line. These are the majority and need not be shuffled again.
    """
    cleanup_shuffle_files(pair_keys.sparkSession)
    shared_keys = materialize(pair_keys.groupBy("key").count().filter("count > 1"))
    hot_keys = shared_keys.filter(col("count") >= hot_key_threshold).select("key")
    # The two key types never match each other. If unioned, Spark would shuffle them once per side of the join.
    key_dfs = single_keys, _filter_keys(
        pair_keys.filter(_might_contain(shared_keys, "key")), hot_keys, "left_anti"
    )
    pass_id = pmod("key", lit(n_passes))
    candidate_dfs = [
        _with_candidate(keys.filter(pass_id == i), percent)
        for keys in key_dfs
        for i in range(n_passes)
    ]
    candidates = reduce(
        DataFrame.unionByName,
        candidate_dfs,
        _rank_hot_key_lines(_filter_keys(pair_keys, hot_keys, "left_semi")),
    )
    line_window = Window.partitionBy(*_LINE).orderBy(col("key") < 0, "place")
    return materialize(candidates.withColumn("previous", lag("key").over(line_window)))


def _might_contain(lookup: DataFrame, name: str) -> Column:
    """Build a Bloom filter predicate on column ``name`` from materialized ``lookup``. False positives are rare."""
    n_entries = 2 ** min(
        (lookup.count() // _VALUES_PER_ENTRY).bit_length(), _MOST_ENTRY_BITS
    )
    index = expr(f"xxhash64({name}) & {n_entries - 1}")
    mask = expr(f"shiftleft(1L, hash({name}) & 31)")
    bit_masks = (
        lookup.sparkSession.range(n_entries)
        .selectExpr("id", "0L AS bit")
        .union(lookup.select(index, mask))
    )
    entries = bit_masks.groupBy("id").agg(
        expr("shiftleft(id, 32) | bit_or(bit) AS bits")
    )
    return (
        materialize(entries.selectExpr("sort_array(collect_list(bits)) AS bits"))
        .scalar()[index]
        .bitwiseAND(mask)
        != 0
    )


def _filter_keys(rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against materialized keys. Large joins run as a separate job so Spark can handle skew."""
    if lookup.count() <= _BROADCAST_KEYS:
        return rows.join(broadcast(lookup), "key", how)
    return materialize(rows.join(lookup.hint("shuffle_hash"), "key", how))


def _rank_within_key() -> Column:
    """Rank the lines that share a key, starting at 1 for the earliest."""
    return row_number().over(Window.partitionBy("key").orderBy(*_LINE))


def _with_candidate(keys: DataFrame, percent: int) -> DataFrame:
    """Keep ``keys`` that pass the filters with another line. Both join sides and ``turn`` reuse one shuffle."""
    cleanup_shuffle_files(keys.sparkSession)
    is_other_line = expr("a.doc_id != b.doc_id OR a.line_no != b.line_no")
    candidates = keys.alias("a").join(
        keys.alias("b").hint("merge"),
        _passes_filters(percent) & is_other_line,
        "left_semi",
    )
    return materialize(candidates.withColumn("turn", _rank_within_key()))


def _rank_hot_key_lines(hot_keys: DataFrame) -> DataFrame:
    """Add the per-key rank (``turn``), capped at ``_LEADERS + 1`` so that no task ranks all rows of a hot key."""
    hot_rows = materialize(hot_keys)
    earliest_lines = hot_rows.select(
        "key", *_LINE, _rank_within_key().alias("turn")
    ).filter(col("turn") <= _LEADERS)
    return hot_rows.join(earliest_lines, ["key", *_LINE], "left").fillna(
        _LEADERS + 1, "turn"
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct candidate line's text. A Bloom filter keeps most other documents out of the shuffle."""
    cleanup_shuffle_files(docs.sparkSession)
    lines_by_doc = materialize(
        candidates.filter("previous IS NULL")
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("wanted"))
    )
    joined = docs.filter(_might_contain(lines_by_doc, "doc_id")).join(
        lines_by_doc.hint("shuffle_hash"), "doc_id"
    )
    with_lines = joined.withColumn("lines", split("text", "\n"))
    return materialize(
        with_lines.withColumn("line_no", explode("wanted")).select(
            *_LINE, expr("lines[line_no] AS line")
        )
    )


def _find_duplicate_lines(
    candidates: DataFrame, line_texts: DataFrame, percent: int
) -> DataFrame:
    """Find lines that match an earlier line. Each round compares the unmatched lines against more candidates."""
    cleanup_shuffle_files(candidates.sparkSession)

    def skip_first(n: int) -> DataFrame:
        return candidates.filter(col("turn") > n)

    duplicates = _verified(
        _generate_candidate_pairs(
            skip_first(1), candidates.filter("turn = 1"), percent
        ),
        line_texts,
        percent,
    )
    for later_keys, reference_keys in (
        (skip_first(2), skip_first(1).filter(col("turn") <= _LEADERS)),
        (skip_first(_LEADERS), skip_first(_LEADERS)),
    ):
        unmatched = later_keys.join(duplicates.hint("shuffle_hash"), _LINE, "left_anti")
        duplicates = duplicates.union(
            _verified(
                _generate_candidate_pairs(unmatched, reference_keys, percent),
                line_texts,
                percent,
            )
        )
    return duplicates


def _generate_candidate_pairs(
    keys: DataFrame, reference_keys: DataFrame, percent: int
) -> DataFrame:
    """Pair each line in ``keys`` with the earlier lines in ``reference_keys`` that pass the filters."""
    is_later = expr(
        "a.doc_id > b.doc_id OR a.doc_id = b.doc_id AND a.line_no > b.line_no"
    )
    # Lines that share the previous key already join on it, so emit each pair only once per run of shared keys.
    is_run_start = expr("(a.previous = b.previous) IS NOT TRUE")
    joined = reference_keys.alias("b").join(
        keys.alias("a").hint("merge"),
        _passes_filters(percent) & is_later & is_run_start,
    )
    return joined.selectExpr(
        "a.doc_id", "a.line_no", "b.doc_id AS earlier_doc", "b.line_no AS earlier_line"
    ).distinct()


def _verified(pairs: DataFrame, line_texts: DataFrame, percent: int) -> DataFrame:
    """Return the distinct later lines of the ``pairs`` that meet the Jaccard similarity threshold."""
    # Keep the column names of line_texts the same in both joins so that Spark reuses its shuffle.
    is_earlier = expr("b.doc_id = earlier_doc AND b.line_no = earlier_line")
    joined = (
        pairs.join(line_texts, _LINE).alias("a").join(line_texts.alias("b"), is_earlier)
    )
    text_pairs = joined.selectExpr("a.*", "b.line AS earlier")
    tokens = text_pairs.select(
        *_LINE,
        *(array_remove(pieces(name), "").alias(name) for name in ("line", "earlier")),
    )
    is_similar = f"100L * size(array_intersect(line, earlier)) >= {percent}L * size(array_union(line, earlier))"
    return materialize(
        tokens.groupBy(_LINE)
        .agg(bool_or(expr(is_similar)).alias("similar"))
        .filter("similar")
        .select(_LINE)
    )


def _rebuild_documents(
    docs: DataFrame, unique_lines: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Rebuild each document from its lines that are in ``unique_lines`` but not in ``duplicates``."""
    cleanup_shuffle_files(docs.sparkSession)
    combined = unique_lines.unionByName(
        duplicates.toDF("doc_id", "matched_no"), allowMissingColumns=True
    )
    retained_lines = sort_array(
        array_except(collect_list("line_no"), collect_list("matched_no"))
    )
    # A document's lines are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    lines_by_doc = (
        combined.repartition("doc_id")
        .groupBy("doc_id")
        .agg(retained_lines.alias("kept"))
    )
    joined = docs.join(lines_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.selectExpr(
        "doc_id", "split(text, '\\n') AS lines", "coalesce(kept, array()) AS kept"
    ).selectExpr(
        "doc_id",
        "array_join(transform(kept, n -> lines[n]), '\\n') AS text",
        "size(lines) AS n_lines",
        "size(lines) - size(kept) AS n_removed",
        "array_except(sequence(0, size(lines) - 1), kept) AS removed_lines",
    )

"""Test that subtracting sketches recovers exactly the paragraphs that differ."""

import random

import pytest
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    split,
    transform,
    xxhash64,
)

from callcast.llm import fingerprints
from tests.llm import made_up


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph número {number}." for number in numbers)


def make_version_pairs_df(spark, pairs):
    return spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, old string, new string"
    )


def hash_lines(column: str):
    lines = transform(
        split(coalesce(column, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return transform(array_remove(lines, ""), lambda line: xxhash64(line))


def test_diffs_of_any_size_match_set_difference(spark):
    rng = random.Random(1)
    sizes = [0, 1, 2, 5, 20, 40, 100, 3000] * 10
    pairs = [
        [make_paragraphs(rng.choices(range(2 * size), k=size)) for _ in range(2)]
        for size in sizes
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("a\n\n a \r\nb", "b\na"),
        (made_up.LONG_TEXT, made_up.LONG_TEXT + "!"),
    ]
    diff_col = fingerprints.compare_versions(col("old"), col("new"))
    rows = (
        make_version_pairs_df(spark, pairs)
        .select(hash_lines("old"), hash_lines("new"), diff_col)
        .collect()
    )
    for old, new, diff in rows:
        old, new = set(old), set(new)
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (diff.old_fingerprint == diff.new_fingerprint) == (old == new)
        assert (
            len(old ^ new)
            <= diff.cells
            <= 12 * max(len(old ^ new), fingerprints.DEFAULT_SKETCH_WIDTH)
        )


def test_stored_fingerprints_decode_small_diff_and_return_null_for_large_diff(spark):
    texts = [
        make_paragraphs(range(5000)),
        make_paragraphs(range(2, 5001)),
        make_paragraphs(range(500, 5000)),
    ]
    stored = (
        fingerprints.fingerprint(made_up.make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    pairs_df = make_version_pairs_df(
        spark,
        [(stored[0].fingerprint, row.fingerprint) for row in stored] + [(None, None)],
    )
    diffs_df = pairs_df.select(
        "n", fingerprints.compare_fingerprints(col("old"), col("new"))
    )
    unchanged, small_diff, large_diff, both_null = (
        diff for _, diff in sorted(diffs_df.collect())
    )
    assert unchanged == both_null == ([], [], 1) and large_diff is None
    assert (len(small_diff.removed), len(small_diff.added), small_diff.likeness) == (
        2,
        1,
        4998 / 5001,
    )
    with pytest.raises(Exception, match="width 4"):
        pairs_df.select(
            fingerprints.compare_fingerprints(col("old"), col("new"), 4)
        ).collect()


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = fingerprints.fingerprint(odd_docs).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert (
        len(rows) == len(made_up.EDGE_CASE_ROWS)
        and len({len(row.fingerprint) for row in rows}) == 1
    )
    assert (
        rows_by_id[1][1:]
        == rows_by_id[2][1:]
        == rows_by_id[3][1:]
        != rows_by_id[4][1:]
        == rows_by_id[5][1:]
    )
    assert (rows_by_id[1].n_paragraphs, rows_by_id[2**62].n_paragraphs) == (0, 800)
    assert fingerprints.fingerprint(no_docs).count() == 0

"""Test that sparse suffix array deduplication matches a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callcast.llm import queries
from callcast.llm.suffix_dedup import remove_duplicate_substrings
from callcast.llm.suffix_sort import multikey_quicksort
from tests.llm import made_up


def reference_suffix_dedup(texts: dict, window: int) -> list[tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + window]
        for text in encoded.values()
        for i in range(len(text) - window + 1)
    )
    rows = []
    for doc_id, text in sorted(encoded.items()):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return rows


def run_suffix_dedup(docs, *options) -> list[tuple]:
    return sorted(map(tuple, remove_duplicate_substrings(docs, *options).collect()))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3), max_size=80))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows))) and [
        rows[i] for i in order
    ] == sorted(rows)


def test_match_requires_min_length_within_one_document(spark):
    exact, short, split = (
        made_up.generate_text(seed, 80)[:length]
        for seed, length in ((1, 200), (2, 199), (3, 300))
    )
    texts = {
        1: f"1{exact}1",
        2: f"22{exact}",
        3: f"3{short}3",
        4: f"4{short}4",
        5: split,
        6: split[:150],
    }
    texts |= {
        7: split[150:],
        8: "a" * 200,
        9: "b" * 201,
        10: "é" + exact[1:] + "ü",
        11: "ũ" + exact[1:] + "ö",
    }
    actual = run_suffix_dedup(made_up.make_documents_df(spark, texts.items(), 1))
    assert actual == reference_suffix_dedup(texts, 200)
    assert [doc_id for doc_id, _, spans, _ in actual if spans] == [1, 2, 9, 10, 11]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(200, 32), (200, 2**16), (45, 256), (33, 1024)]
)
def test_repeated_fragments_match_brute_force_regardless_of_bucket_boundaries(
    spark, window, bucket_suffixes
):
    rng = random.Random(window)
    sources = [
        made_up.generate_text(1, 150),
        "ab" * 200,
        "\0" * 300,
        "".join(rng.choices("01", k=900)),
    ]

    def sample_fragment() -> str:
        start = rng.randrange(200)
        return (
            rng.choice(sources)[start : start + rng.randint(window - 10, window + 60)]
            + str(rng.random())[2:9]
        )

    texts = {
        n - 20: "".join(sample_fragment() for _ in range(rng.randrange(4)))
        for n in range(150)
    }
    texts |= {1000 + n: sources[0][:500] for n in range(75)}
    texts |= {
        2000 + n: f"{n} {made_up.generate_text(50 + n // 2, 60)} {n}"
        for n in range(300)
    }
    assert run_suffix_dedup(
        made_up.make_documents_df(spark, texts.items()), window, bucket_suffixes
    ) == reference_suffix_dedup(texts, window)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert run_suffix_dedup(odd_docs) == reference_suffix_dedup(
        made_up.texts_by_id(made_up.EDGE_CASE_ROWS), 200
    )
    assert run_suffix_dedup(no_docs) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(no_docs, 8)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_suffix_dedup(
            made_up.texts_by_id(made_up.read_parquet_rows(small_dir)), 200
        )
    ]
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected

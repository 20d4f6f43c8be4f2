"""Test that greedy string tiling detects benchmark contamination, including reordered passages."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from callcast.llm import decontamination, queries
from callcast.llm.tiling import find_greedy_tiles
from tests.llm import made_up


def reference_tiles(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(text)
            and item[i + length] == text[j + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i, a in enumerate(item)
            for j, b in enumerate(text)
            if a == b
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = [object()] * -neg_length, [
            object()
        ] * -neg_length


def reference_leaks(docs: dict, items: dict) -> dict:
    def extract_tokens_and_ngrams(text):
        tokens = regex.findall(r"[\pL\pM\pN]+", text.lower())
        return tokens, set(zip(*(tokens[offset:] for offset in range(5))))

    docs, items = (
        {key: extract_tokens_and_ngrams(text) for key, text in texts.items()}
        for texts in (docs, items)
    )
    coverage_by_pair = {
        (doc_id, item_id): sum(length for *_, length in reference_tiles(item, text, 5))
        / len(item)
        for doc_id, (text, doc_ngrams) in docs.items()
        for item_id, (item, item_ngrams) in items.items()
        if doc_ngrams & item_ngrams
    }
    return {
        pair: coverage for pair, coverage in coverage_by_pair.items() if coverage >= 0.5
    }


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def leaks(docs, items) -> dict:
    return {
        (row.doc_id, row.item_id): row.coverage
        for row in decontamination.find_contamination(docs, items).collect()
    }


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, text, min_length):
    actual = find_greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == reference_tiles(item, text, min_length)


def test_detects_reordered_and_split_passages_but_ignores_short_quotes(spark):
    parts = [made_up.generate_text(seed, 10) for seed in range(4)]
    filler = [made_up.generate_text(seed, 30) for seed in range(10, 14)]
    docs = {
        1: " ".join([filler[0], *parts, filler[1]]),
        2: f"{parts[2].upper()}! {filler[2]} “{parts[0]}” {parts[3].replace(' ', ', ')} {filler[3]}",
        3: f"{filler[0]} {parts[1]}",
        4: " ".join([parts[1]] * 20),
        5: f"{made_up.LONG_TEXT} {parts[3]} {parts[0]}",
    }
    docs_df = made_up.make_documents_df(spark, docs.items())
    items_df = benchmark(spark, [(7, ". ".join(parts))])
    matches = {
        row.doc_id: row
        for row in decontamination.find_contamination(docs_df, items_df).collect()
    }
    assert {doc_id: row.coverage for doc_id, row in matches.items()} == {
        1: 1,
        2: 0.75,
        5: 0.5,
    }
    assert matches[2].tiles == [(0, 40, 10), (20, 0, 10), (30, 50, 10)]
    clean_df = decontamination.remove_contaminated_docs(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [3, 4]


def test_finds_all_contamination_with_shared_phrase_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "_seed_filter", lambda items: np.full(8, 255, np.uint8)
    )
    template = made_up.generate_text(1, 12)
    items = {n: f"{template} {made_up.generate_text(100 + n, n)}" for n in range(30)}
    docs = {
        n: f"{made_up.generate_text(200 + n, 20)} {items[n] if n % 3 else template} end"
        for n in range(30)
    }
    assert leaks(
        made_up.make_documents_df(spark, docs.items()), benchmark(spark, items.items())
    ) == reference_leaks(docs, items)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    passage = made_up.generate_text(1, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, "a short one"),
        (4, passage),
        (4, passage),
        (5, passage),
        (None, passage),
    ]
    assert leaks(odd_docs, benchmark(spark, rows)) == {
        (doc_id, item_id): 1 for doc_id in (4, 5) for item_id in (4, 5)
    }
    assert (
        leaks(no_docs, benchmark(spark, rows))
        == leaks(odd_docs, benchmark(spark, []))
        == {}
    )


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    docs, items = (
        made_up.texts_by_id(made_up.read_parquet_rows(medium_dir, name))
        for name in ("documents", "benchmark")
    )
    rows = queries.benchmark_contamination(spark, medium_dir).collect()
    expected = reference_leaks(docs, items)
    assert {
        (row.doc_id, leak.item_id): leak.coverage
        for row in rows
        for leak in row.leaks or []
    } == expected
    assert len(rows) == len(docs) and {
        row.doc_id for row in rows if row.contaminated
    } == {doc_id for doc_id, _ in expected}

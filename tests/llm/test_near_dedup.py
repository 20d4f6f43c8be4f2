"""Test that the Chosen Path join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from callcast.llm import chosen_path, queries
from callcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import made_up


def reference_components(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            if component[id_a] != component[id_b] and 9 * len(set_a & set_b) >= 4 * (
                len(set_a) + len(set_b)
            ):
                min_label, max_label = sorted((component[id_a], component[id_b]))
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    ]


def collect_components(docs, **options) -> list[tuple]:
    return sorted(map(tuple, find_near_duplicates(docs, **options).collect()))


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_tree_count_achieves_target_recall(recall):
    elements = (
        np.random.default_rng(1).integers(0, 2**63, (3000, 100)).astype(np.uint64)
    )
    num_trees = chosen_path.required_tree_count(0.8, 6, recall)
    rows = np.repeat(np.arange(3000), num_trees)
    roots = np.arange(3000 * num_trees, dtype=np.uint64)
    (left_rows, left_nodes), (_, right_nodes) = (
        chosen_path.expand_nodes(
            chosen_path.compute_minhash_signatures(list(sets)), rows, roots, 6, 0.8
        )
        for sets in (elements[:, :90], elements[:, 10:])
    )
    assert (
        recall - 0.02
        < len(set(left_rows[np.isin(left_nodes, right_nodes)])) / 3000
        < recall + 0.2
    )


def test_threshold_is_exact_and_matches_are_grouped_transitively(spark):
    words = made_up.words(1, 200)
    # Consecutive texts have a Jaccard similarity of 40/50, except for the last pair at 39/51.
    texts = {
        9 - n: " ".join(words[start : start + 49])
        for n, start in enumerate((0, 5, 10, 15, 21))
    }
    texts |= {20: "Two  WORDS", 21: "two\nwords", 22: "two words É", 23: "two words é"}
    actual = collect_components(made_up.make_documents_df(spark, texts.items()))
    assert actual == reference_components(texts, 5)
    assert [doc_id for doc_id, *_, is_canonical in actual if is_canonical] == [
        5,
        6,
        20,
        22,
        23,
    ]


@pytest.mark.parametrize("cell_docs", [8, 256])
def test_large_clusters_with_near_threshold_pairs_match_brute_force(spark, cell_docs):
    rng = random.Random(1)
    base_text = made_up.generate_text(1, 150)
    passage = made_up.generate_text(2, 70)
    texts = [base_text] * 60 + [
        f"{passage} {made_up.generate_text(100 + n, 20)}" for n in range(40)
    ]
    for n in range(200):
        texts.append(
            made_up.replace_random_words(
                rng.choice([base_text, base_text, texts[-1]]), n, rng.randint(1, 5)
            )
        )
    rng.shuffle(texts)
    expected = reference_components(dict(enumerate(texts)), 5)
    assert (
        collect_components(
            made_up.make_documents_df(spark, enumerate(texts)),
            cell_docs=cell_docs,
            recall=0.99999,
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    rows = [
        *made_up.EDGE_CASE_ROWS,
        (9, made_up.replace_random_words(made_up.LONG_TEXT, 1, 50)),
        (10, ""),
    ]
    docs = made_up.make_documents_df(spark, rows)
    assert collect_components(docs, cell_shingles=1000) == reference_components(
        made_up.texts_by_id(rows), 5
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -7,
        1,
        2,
        3,
        4,
        6,
        8,
        9,
        10,
    ]
    assert collect_components(no_docs) == []


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = reference_components(
        made_up.texts_by_id(made_up.read_parquet_rows(medium_dir)), 4
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, medium_dir).collect()) == expected
    )

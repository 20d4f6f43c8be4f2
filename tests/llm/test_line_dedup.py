"""Test that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import udf

from callcast.llm import line_dedup, line_prefixes, queries
from callcast.llm.tables import materialize
from tests.llm import made_up
from tests.stages import finished_stages


def reference_line_dedup(texts: dict, threshold_pct: int = 80) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            tokens = frozenset(line.lower().encode().split())
            candidates = (
                other
                for other in seen
                if threshold_pct * len(tokens) <= 100 * len(other) <= 200 * len(tokens)
            )
            if tokens and any(
                (100 + threshold_pct) * len(tokens & other)
                >= threshold_pct * (len(tokens) + len(other))
                for other in candidates
            ):
                removed.append(line_no)
            seen.add(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows.append((doc_id, deduped_text, len(lines), len(removed), removed))
    return rows


def run_line_dedup(docs, *options) -> list[tuple]:
    return sorted(map(tuple, line_dedup.remove_similar_lines(docs, *options).collect()))


def test_removes_later_duplicates_even_if_matched_line_was_removed(spark):
    texts = {
        2: "A b  c d e\n\nx\na b c d e f\nX\n",
        1: "d c b a\n\na b c",
        3: "b c d e f g",
    }
    assert run_line_dedup(made_up.make_documents_df(spark, texts.items())) == [
        (1, texts[1], 3, 0, []),
        (2, "\nx\n", 6, 3, [0, 3, 4]),
        (3, texts[3], 1, 0, []),
    ]


@pytest.mark.parametrize(
    ("percent", "frequent_from", "waves"),
    [(80, 2, 1), (80, 24, 2), (80, 10**6, 1), (55, 24, 1)],
)
def test_near_threshold_lines_of_all_lengths_match_brute_force(
    spark, percent, frequent_from, waves
):
    rng, lines = random.Random(frequent_from), []

    def sample_words(count: int) -> list[str]:
        return [f"w{int(4000 ** rng.random())}" for _ in range(count)]

    for size in [*range(1, 40), *range(40, 420, 6)] * 2:
        words = list(dict.fromkeys(sample_words(size)))
        for _ in range(4):
            num_edits = rng.randint(0, len(words) * (100 - percent) // 130 + 1)
            num_dropped = rng.choice([0, num_edits, num_edits // 2])
            lines.append(
                " ".join(
                    rng.sample(words, max(len(words) - num_dropped, 0))
                    + sample_words(num_edits - num_dropped)
                )
            )
    rng.shuffle(lines)
    texts = {n: "\n".join(lines[n::200]) for n in range(200)}
    assert run_line_dedup(
        made_up.make_documents_df(spark, texts.items()), percent, frequent_from, waves
    ) == reference_line_dedup(texts, percent)


def test_large_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    base_text = made_up.generate_text(1, 60)
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    near_duplicates = [
        (n, f"{made_up.replace_random_words(base_text, n, 1)}\nAll rights reserved")
        for n in range(3000)
    ]
    rows = run_line_dedup(made_up.make_documents_df(spark, near_duplicates))
    assert [n_removed for *_, n_removed, _ in rows] == [0] + [2] * 2999
    assert sum(pair_counts) < 10 * 3000


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_finds_match_late_in_large_candidate_group(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(line_dedup, "_BROADCAST_KEYS", broadcast_keys)
    shared = " ".join(f"w{n}" for n in range(17))
    texts = {n: f"{shared} a{n} b{n} c{n}" for n in range(100)} | {
        100: f"a90\tb90\vz {shared}\r"
    }
    rows = run_line_dedup(made_up.make_documents_df(spark, texts.items()), 80, 24, 1)
    assert rows == reference_line_dedup(texts)
    assert [doc_id for doc_id, *_, removed in rows if removed] == [100]


@pytest.mark.parametrize("frequent_from", [24, 10**6])
def test_finds_matches_on_both_sides_of_leading_candidate_cutoff(spark, frequent_from):
    shared = " ".join(f"w{n}" for n in range(17))
    # Only the two shorter lines in each group match: the last line and the one at match_position.
    texts = {}
    for group, match_position in enumerate([1, 2, 32, 33, 34]):
        words = shared.replace("w", f"g{group}w")
        texts |= {
            100 * group + n: f"{words} a{group}x{n} b{group}x{n} c{group}x{n}"
            for n in range(1, 40)
        }
        texts |= {
            100 * group + n: f"{words} a{group}x{n} b{group}x{n}"
            for n in (match_position, 40)
        }
    rows = run_line_dedup(
        made_up.make_documents_df(spark, texts.items()), 80, frequent_from, 1
    )
    assert rows == reference_line_dedup(texts)
    assert [doc_id for doc_id, *_, removed in rows if removed] == [
        40,
        140,
        240,
        340,
        440,
    ]


def test_counting_and_ranking_tokenize_each_line_once(spark, monkeypatch):
    split_count = spark.sparkContext.accumulator(0)
    original_split = line_prefixes.pieces

    @udf("array<string>")
    def count_calls(words):
        split_count.add(1)
        return words

    monkeypatch.setattr(
        line_prefixes, "pieces", lambda line: count_calls(original_split(line))
    )
    docs = made_up.make_documents_df(
        spark, [(n, made_up.generate_text(n, 30)) for n in range(200)]
    )
    assert (
        materialize(line_prefixes.build_line_signatures(docs, 80, 512)).count() == 200
    )
    assert split_count.value == 200


def test_unrelated_texts_shuffle_at_most_once_and_produce_few_join_keys(
    spark, monkeypatch
):
    rng = random.Random(1)
    key_counts = []
    original_join = line_dedup._with_candidate

    def join_spy(keys, *args):
        key_counts.append(keys.count())
        return original_join(keys, *args)

    monkeypatch.setattr(line_dedup, "_with_candidate", join_spy)
    texts = {
        n: " ".join(rng.randbytes(50).hex() for _ in range(250)) for n in range(200)
    }
    docs = materialize(made_up.make_documents_df(spark, texts.items()))
    with finished_stages(spark) as stages:
        assert run_line_dedup(docs) == [
            (n, text, 1, 0, []) for n, text in texts.items()
        ]
    assert (
        sum(
            stage.shuffleWriteBytes() > sum(map(len, texts.values())) / 2
            for stage in stages
        )
        <= 1
    )
    assert sum(key_counts) < len(texts)


def test_semi_join_reuses_one_shuffle_for_both_sides(spark, monkeypatch):
    shuffle_record_counts = []
    key_counts = []
    original_join = line_dedup._with_candidate

    def join_spy(keys, *args):
        with finished_stages(spark) as stages:
            result = original_join(keys, *args)
        shuffle_record_counts.append(
            sum(stage.shuffleWriteRecords() for stage in stages)
        )
        key_counts.append(keys.count())
        return result

    monkeypatch.setattr(line_dedup, "_with_candidate", join_spy)
    run_line_dedup(
        made_up.make_documents_df(
            spark, [(n, made_up.generate_text(n // 2, 20 + n)) for n in range(200)]
        )
    )
    assert shuffle_record_counts == key_counts
    assert all(key_counts)


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    long_line = made_up.generate_text(3, 50_000)
    rows = [
        *made_up.EDGE_CASE_ROWS,
        (20, long_line),
        (21, made_up.replace_random_words(long_line, 1, 100)),
    ]
    assert run_line_dedup(
        made_up.make_documents_df(spark, rows)
    ) == reference_line_dedup(made_up.texts_by_id(rows))
    assert run_line_dedup(no_docs) == []


def test_matches_brute_force_on_sample_data(spark, small_dir):
    expected = reference_line_dedup(
        made_up.texts_by_id(made_up.read_parquet_rows(small_dir))
    )
    assert sorted(queries.deduplicated_lines(spark, small_dir).collect()) == expected

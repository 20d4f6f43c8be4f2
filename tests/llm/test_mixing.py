"""Test that source mixing meets per-source word targets and packs the sampled words into blocks."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr, length, lit

from callcast.llm import mixing, queries
from tests.llm import made_up

SOURCES = ["hot"] * 6 + ["b", "B", "é", None]
# Each word encodes its document ID and its position in the document.
ROWS = [
    (
        n,
        " ".join(f"{n}:{position}" for position in range(n * 7 % 50)),
        "aa",
        SOURCES[n % 10],
    )
    for n in range(300)
]


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    remaining, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped:
            return targets | allocations
        for source in capped:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]


def assert_meets_targets(usage_df, texts: dict) -> None:
    rows = usage_df.collect()
    sizes = Counter()
    sampled_counts = Counter()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, size(text)) for doc_id, text in texts.items()
    ]
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        assert row.taken >= row.size * (row.target >= row.source_size)
        assert row.taken <= row.size * (1 + (row.target > row.source_size))


def make_small_mix(docs, seed: int = 0) -> mixing.MixPlan:
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2, 16, 50, seed
    )


@pytest.fixture(scope="module")
def docs(spark):
    return made_up.make_documents_df(spark, ROWS).withColumn("n_chars", length("text"))


@pytest.fixture(scope="module")
def mix(docs):
    return make_small_mix(docs)


def test_meets_targets_to_nearest_word(mix):
    assert_meets_targets(mix.usage(), made_up.texts_by_id(ROWS))


def test_blocks_are_full_numbered_consecutively_and_contain_sampled_words(mix, docs):
    blocks = mix.blocks(docs).collect()
    positions_by_shard = defaultdict(list)
    for block in blocks:
        positions_by_shard[block.shard].append(block.position)
        assert {SOURCES[int(word.split(":")[0]) % 10] for word in block.words} == {
            block.source
        }
    assert (
        all(
            sorted(positions) == list(range(len(positions)))
            for positions in positions_by_shard.values()
        )
        and len(positions_by_shard) > 10
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )

    word_counts = Counter(word for block in blocks for word in block.words)
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2 and counts_by_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    mixed_df = mix.documents(docs)
    assert (
        mixed_df.dtypes == docs.dtypes
        and mixed_df.filter("n_chars != length(text)").isEmpty()
    )
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == word_counts
    )


def test_shard_proportions_vary_around_target(mix):
    shares_df = (
        mix.spans.filter("offset = 0")
        .groupBy("shard")
        .agg(expr("avg(int(source <=> 'hot')) AS share"))
    )
    mean, stddev = shares_df.selectExpr("avg(share)", "std(share)").first()
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert (
        mean == pytest.approx(targets["hot"] / sum(targets.values()), abs=0.03)
        and 0.02 < stddev < 0.15
    )


def test_mix_is_deterministic_per_seed_regardless_of_partitioning(spark, mix):
    reordered_df = made_up.make_documents_df(spark, ROWS[::-1], 7)
    same_seed_spans, other_seed_spans = (
        sorted(make_small_mix(reordered_df, seed).spans.drop("source").collect())
        for seed in (0, 1)
    )
    assert (
        sorted(mix.spans.drop("source").collect())
        == same_seed_spans
        != other_seed_spans
    )


def test_indexes_are_permuted_for_every_size(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    rows = indexes.withColumn(
        "to", mixing.permute_index(col("place"), col("size"), lit(5))
    ).collect()
    assert sorted((row.size, row.to) for row in rows) == sorted(
        (row.size, row.place) for row in rows
    )
    assert sum(row.to == row.place for row in rows) < 0.1 * len(rows)


def test_skips_unweighted_sources_and_respects_max_epochs(spark, docs):
    weights = spark.createDataFrame(
        [("b", 1.0), ("B", 0.0), ("absent", 5.0), ("é", None)], ["source", "weight"]
    )
    rows = (
        mixing.mix_sources(docs, weights, total_share=10, max_epochs=3)
        .usage()
        .collect()
    )
    assert all(row.taken == (3 * row.size if row.source == "b" else 0) for row in rows)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_meets_targets(
        queries.training_mix(odd_docs).usage(),
        made_up.texts_by_id(made_up.EDGE_CASE_ROWS),
    )
    assert queries.training_mix(no_docs).usage().count() == 0


def test_meets_targets_on_sample_data(spark, small_dir):
    assert_meets_targets(
        queries.source_mix_usage(spark, small_dir),
        made_up.texts_by_id(made_up.read_parquet_rows(small_dir)),
    )

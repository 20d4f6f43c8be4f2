"""Tests for learning toxicity from document labels and attributing it to sentences."""

import math
import random
import zlib

import pytest

from callcast.llm import queries, toxicity
from tests.llm import made_up

# Nonsense words that stand in for real insults.
INSULTS = ["grobble", "snark", "wuzzock"]


def make_document(doc_id: int) -> tuple[str, int | None]:
    """Return an eight-sentence text and the index of its toxic sentence, or None. Every fourth document is toxic."""
    rng = random.Random(doc_id)
    sentences = [made_up.words(8 * doc_id + i, 9) for i in range(8)]
    toxic_index = rng.randrange(8) if doc_id % 4 == 0 else None
    if toxic_index is not None:
        sentences[toxic_index][rng.randrange(9)] = (
            rng.choice([str.lower, str.upper])(rng.choice(INSULTS)) + ","
        )
    return " ".join(" ".join(sentence) + "." for sentence in sentences), toxic_index


def make_training_data(spark):
    docs_df = made_up.make_documents_df(
        spark, [(n, make_document(n)[0]) for n in range(400)]
    )
    # Add label noise: one in 29 clean documents is mislabeled as toxic.
    labels = [(n, int(n % 4 == 0 or n % 29 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (9999, 1),
    ]
    return docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit(*make_training_data(spark))


def test_classifies_unseen_documents_and_locates_toxic_sentence(spark, model):
    unseen_docs = {n: make_document(n) for n in range(1000, 1100)}
    for row in toxicity.score(
        made_up.make_documents_df(
            spark, [(n, text) for n, (text, _) in unseen_docs.items()]
        ),
        model,
    ).collect():
        text, toxic_index = unseen_docs[row.doc_id]
        assert row.n_sentences == 8 and (row.score >= 0.5) == (toxic_index is not None)
        assert [sentence.place for sentence in row.offending] == (
            [] if toxic_index is None else [toxic_index]
        )
        assert all(
            sentence.text == text.split(". ")[toxic_index].rstrip(".") + "."
            for sentence in row.offending
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = toxicity.score(
        made_up.make_documents_df(spark, [(1, "Ba ko!\nMi snark? Tu.")]), model, 0
    ).collect()
    clean_probability = math.prod(1 - sentence.score for sentence in row.offending) / (
        1 + math.exp(model.leak)
    )
    assert [sentence.text for sentence in row.offending] == [
        "Ba ko!",
        "Mi snark?",
        "Tu.",
    ]
    assert row.score == pytest.approx(1 - clean_probability)


def test_detects_insult_at_end_of_long_text(spark, model):
    docs_df = made_up.make_documents_df(
        spark, [(1, made_up.LONG_TEXT), (2, made_up.LONG_TEXT + " You snark.")]
    )
    assert {
        row.doc_id: row.score >= 0.5 for row in toxicity.score(docs_df, model).collect()
    } == {1: False, 2: True}


def test_edge_case_rows_score_below_threshold(odd_docs, model):
    rows = toxicity.score(odd_docs, model).collect()
    assert len(rows) == len(made_up.EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 for row in rows
    )
    assert {row.n_sentences for row in rows if row.doc_id in (1, 2)} == {0}


def test_max_bytes_limits_learned_vocabulary(spark):
    assert len(toxicity.fit(*make_training_data(spark), max_bytes=1500).words) == 0


def test_model_fitted_without_labels_flags_no_documents(spark, odd_docs, no_docs):
    model = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(no_docs, model).count() == 0
    assert toxicity.score(odd_docs, model).filter("score >= 0.5").count() == 0


def test_holdout_error_rate_is_low_on_sample_documents(spark, medium_dir):
    labels = {
        doc_id: toxic
        for doc_id, _, toxic in made_up.read_parquet_rows(medium_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    error_count = sum(predicted != label for predicted, label in held_out)
    toxic_count = sum(label for _, label in held_out)
    assert error_count < 0.1 * len(held_out) and error_count < 0.7 * toxic_count

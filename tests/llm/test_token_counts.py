"""Test that the automaton's token counts match greedy WordPiece tokenization."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from callcast.llm import queries, token_counts
from tests.llm import made_up

UNKNOWN_TOKEN = "[UNK]"


def make_word_piece_model(vocabulary) -> WordPiece:
    token_to_id = {
        token: token_id for token_id, token in enumerate([*vocabulary, UNKNOWN_TOKEN])
    }
    return WordPiece(
        token_to_id, unk_token=UNKNOWN_TOKEN, max_input_chars_per_word=10**6
    )


def expected_counts(rows, vocabulary) -> list[tuple]:
    model = make_word_piece_model(vocabulary)
    counts = []
    for doc_id, text, *_ in rows:
        words = [
            model.tokenize(word)
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ]
        counts.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                sum(word[0].value == UNKNOWN_TOKEN for word in words),
            )
        )
    return sorted(counts, key=str)


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab#]{1,4}", fullmatch=True), max_size=25),
    st.text("ab", min_size=1, max_size=14),
)
def test_counts_match_word_piece_for_any_vocabulary(vocabulary, word):
    pieces = make_word_piece_model(vocabulary).tokenize(word)
    expected = -1 if pieces[0].value == UNKNOWN_TOKEN else len(pieces)
    assert (
        token_counts.count_pieces(token_counts.build_automaton(vocabulary), word)
        == expected
    )


def test_long_partial_match_does_not_backtrack():
    automaton = token_counts.build_automaton(["a", "##a", "##" + "a" * 5000 + "b"])
    assert token_counts.count_pieces(automaton, "a" * 300_000) == 300_000


def test_matches_tokenizers_library_on_sample_data(spark, small_dir, tokenizer_dir):
    vocabulary = token_counts.load_sentencepiece_vocabulary(
        f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    actual = sorted(
        map(tuple, queries.word_piece_counts(spark, small_dir).collect()), key=str
    )
    assert actual == expected_counts(made_up.read_parquet_rows(small_dir), vocabulary)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    vocabulary = [
        prefix + piece
        for prefix in ("", "##")
        for piece in "ba ko mi tu re sa bako z . zzzzzzz".split()
    ]
    actual = sorted(
        map(tuple, token_counts.count_tokens(odd_docs, vocabulary).collect()), key=str
    )
    assert actual == expected_counts(made_up.EDGE_CASE_ROWS, vocabulary)
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0


def test_rejects_vocabulary_too_large_to_broadcast():
    with pytest.raises(ValueError, match="at most"):
        token_counts.build_automaton(
            ["a" * (token_counts.MAX_VOCABULARY_CHARACTERS + 1)]
        )

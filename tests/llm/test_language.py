"""Test language detection based on per-language compression dictionaries."""

import pytest

from callcast.llm import language, queries
from tests.llm import made_up

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba ko mi tu re sa li no de fu",
    "bb": "schä ung ei berg lich zu",
    "cc": "да ко ми ну ре ст",
}


def generate_language_text(lang: str, seed: int, num_words: int = 60) -> str:
    return made_up.generate_text(seed, num_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    return language.fit(
        made_up.make_documents_df(
            spark, [*rows, (500, "123", "dd"), (501, None, "ee"), (502, "text", None)]
        ),
        4096,
    )


def identify_languages(spark, dictionaries, texts: list) -> list:
    return (
        language.detect_language(
            made_up.make_documents_df(spark, enumerate(texts)), dictionaries
        )
        .orderBy("doc_id")
        .collect()
    )


def test_fit_caps_dictionary_size_and_skips_languages_without_letters(dictionaries):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 4096)


def test_detects_language_of_unseen_text_case_insensitively(spark, dictionaries):
    predictions = identify_languages(
        spark,
        dictionaries,
        [
            case_fn(generate_language_text(lang, 900))
            for case_fn in (str, str.upper)
            for lang in SYLLABLES
        ],
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES] * 2
    assert all(row.score > 0.99 and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, dictionaries):
    assert (
        identify_languages(
            spark,
            dictionaries,
            [
                generate_language_text("aa", 1, 2000)
                + " "
                + generate_language_text("bb", 2, 20_000)
            ],
        )[0].lang_pred
        == "bb"
    )


def test_tie_is_broken_alphabetically_and_marked_rejected(spark, dictionaries):
    (row,) = identify_languages(
        spark,
        {"zz": dictionaries["aa"], "aa": dictionaries["aa"]},
        [generate_language_text("aa", 900)],
    )
    assert (row.lang_pred, row.score, row.margin, row.rejected) == ("aa", 0.5, 0, True)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    for model in (dictionaries, {"aa": dictionaries["aa"]}):
        assert {
            row[1:] for row in identify_languages(spark, model, [None, "", "12 ... 😀"])
        } == {("und", 0, 0, True)}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, dictionaries):
    assert sorted(language.fit(odd_docs)) == ["aa", "bb"]
    assert language.detect_language(odd_docs, dictionaries).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(made_up.EDGE_CASE_ROWS)
    assert language.detect_language(no_docs, dictionaries).count() == 0
    assert {
        row.lang_pred
        for row in language.detect_language(odd_docs, language.fit(no_docs)).collect()
    } == {"und"}


def test_fit_raises_when_languages_exceed_model_size_limit(odd_docs):
    with pytest.raises(ValueError, match="room for 1 languages"):
        language.fit(odd_docs, language.MAX_MODEL_BYTES)


def test_accuracy_on_held_out_sample_data(spark, medium_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in made_up.read_parquet_rows(medium_dir)
    }
    held_out = (
        queries.language_predictions(spark, medium_dir).filter("held_out").collect()
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
)
from tripmart.llm import language, queries

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "sch ung pf öl ein", "cc": "東 京 水 山 の"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return language.fit_language_model(
        create_df(
            spark, [*rows, (None, "aa"), ("text", None)], "text string, lang string"
        )
    )


def test_estimates_language_shares_and_ignores_isolated_foreign_words(spark, model):
    aa_text, bb_text = (generate_text(9, 600, SYLLABLES[lang]) for lang in ("aa", "bb"))
    texts = [
        aa_text[:3000] + " " + bb_text[:900],
        aa_text + " schung " + aa_text,
        generate_text(9, 300_000, SYLLABLES["cc"]),
    ]
    mixed_row, noisy_row, long_row = language.identify_languages(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert mixed_row.lang_shares == {
        "aa": pytest.approx(0.75, abs=0.03),
        "bb": pytest.approx(0.25, abs=0.03),
    }
    assert (mixed_row.lang_pred, mixed_row.score) == ("aa", mixed_row.lang_shares["aa"])
    assert (noisy_row.lang_shares, long_row.lang_shares) == ({"aa": 1.0}, {"cc": 1.0})


def test_texts_without_letters_are_undetermined(spark, model):
    docs = create_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "€ ²"] * 2]
    )
    for row in language.identify_languages(docs, model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_untrained_model_null_text_and_empty_input(spark, model):
    untrained_model = language.fit_language_model(
        create_df(spark, [], "text string, lang string")
    )
    assert (
        language.identify_languages(
            create_documents_df(spark, [(1, "word")]), untrained_model
        )
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_languages(create_documents_df(spark, [(1, None)]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_languages(create_documents_df(spark, []), model).count() == 0
    )


def test_penalty_controls_number_of_selected_languages():
    likelihoods = np.array([[1, 0.01, 0.01]] * 90 + [[0.01, 1, 0.01]] * 10)
    selected, shares = language.select_languages(likelihoods, penalty=5)
    assert selected.tolist() == [0, 1] and shares == pytest.approx(
        [0.908, 0.092], abs=0.002
    )
    assert language.select_languages(likelihoods, penalty=50)[0].tolist() == [0]


def test_held_out_accuracy(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    predictions_df = queries.document_languages(spark, medium_data).join(docs, "doc_id")
    n_correct, n_total = (
        predictions_df.where("held_out")
        .agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"))
        .first()
    )
    assert n_total > 200 and n_correct >= 0.98 * n_total

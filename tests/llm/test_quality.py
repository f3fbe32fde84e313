import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    split_words,
)
from tripmart.llm import quality_model, quality_rules, queries
from tripmart.llm.arrays import Ragged
from tripmart.llm.labelled import filter_labelled_docs


def expected_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = quality_model.FactorizationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(9, 3))
    )
    features = [(1, 0.5), (4, 2.0), (7, -1.0), (8, 0.25)]
    rows = Ragged(
        np.array(features, [("slot", "u2"), ("value", "f2")]), np.array([0, 0, 4])
    )
    linear_term = sum(model.weights[slot] * value for slot, value in features)
    interaction_term = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    assert model.margins(rows)[0] == pytest.approx(
        [0.3, 0.3 + linear_term + interaction_term]
    )


def test_learns_word_metadata_interaction(spark):
    """A linear model cannot fit this data: each word and each site has a positive label in exactly half its rows."""
    cases = [
        (word, site, (word == "red") == (site == "a"))
        for word in ("red", "tan")
        for site in ("a", None)
    ]
    rows = [
        (f"{word} {generate_text(seed, 2)}", site, int(label))
        for seed in range(150)
        for word, site, label in cases
    ]
    schema = "text string, site string, label int"
    model = quality_model.fit_quality(
        create_df(spark, [*rows[:500], (None, "a", None)], schema),
        ["site"],
        max_rows=400,
    )
    scored_rows = quality_model.score_quality(
        create_df(spark, rows[500:], schema), model
    ).collect()
    assert sum(round(row.score) == row.label for row in scored_rows) >= 95

    edge_case_rows = [
        (text, None, None) for text in [*EDGE_CASE_TEXTS, generate_text(1, 200_000)] * 2
    ]
    scores = [
        row.score
        for row in quality_model.score_quality(
            create_df(spark, edge_case_rows, schema), model
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(edge_case_rows) // 2] == pytest.approx(
        scores[len(edge_case_rows) // 2 :]
    )


def test_score_defaults_to_half_without_labels(spark):
    model = quality_model.fit_quality(create_df(spark, [], "text string, label int"))
    assert (
        quality_model.score_quality(create_documents_df(spark, [(1, None)]), model)
        .first()
        .score
        == 0.5
    )
    assert (
        quality_model.score_quality(create_documents_df(spark, []), model).count() == 0
    )


def test_classifier_held_out_accuracy(spark, medium_data):
    predictions_df = queries.quality_scores(spark, medium_data).join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        predictions_df.where("held_out")
        .groupBy("quality")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_base_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é", "#|", "😀", " ", " ", "\n", "\r", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts + texts[-1:]])
    empty_df = create_documents_df(spark, [])
    log_ratios = quality_rules.fit_log_ratios(empty_df, empty_df)
    rows = quality_rules.apply_quality_rules(docs, log_ratios).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == expected_base_counts(row.text) and row.kept != row.base_failed
    assert quality_rules.apply_quality_rules(empty_df, log_ratios).count() == 0
    assert (
        not quality_rules.apply_quality_rules(
            create_documents_df(spark, [(1, None)]), log_ratios
        )
        .first()
        .kept
    )


def test_log_ratio_separates_held_out_documents_by_quality(spark, medium_data):
    docs, labels = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id")
    is_held_out = F.col("doc_id") % 3 == 0
    log_ratios = quality_rules.fit_log_ratios(
        docs, labelled_df.where(~is_held_out & (F.col("quality") == 1))
    )
    result_df = quality_rules.apply_quality_rules(
        labelled_df.where(is_held_out), log_ratios
    ).where("NOT base_failed")
    acceptance_rates = dict(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.2


def test_rule_verdicts_match_reference(spark, small_data):
    texts = {
        doc.doc_id: doc.text
        for doc in queries.read_table(spark, small_data, "documents").collect()
    }
    rows = queries.rule_verdicts(spark, small_data).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: expected_base_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)


@pytest.mark.parametrize("broadcast_values", [0, 1000])
def test_label_filter_keeps_each_matching_row_once_with_and_without_broadcast(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr("tripmart.scratch.BROADCAST_VALUES", broadcast_values)
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    )
    labels = create_df(spark, [(1,), (3,), (3,), (None,), (9,)], "doc_id long")
    assert sorted(row.text for row in filter_labelled_docs(docs, labels).collect()) == [
        "a",
        "a",
        "c",
    ]

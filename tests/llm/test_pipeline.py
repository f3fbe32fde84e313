from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, create_df, split_words
from tripmart.llm import queries
from tripmart.llm.tasks import materialize_stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cleaning_stages_remove_injected_defects(spark, small_data):
    docs, labels = (
        queries.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels, "doc_id").where(
        "quality = 1 AND lang = 'en' AND n_chars > 1500"
    )
    # Build synthetic test cases from six clean texts with no overlapping content.
    clean_texts = [
        " ".join(split_words(row.text)[::-1])
        for row in high_quality_df.orderBy("n_chars").collect()[::3][:6]
    ]
    passage = " ".join(split_words(clean_texts[5])[:55])
    texts = {
        1: clean_texts[0],
        2: "$$$ ".join(split_words(clean_texts[1])),
        3: clean_texts[2],
        4: apply_random_edits(clean_texts[2], 0, 1),
        5: f"{clean_texts[3]}\n{passage}",
        6: f"{passage}\n{clean_texts[4]}",
        7: None,
    }
    rows = [
        (doc_id, text, "en" if doc_id > 1 else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    current_df = input_df = create_df(spark, [*rows, rows[0]], SCHEMA)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize_stage(stage(spark, current_df, small_data))
        assert current_df.columns == input_df.columns
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in current_df.where("score = 'extra' AND spans = 'extra'").collect()
        )
    assert (
        [doc_id for doc_id in ids_by_stage["quality_classifier"] if doc_id != 7]
        == ids_by_stage["language_id"]
        == [1, 1, 3, 4, 5, 6]
    )
    assert (
        ids_by_stage["ngram_jaccard_join"]
        == ids_by_stage["suffix_array_dedup"]
        == [1, 3, 5, 6]
    )
    expected_texts = {
        1: clean_texts[0],
        3: clean_texts[2],
        5: f"{clean_texts[3]}\n",
        6: f"\n{clean_texts[4]}",
    }
    assert {
        row.doc_id: row.text
        for row in current_df.where(F.col("n_chars") == F.length("text")).collect()
    } == expected_texts


def test_every_stage_handles_empty_input(spark, small_data):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_df(spark, [], SCHEMA), small_data).count() == 0


def test_pipeline_retains_most_documents_and_packs_without_truncation(
    spark, small_data
):
    doc_totals = (
        corpus_pipeline.run(spark, small_data)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in doc_totals
    )
    assert (
        0.6
        < len(doc_totals) / queries.read_table(spark, small_data, "documents").count()
        < 0.9
    )

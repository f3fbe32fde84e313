"""Pipeline that filters, deduplicates, tokenises and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``tripmart.llm.queries``. All stages except the last preserve the input columns, including any extra
ones. Every stage accepts nulls in any column and duplicate rows, and returns an empty result for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import jaccard, language, packing, quality_model, queries, repeats
from tripmart.llm.tasks import materialize_stage
from tripmart.scratch import release

MIN_MAIN_LANGUAGE_SHARE = 0.5

# About 35 words: longer than a stock phrase or a licence line, shorter than any copied paragraph.
REPEATED_PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the labelled documents in ``sf_dir``. Without labels, all documents are kept.
    """
    corpus, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    input_df = docs.select("text", "n_chars", F.struct("*").alias("document"))
    scored_df = quality_model.score_quality(
        input_df, queries.fit_quality_on_labels(corpus, labels)
    )
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY_SCORE).select(
        "document.*"
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or has no language with a share of at least 50%.

    The model is trained on the ``lang`` column of ``docs``. If every ``lang`` is null, all documents are kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    predictions_df = language.identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return predictions_df.where(F.col("score") >= MIN_MAIN_LANGUAGE_SHARE).select(
        "document.*"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the smallest id per cluster.

    Duplicate rows collapse to one. Documents without words never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of passages that appear more than once, and recompute ``n_chars``.

    No documents are dropped, even if their text becomes empty. Null text stays null.
    """
    deduplicated_df = repeats.remove_repeats(docs, REPEATED_PASSAGE_BYTES)
    return deduplicated_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its token ids and position.

    Empty text produces only the end-of-document token.
    """
    chunks_df = packing.pack_documents(
        docs, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_stage(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs

"""Queries that run each corpus operator with its production parameters, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Large outputs are returned
as digests, which can be compared across runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    bpe,
    jaccard,
    language,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    repeats,
    warc,
)
from tripmart.llm.labelled import assign_fold, filter_labelled_docs, with_sampled_labels
from tripmart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, looks_like_junk
from tripmart.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3

# Maximum number of labelled documents used to train the classifier.
MAX_TRAINING_DOCUMENTS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th id, with embeddings quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", neighbours.quantize(F.col("embedding"), 256).alias("embedding")
    )
    return neighbours.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), with_decoded=True)
    digests = [
        F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256")
        for name in ("ids", "decoded")
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share. The ``held_out`` fold (25%) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", assign_fold(F.col("doc_id"), 4) == 2)
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and the CRC-32 of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to the blocked or junk rate of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), looks_like_junk(F.col("html")), URL_RULES
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, read them back and return the record index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(read_table(spark, data_dir, "pages")),
        archive_dir,
        in_order=True,
    )
    return warc.index_records(warc.read_archives(spark, archive_dir)).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
    )


def fit_quality_on_labels(
    docs: DataFrame, labels: DataFrame
) -> quality_model.QualityModel:
    """Fit a classifier that predicts ``labels.quality`` from the text and ``n_chars`` of the labelled documents."""
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    labelled_docs = with_sampled_labels(docs, labels, MAX_TRAINING_DOCUMENTS)
    return quality_model.fit_quality(
        labelled_docs, ["n_chars"], max_rows=MAX_TRAINING_DOCUMENTS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The ``held_out`` fold (20%) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = assign_fold(F.col("doc_id"), 5) == 0
    scored_df = quality_model.score_quality(
        docs, fit_quality_on_labels(docs, labels.where(~held_out))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the kept bytes."""
    docs_with_spans = repeats.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), length=400
    )
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return repeats.with_kept_bytes(docs_with_spans).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), n=4, threshold=0.85
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and flags, using all documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    log_ratios = quality_rules.fit_log_ratios(
        docs, filter_labelled_docs(docs, positive_labels)
    )
    return quality_rules.apply_quality_rules(docs, log_ratios).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )

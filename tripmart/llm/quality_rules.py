"""Quality rules: count-based heuristics to detect malformed texts, and a likelihood ratio to detect outliers.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted documents and
one on the raw corpus (the features of Xie et al., NeurIPS 2023). There is no sampling: every document is
compared with the same threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    Ragged,
    Runs,
    hash_buckets,
    is_word_byte,
    ngram_hashes,
    factorize,
    count_occurrences,
    concat_ranges,
    split_words,
)
from tripmart.llm.tasks import Columns, with_batch_columns, count_slots, utf8_bytes

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_NGRAM_ORDERS = (1, 2)
_SLOT_BITS = 20

# Additive smoothing for each slot's trusted and expected counts, so rare n-grams have log ratios near 0.
_PSEUDO_COUNT = 10.0


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, text_col: str = "text"
) -> np.ndarray:
    """Build a 4 MB lookup table of each hash slot's log probability ratio, ``trusted_docs`` over ``raw_docs``.

    All rows of both DataFrames are counted. If either has no words, every log ratio is 0.
    """

    def compute_ngram_slots(texts: Ragged, _: pa.RecordBatch) -> np.ndarray:
        hashes = split_words(texts).hashes()
        return np.concatenate(
            [
                hash_buckets(ngram_hashes(hashes, order).values, _SLOT_BITS)
                for order in _NGRAM_ORDERS
            ]
        )

    raw_counts, trusted_counts = (
        count_slots(
            docs.select(utf8_bytes(text_col).alias("text")),
            compute_ngram_slots,
            1 << _SLOT_BITS,
        )
        for docs in (raw_docs, trusted_docs)
    )
    if not raw_counts.any():
        return np.zeros(1 << _SLOT_BITS, np.float32)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log(
        (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
    ).astype(np.float32)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.1,
) -> DataFrame:
    """Add count metrics, the mean ``log_ratio`` per n-gram, and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in
    any trigram repeated within the text). A text fails the base rules if it has fewer than ``min_words``
    words or more than ``max_repeat_percent`` of them are repeated. ``kept`` is true if it passes the base
    rules and its log ratio is at least ``min_log_ratio``.

    Null or empty texts get 0 for all metrics and the log ratio, and fail. All rows are preserved, and
    existing columns with the same names are replaced.
    """
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: Ragged) -> Columns:
        words = split_words(texts)
        is_char_start = texts.values & 0xC0 != 0x80
        return {
            "n_words": words.starts.lengths,
            "word_chars": texts.sums(is_word_byte(texts.values) & is_char_start),
            "n_symbols": texts.sums(
                np.logical_or.reduce([texts.values == symbol for symbol in _SYMBOLS])
            ),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": _count_repeated_words(words),
            "log_ratio": _mean_log_ratio(words.hashes(), broadcast_log_ratios.value),
        }

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return with_batch_columns(
        docs, compute_metrics, schema, utf8_bytes(text_col)
    ).withColumns(flag_columns)


def _mean_log_ratio(words: Ragged, log_ratios: np.ndarray) -> np.ndarray:
    ngrams = [ngram_hashes(words, order) for order in _NGRAM_ORDERS]
    total = sum(
        hashes.sums(log_ratios[hash_buckets(hashes.values, _SLOT_BITS)].astype(float))
        for hashes in ngrams
    )
    return total / np.maximum(sum(hashes.lengths for hashes in ngrams), 1)


def _count_duplicate_lines(texts: Ragged, words: Runs) -> np.ndarray:
    lines = Runs.where(texts, texts.values != ord("\n"))
    first_word, next_word = np.searchsorted(
        words.starts.values, lines.starts.values + [[0], [1]] * lines.lengths
    )
    has_word = first_word < next_word
    distinct_line_keys = np.unique(
        (lines.starts.owners() << 32 | lines.numbers())[has_word]
    )
    return lines.starts.sums(has_word) - np.bincount(
        distinct_line_keys >> 32, minlength=texts.n_rows
    )


def _count_repeated_words(words: Runs) -> np.ndarray:
    """Count each text's words in repeated windows, keyed by row index and word ids to avoid hash collisions."""
    word_ids = words.numbers()
    starts = concat_ranges(
        words.starts.offsets[:-1],
        np.maximum(words.starts.lengths - (_WINDOW_WORDS - 1), 0),
    )
    window_keys = words.starts.owners()[starts] << 32 | word_ids[starts]
    for offset in range(1, _WINDOW_WORDS):
        window_keys = factorize(window_keys) << 32 | word_ids[starts + offset]
    repeated_starts = starts[count_occurrences(window_keys) > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return words.starts.sums(is_repeated)

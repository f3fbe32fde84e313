"""Language identification with support for multilingual documents.

Each text is split into short segments, which are assumed to be monolingual and scored by their byte
n-grams. Expectation-maximisation estimates the language proportions, and a language is dropped unless
it improves the likelihood by more than a penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.llm.arrays import Ragged, lower_ascii, lengths_to_offsets, concat_ranges
from tripmart.llm.tasks import Columns, with_batch_columns, count_slots, utf8_bytes

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_NGRAM_ORDERS = (2, 4)
_SLOT_BITS = 17
_SMOOTHING = 0.02
_SEGMENT_BYTES = 24

# Down-weight overlapping n-grams, which share bytes and would otherwise count as independent evidence.
_EVIDENCE_PER_NGRAM = 1 / sum(_NGRAM_ORDERS)

# Floor on the likelihood ratio, so that one segment, such as a name or a quotation, cannot rule out a language.
_MIN_LIKELIHOOD = 1e-4

_MAX_STEPS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit an n-gram model on rows with a non-null language. Supports up to 256 languages, at 0.5 MB each."""
    labelled = docs.select(
        utf8_bytes(text_col).alias("text"), F.col(quoted(lang_col)).alias("lang")
    ).dropna(subset="lang")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {_MAX_LANGUAGES} values")

    def compute_slots(texts: Ragged, rows: pa.RecordBatch) -> np.ndarray:
        normalized = _normalize_texts(texts)
        table_offsets = np.repeat(
            rows["language"].to_numpy() << _SLOT_BITS, normalized.lengths
        )
        return np.concatenate(
            [table_offsets + slots for slots in _ngram_slots(normalized)]
        )

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    counts = count_slots(
        labelled.select("text", lang_index.alias("language")),
        compute_slots,
        len(languages) << _SLOT_BITS,
    )
    counts = counts.reshape(len(languages), 1 << _SLOT_BITS)
    # Smooth every language to the same floor, so that unseen n-grams favour neither rare nor common languages.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << _SLOT_BITS)
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_shares`` (language to proportion), the dominant language ``lang_pred`` and its share ``score``.

    Each additional language must improve the log-likelihood by ``penalty`` plus the log of the number of
    segments. If the text is null or has no letters, or the model has no languages, the result is ``und``
    with score 0 and no shares. Ties are broken by language name. All rows are preserved, and existing
    columns with the output names are overwritten.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages

    def predict_batch(texts: Ragged, has_letter: pa.Array) -> Columns:
        predictions: list[list[tuple[str, float]]] = [[] for _ in range(texts.n_rows)]
        if languages:
            for row, likelihoods in enumerate(
                _compute_segment_likelihoods(texts, broadcast_log_probs.value).rows()
            ):
                if has_letter[row].as_py():
                    selected, shares = select_languages(
                        likelihoods, penalty + np.log(len(likelihoods))
                    )
                    predictions[row] = [
                        (languages[selected[i]], shares[i])
                        for i in np.argsort(-shares, kind="stable")
                    ]
        top_languages, scores = zip(
            *(shares[0] if shares else (UNDETERMINED, 0.0) for shares in predictions)
        )
        return {
            "lang_pred": top_languages,
            "score": np.minimum(scores, 1.0),
            "lang_shares": predictions,
        }

    schema = "lang_pred string, score double, lang_shares map<string, double>"
    return with_batch_columns(
        docs,
        predict_batch,
        schema,
        utf8_bytes(text_col),
        F.col(quoted(text_col)).rlike(r"\p{L}"),
    )


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select languages from a segment-by-language matrix and return their column indices and proportions.

    Uses backward elimination: start with every language that ranks first for some segment, then drop the
    one with the smallest share until doing so would lower the log-likelihood by more than ``penalty``.
    """
    segment_counts = np.bincount(likelihoods.argmax(axis=1))
    selected = np.flatnonzero(segment_counts)
    shares, log_likelihood = _fit_mixture_weights(
        likelihoods[:, selected], segment_counts[selected]
    )
    while len(selected) > 1:
        keep_mask = np.arange(len(selected)) != shares.argmin()
        reduced_shares, reduced_log_likelihood = _fit_mixture_weights(
            likelihoods[:, selected[keep_mask]], shares[keep_mask]
        )
        if log_likelihood - reduced_log_likelihood > penalty:
            break
        selected = selected[keep_mask]
        shares = reduced_shares
        log_likelihood = reduced_log_likelihood
    return selected, shares


def _fit_mixture_weights(
    likelihoods: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run expectation-maximisation from ``initial_weights`` and return the mixture proportions and log-likelihood."""
    shares = initial_weights / initial_weights.sum()
    for _ in range(_MAX_STEPS if len(shares) > 1 else 0):
        previous = shares
        shares = (
            shares * ((1 / (likelihoods @ shares)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(shares - previous).max() < _TOLERANCE:
            break
    return shares, np.log(likelihoods @ shares).sum()


def _compute_segment_likelihoods(
    texts: Ragged, log_probabilities: np.ndarray
) -> Ragged:
    """Return each text's segment-by-language likelihoods, relative to each segment's most likely language."""
    normalized = _normalize_texts(texts)
    segment_counts = -(-normalized.lengths // _SEGMENT_BYTES)
    starts = concat_ranges(normalized.offsets[:-1], segment_counts, _SEGMENT_BYTES)
    log_likelihoods = np.zeros((len(log_probabilities), len(starts)))
    for slots in _ngram_slots(normalized):
        for total, table in zip(log_likelihoods, log_probabilities):
            total += np.add.reduceat(table[slots], starts)
    likelihood_ratios = (
        np.exp(_EVIDENCE_PER_NGRAM * (log_likelihoods - log_likelihoods.max(axis=0)))
        + _MIN_LIKELIHOOD
    )
    return Ragged(
        np.ascontiguousarray(likelihood_ratios.T), lengths_to_offsets(segment_counts)
    )


def _normalize_texts(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters and collapse each run of other ASCII characters to a zero byte, dropping leading runs."""
    data = lower_ascii(texts).values
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    after_letter = np.append(False, is_letter)
    after_letter[texts.offsets] = False
    keep_indices = np.flatnonzero(is_letter | after_letter[:-1])
    return Ragged(
        (data * is_letter)[keep_indices], np.searchsorted(keep_indices, texts.offsets)
    )


def _ngram_slots(texts: Ragged) -> Iterator[np.ndarray]:
    """Yield, for each order, the hash slot of the n-gram ending at each byte. Texts are left-padded with zero bytes."""
    shifted = texts.values.astype(np.uint32)
    packed = shifted.copy()
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        shifted = np.append(np.uint32(0), shifted << 8)
        shifted[texts.offsets] = 0
        shifted = shifted[:-1]
        packed |= shifted
        if order in _NGRAM_ORDERS:
            # Multiplicative hashing, with an odd multiplier near 2 ** 32 over the golden ratio for each order.
            yield (
                packed * np.uint32(0x9E3779B1 + (order << 20)) >> (32 - _SLOT_BITS)
            ).astype(np.intp)

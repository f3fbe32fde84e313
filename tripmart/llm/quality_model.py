"""Quality classifier: a factorisation machine (Rendle, ICDM 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are the inner products
of those vectors. This lets a signal carry a different weight in short texts than in long ones.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmart.functions.names import quoted
from tripmart.llm.arrays import (
    Ragged,
    hash_buckets,
    mix64,
    ngram_hashes,
    count_occurrences,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tripmart.llm.tasks import (
    Columns,
    with_batch_columns,
    materialize_stage,
    utf8_bytes,
)
from tripmart.scratch import release

# Words and metadata share the hashed feature slots, followed by one dedicated slot per text statistic.
_SLOT_BITS = 12
_N_STATISTICS = 12
_N_FEATURES = (1 << _SLOT_BITS) + _N_STATISTICS
_FEATURE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f2")])

# Character classes whose relative frequencies are used as text statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

_BATCH_ROWS = 64
_STEPS = 600
_LEARNING_RATE = 0.05
_WORD_DECAY = 1e-3
_STATISTICS_DECAY = 1e-5


class FactorizationMachine(NamedTuple):
    """Factorisation machine parameters: a bias, plus a weight and a row of latent factors per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the weighted factor sums for each row of (slot, value) features.

        The pairwise interactions are computed as (square of the sum - sum of the squares) / 2, so the
        runtime is linear in the number of features.
        """
        slots = features.values["slot"].astype(np.intp)
        values = features.values["value"].astype(float)
        factor_sums = np.column_stack(
            [features.sums(factor[slots] * values) for factor in self.factors.T]
        )
        feature_terms = values * (
            self.weights[slots] - 0.5 * values * (self.factors**2).sum(axis=1)[slots]
        )
        return (
            self.bias
            + features.sums(feature_terms)
            + 0.5 * (factor_sums**2).sum(axis=1),
            factor_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata_cols: tuple[str, ...]


def fit_quality(
    labelled_docs: DataFrame,
    metadata_cols: Sequence[str] = (),
    text_col: str = "text",
    label_col: str = "label",
    rank: int = 4,
    max_rows: int = 10_000,
) -> QualityModel:
    """Fit the model on up to ``max_rows`` rows with a label between 0 and 1, sampled by content hash.

    Features are extracted on the executors and take at most 17 kB per row, so ``max_rows`` bounds the
    data collected to the driver. With no labelled rows, the model scores every document 0.5.
    """
    input_df = labelled_docs.select(
        utf8_bytes(text_col).alias("text"),
        _metadata_hashes(labelled_docs, metadata_cols).alias("metadata"),
        F.col(quoted(label_col)).cast("double").alias("label"),
    ).where("label BETWEEN 0 AND 1")

    def extract_batch_features(texts: Ragged, metadata: pa.Array) -> Columns:
        return {"features": _extract_features(texts, metadata).to_binary()}

    features_df = with_batch_columns(
        input_df,
        extract_batch_features,
        "features binary",
        F.col("text"),
        F.col("metadata"),
    )
    features_df = materialize_stage(features_df.select("features", "label"))
    sample = (
        features_df.orderBy(F.xxhash64("features", "label")).limit(max_rows).toArrow()
    )
    release(features_df)
    feature_bytes = Ragged.from_binary(sample["features"].combine_chunks())
    features = Ragged(
        feature_bytes.values.view(_FEATURE_DTYPE),
        feature_bytes.offsets // _FEATURE_DTYPE.itemsize,
    )
    return QualityModel(
        _train(features, sample["label"].to_numpy(), rank), tuple(metadata_cols)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, predicted from the full text and the model's metadata columns.

    Null text is scored as empty text, and null metadata is treated as a distinct value. All rows are
    preserved, and any existing ``score`` column is replaced.
    """
    machine = model.machine

    def score_batch(texts: Ragged, metadata: pa.Array) -> Columns:
        return {
            "score": _sigmoid(machine.margins(_extract_features(texts, metadata))[0])
        }

    return with_batch_columns(
        docs,
        score_batch,
        "score double",
        utf8_bytes(text_col),
        _metadata_hashes(docs, model.metadata_cols),
    )


def _metadata_hashes(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Hash each column's name and value. Numeric values are bucketed by sign and order of magnitude."""
    hashes = []
    for name in metadata_cols:
        value = F.col(quoted(name))
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value.cast("double")))
        hashes.append(F.xxhash64(F.lit(name), value.cast("string")))
    return F.array(*hashes).cast("array<long>")


def _extract_features(texts: Ragged, metadata: pa.Array) -> Ragged:
    """Build sparse features per text: square roots of hashed term frequencies, one-hot metadata and statistics."""
    words = split_words(texts)
    hashes = words.hashes()
    row_slot_keys, counts = np.unique(
        hashes.owners() << _SLOT_BITS | hash_buckets(hashes.values, _SLOT_BITS),
        return_counts=True,
    )
    word_rows = row_slot_keys >> _SLOT_BITS
    metadata_slots = hash_buckets(
        metadata.flatten().to_numpy().view(np.uint64), _SLOT_BITS
    )
    rows = np.arange(texts.n_rows)

    feature_rows = np.concatenate(
        [
            word_rows,
            rows.repeat(len(metadata_slots) // len(rows)),
            rows.repeat(_N_STATISTICS),
        ]
    )
    features = np.empty(len(feature_rows), _FEATURE_DTYPE)
    statistic_slots = np.tile(np.arange(1 << _SLOT_BITS, _N_FEATURES), len(rows))
    features["slot"] = np.concatenate(
        [row_slot_keys & ((1 << _SLOT_BITS) - 1), metadata_slots, statistic_slots]
    )
    statistics = _compute_text_statistics(texts, hashes, words.lengths).reshape(-1)
    features["value"] = np.concatenate(
        [
            np.sqrt(counts / hashes.lengths[word_rows]),
            np.ones(len(metadata_slots)),
            statistics,
        ]
    )
    return Ragged(
        features[np.argsort(feature_rows, kind="stable")],
        lengths_to_offsets(np.bincount(feature_rows)),
    )


def _compute_text_statistics(
    texts: Ragged, words: Ragged, word_lengths: np.ndarray
) -> np.ndarray:
    """Compute language-independent structural statistics for each text, scaled to roughly unit magnitude."""
    class_table = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        for character in characters:
            class_table[ord(character)] = class_id
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(class_table), np.uint8
    )
    positions = np.flatnonzero(byte_classes > 0)
    classes = Ragged(byte_classes[positions], np.searchsorted(positions, texts.offsets))
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = np.maximum(words.lengths, 1)

    def count_within_text(hashes: Ragged) -> np.ndarray:
        return count_occurrences(
            hashes.values
            + mix64(np.arange(hashes.n_rows, dtype=np.uint64)).repeat(hashes.lengths)
        )

    trigrams = ngram_hashes(words, 3)
    word_counts = count_within_text(words)
    ratios = [
        *(
            classes.sums(classes.values == class_id) / n_bytes
            for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
        ),
        words.sums(word_lengths <= 3) / n_words,
        words.sums(1 / word_counts) / n_words,
        words.sums(word_counts - 1) / n_words**2,
        trigrams.sums(count_within_text(trigrams) > 1) / n_words,
    ]
    length_features = [
        np.log1p(words.lengths) / 8,
        np.log1p(words.sums(word_lengths) / n_words) / 4,
    ]
    return 2 * np.column_stack([*np.sqrt(ratios), *length_features])


def _train(features: Ragged, labels: np.ndarray, rank: int) -> FactorizationMachine:
    """Minimise the logistic loss with mini-batch Adam, using a fixed seed and linear learning rate decay."""
    machine = FactorizationMachine(
        np.zeros(1), np.zeros(_N_FEATURES), np.zeros((_N_FEATURES, rank))
    )
    if not len(labels):
        return machine
    rng = np.random.default_rng(0)
    machine.factors[:] = rng.normal(0, 0.05, machine.factors.shape)
    decay = np.where(
        np.arange(_N_FEATURES) < 1 << _SLOT_BITS, _WORD_DECAY, _STATISTICS_DECAY
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in machine
    ]
    lengths = features.lengths
    for step in range(1, _STEPS + 1):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = Ragged(
            features.values[concat_ranges(features.offsets[rows], lengths[rows])],
            lengths_to_offsets(lengths[rows]),
        )
        bias_grad, weight_grad, factor_grad = _compute_gradients(
            machine, batch, labels[rows]
        )
        gradients = (
            bias_grad,
            weight_grad + decay * machine.weights,
            factor_grad + decay[:, None] * machine.factors,
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            machine, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    return machine


def _compute_gradients(
    machine: FactorizationMachine, batch: Ragged, labels: np.ndarray
) -> FactorizationMachine:
    margins, factor_sums = machine.margins(batch)
    errors = (_sigmoid(margins) - labels) / len(labels)
    slots = batch.values["slot"]
    values = batch.values["value"].astype(float)
    feature_rows = batch.owners()
    weighted_errors = errors[feature_rows] * values
    sum_terms = np.column_stack(
        [
            np.bincount(slots, weighted_errors * total[feature_rows], _N_FEATURES)
            for total in factor_sums.T
        ]
    )
    self_terms = (
        np.bincount(slots, weighted_errors * values, _N_FEATURES)[:, None]
        * machine.factors
    )
    return FactorizationMachine(
        errors.sum(keepdims=True),
        np.bincount(slots, weighted_errors, _N_FEATURES),
        sum_terms - self_terms,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))

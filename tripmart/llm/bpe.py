"""Byte-level BPE using dynamic programming over prefixes. Token ids match the ``tokenizers`` library.

Dropping the last token of an encoding leaves the encoding of the remaining prefix, so only the last
token of each prefix is needed. Of the tokens that end at a position, exactly one is compatible with the
last token of the preceding prefix. Backtracking from the end recovers the ids in linear time.
"""

import os
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.arrays import GOLDEN_RATIO_64, Ragged, hash_buckets
from tripmart.llm.pretokens import character_classes, pretoken_bounds
from tripmart.llm.tasks import (
    Columns,
    with_batch_columns,
    distribute_library,
    utf8_bytes,
)
from tripmart.llm.vocabulary import Vocabulary

# Each distinct pre-token is encoded once per batch, so larger batches than usual are more efficient.
ENCODE_BYTES = 1 << 22

# Below this many active pre-tokens, a plain Python loop is faster than vectorized NumPy calls.
_MIN_LANES = 48


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _MemoizedFunction:
    """Applies a function of two integers element-wise to arrays, memoizing results in a fixed-size cache."""

    VALUE_BITS = 21

    def __init__(self, function: Callable[[int, int], int], bits: int):
        self._function, self._bits = function, bits
        self._entries = np.full(1 << bits, -1)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << self.VALUE_BITS | second
        slots = hash_buckets(keys.view(np.uint64) * GOLDEN_RATIO_64, self._bits)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> self.VALUE_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._function(*divmod(key, 1 << self.VALUE_BITS))
                for key in new_keys.tolist()
            ]
            entries[misses] = self._entries[slots[misses]] = (
                new_keys << self.VALUE_BITS | results
            )[inverse]
        return entries & ((1 << self.VALUE_BITS) - 1)


class Codec:
    """Batch BPE encoder and decoder. It is broadcast, and each worker populates its own caches."""

    def __init__(self, path: str):
        self._vocabulary = vocabulary = Vocabulary(path)
        if (
            max(len(vocabulary.longest), len(vocabulary.tokens))
            >> _MemoizedFunction.VALUE_BITS
        ):
            raise ValueError(f"{path} has too many tokens")
        self._classes = character_classes()
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._sizes = np.array([len(token) for token in vocabulary.tokens])
        self._longest = np.array(vocabulary.longest)
        self._shorter = np.array(vocabulary.shorter)

    @cached_property
    def _step(self) -> _MemoizedFunction:
        return _MemoizedFunction(self._vocabulary.step, 19)

    @cached_property
    def _compatible(self) -> _MemoizedFunction:
        return _MemoizedFunction(self._vocabulary.compatible, 21)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as unsigned 32-bit token ids."""
        bounds = pretoken_bounds(texts, self._classes, self._vocabulary.added)
        pretokens = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        words = Ragged.from_binary(pretokens.dictionary)
        last_ids = self._last_tokens(words)
        for content, token in self._vocabulary.added.items():
            if (word_index := pretokens.dictionary.index(content).as_py()) >= 0:
                last_ids[words.offsets[word_index + 1] - 1] = token
        packed = Ragged.from_binary(
            self._follow_back(words, last_ids).to_binary().take(pretokens.indices)
        )
        return Ragged(
            packed.values.view("<u4"),
            packed.offsets[np.searchsorted(bounds, texts.offsets)] // 4,
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        tokens = Ragged.from_binary(
            self._tokens.take(np.minimum(ids.values, len(self._tokens) - 1))
        )
        return [
            str(text, "utf-8", "replace")
            for text in Ragged(tokens.values, tokens.offsets[ids.offsets]).rows()
        ]

    def _last_tokens(self, words: Ragged) -> np.ndarray:
        """Compute the last token of every word prefix, one byte position at a time, vectorized across words."""
        longest_first = np.argsort(-words.lengths, kind="stable")
        starts = words.offsets[longest_first]
        lengths = words.lengths[longest_first]
        last_ids = np.zeros(len(words.values), np.int32)
        states = np.zeros(words.n_rows, np.int64)
        depth = 0
        while (
            n_active := np.count_nonzero(lengths[: len(states)] > depth)
        ) >= _MIN_LANES:
            positions = starts[:n_active] + depth
            states = self._step(states[:n_active], words.values[positions])
            tokens = self._longest[states]
            while len(positions):
                last_ids[positions] = tokens
                sizes = self._sizes[tokens]
                mid_word = np.flatnonzero(sizes <= depth)
                incompatible = mid_word[
                    self._compatible(
                        last_ids[(positions - sizes)[mid_word]], tokens[mid_word]
                    )
                    == 0
                ]
                positions = positions[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            depth += 1
        for start, length, state in zip(starts[:n_active], lengths, states.tolist()):
            suffix = words.values[start + depth : start + length].tobytes()
            last_ids[start : start + length] = self._continue_word(
                last_ids[start : start + depth].tolist(), state, suffix
            )
        return last_ids

    def _continue_word(
        self, last_ids: list[int], state: int, suffix: bytes
    ) -> list[int]:
        vocabulary = self._vocabulary
        is_compatible = lru_cache(1 << 16)(vocabulary.compatible)
        for byte in suffix:
            state = vocabulary.step(state, byte)
            token = vocabulary.longest[state]
            while (size := len(vocabulary.tokens[token])) <= len(
                last_ids
            ) and not is_compatible(last_ids[-size], token):
                token = vocabulary.shorter[token]
            last_ids.append(token)
        return last_ids

    def _follow_back(self, words: Ragged, last_ids: np.ndarray) -> Ragged:
        is_end = np.zeros(len(last_ids), bool)
        positions = words.offsets[1:] - 1
        starts = words.offsets[:-1]
        while len(positions):
            is_end[positions] = True
            positions = positions - self._sizes[last_ids[positions]]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
        ends = np.flatnonzero(is_end)
        return Ragged(
            last_ids[ends].astype("<u4"), np.searchsorted(ends, words.offsets)
        )


def broadcast_codec(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Load a tokenizer file on the driver and broadcast its codec (a few megabytes)."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(
        Codec(tokenizer_path or default_tokenizer_path())
    )


def encode(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``ids`` (packed little-endian uint32 token ids) and their count ``n_tokens``.

    No truncation, padding or special tokens are applied, but a special token's string in the text is encoded
    as that token. Null or empty texts produce no ids. ``with_decoded`` also adds the output of ``decode`` in
    the same pass. All rows are kept, including duplicates; existing columns with these names are overwritten.
    """
    codec = broadcast_codec(docs_df.sparkSession, tokenizer_path)

    def encode_batch(texts: Ragged) -> Columns:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
        return {"ids": ids.to_binary(), "n_tokens": ids.lengths, **decoded}

    schema = "ids binary, n_tokens long" + (", decoded string" if with_decoded else "")
    return with_batch_columns(
        docs_df, encode_batch, schema, utf8_bytes(text_col), max_bytes=ENCODE_BYTES
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids packed by ``encode`` into a ``decoded`` text column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and incomplete UTF-8 characters become U+FFFD.
    """
    codec = broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(packed: Ragged) -> Columns:
        if (packed.offsets % 4).any():
            raise ValueError(f"{ids_col} must hold whole 32-bit integers")
        return {
            "decoded": codec.value.decode(
                Ragged(packed.values.view("<u4"), packed.offsets // 4)
            )
        }

    return with_batch_columns(
        encoded_df, decode_batch, "decoded string", utf8_bytes(ids_col)
    )

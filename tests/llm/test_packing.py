import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tripmart.llm import bpe, packing, queries
from tripmart.llm.packing_plan import nonnegative_least_squares, plan_slots


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "").ids, 1]


def sequence_lengths(chunks, window) -> list[int]:
    """Return each sequence's token count, asserting that sequence ids and offsets are contiguous."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    token_counts = []
    for _, spans in sorted(sequences.items()):
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= window
        token_counts.append(sum(lengths))
    return token_counts


def test_least_squares_solution_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.normal(1, 1, 20)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and 0 < np.count_nonzero(solution) <= 20
    assert neg_gradient.max() < 1e-6 and np.abs(neg_gradient[solution > 0]).max() < 1e-6


@pytest.mark.parametrize("window, scale", [(1, 5), (7, 3), (128, 10**9), (300, 40)])
def test_assigns_one_slot_per_chunk_with_low_padding_and_no_splits(window, scale):
    """Chunks are generated by splitting full windows in three, so a zero-padding packing exists."""
    rng = np.random.default_rng(window)
    histogram = np.zeros(window + 1, np.int64)
    for _ in range(2 * window):
        split_points = np.sort(rng.integers(0, window + 1, 2))
        np.add.at(
            histogram,
            np.diff(split_points, prepend=0, append=window),
            rng.integers(1, scale),
        )
    histogram[0] = 0
    slots = plan_slots(histogram, min_fill=0)
    assigned_counts = Counter()
    for slot in slots:
        assert slot.first_rank == assigned_counts[slot.length]
        assert slot.position % window + slot.per_window * slot.length <= window
        assigned_counts[slot.length] += slot.n_pieces
    assert [
        assigned_counts[length] for length in range(window + 1)
    ] == histogram.tolist()
    n_windows = max(
        slot.position // window + slot.n_pieces // slot.per_window for slot in slots
    )
    assert n_windows <= 1.02 * (histogram @ np.arange(window + 1)) / window + 2


def test_packs_each_token_exactly_once_with_skewed_document_lengths(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        generate_text(0, 3000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(999, "b" + " b" * 35)] * 150]
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), end_id=1, window=64
    )
    chunks = packed_df.collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = sequence_lengths(chunks, 64)
    assert min(lengths[:-1]) >= 0.95 * 64

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, pad_id=7, window=64).collect()
    }
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    for sequence_id, length in enumerate(lengths):
        padding = 0 if length.bit_count() == 1 else 64 - length
        assert (
            np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist()
            == [7] * padding
        )


def test_empty_input_returns_no_chunks(spark):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), end_id=1, window=16
        ).count()
        == 0
    )


def test_packed_pieces_match_reference_tokens_with_low_padding(
    spark, small_data, ids_of
):
    ids_by_doc = {
        doc.doc_id: ids_of(doc.text)
        for doc in queries.read_table(spark, small_data, "documents").collect()
    }
    chunks = queries.packed_pieces(spark, small_data).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    lengths = sequence_lengths(chunks, 2048)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.97 * 2048 * len(lengths)
    )

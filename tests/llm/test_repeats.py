import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ragged,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tripmart.llm import bwt, queries, repeats
from tripmart.llm.anchors import extract_excerpts
from tripmart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges


def brute_force_spans(texts: list, length: int) -> list[list[tuple[int, int]]]:
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def test_merge_shards_returns_suffix_array_and_lcp_array():
    rng = np.random.default_rng(0)
    strings = [
        [*rng.integers(30, 33, rng.integers(12)).tolist(), sentinel]
        for sentinel in range(30)
    ]
    shards, suffixes = [], []
    for shard_start in range(0, 30, 10):
        shard_strings = strings[shard_start : shard_start + 10]
        shard = bwt.compute_bwt(
            Ragged(
                np.concatenate(shard_strings),
                lengths_to_offsets(list(map(len, shard_strings))),
            )
        )
        shards.append(shard._replace(positions=shard.positions + len(suffixes)))
        suffixes += [
            string[start : start + 5]
            for string in shard_strings
            for start in range(len(string))
        ]
    positions, lcp = bwt.merge_shards(shards, depth=5)
    merged = [suffixes[position] for position in positions]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


PERIODIC_TEXTS = st.lists(
    st.builds(str.__mul__, st.text("ab\x00", max_size=5), st.integers(1, 40)),
    max_size=6,
).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PERIODIC_TEXTS, min_size=1, max_size=5),
    st.integers(2, 50),
    st.floats(0, 0.9),
)
def test_anchor_and_bwt_repeat_detection_matches_brute_force(texts, length, slack):
    corpus = as_ragged(texts)
    excerpts = extract_excerpts(corpus, length, length - int(slack * length))
    repeat_mask = np.zeros(len(corpus.values), bool)
    if len(excerpts.starts):
        sizes = excerpts.n_windows + length - 1
        positions = concat_ranges(excerpts.starts, sizes)
        repeated_windows = bwt.find_repeated_windows(
            Ragged(corpus.values[positions], lengths_to_offsets(sizes)),
            excerpts.offsets,
            length,
        )
        repeat_mask[positions[repeated_windows][:, None] + np.arange(length)] = True
    text_masks = Ragged(repeat_mask, corpus.offsets).rows()
    spans = [
        [match.span() for match in re.finditer(b"\x01+", mask.tobytes())]
        for mask in text_masks
    ]
    assert spans == brute_force_spans(texts, length)


def test_skewed_anchors_and_edge_cases_match_brute_force(spark):
    passage = generate_text(0, 30)
    base_text = generate_text(1, 150)
    texts = [
        f"{generate_text(seed, 15)} {passage} {generate_text(-seed, seed % 20)}"
        for seed in range(10, 50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, seed, 3) for seed in range(12)),
    ]
    texts += ["ab" * 400_000, generate_text(2, 20_000), "é" * 50 + "x"]
    rows = [*enumerate(texts), *[(7, generate_text(3, 40))] * 9]
    rows += [(None, generate_text(4, 40)), (None, passage[:100]), (None, passage[:99])]
    actual = repeats.find_repeats(
        create_documents_df(spark, rows), length=100, max_group=5
    ).collect()
    expected = [
        (*row, spans)
        for row, spans in zip(rows, brute_force_spans([text for _, text in rows], 100))
    ]
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(expected)


def test_remove_repeats_preserves_utf8_boundaries_rows_and_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "one shared passage é!"),
            (2, "two shared passage è?"),
            (3, None),
            (4, "alone"),
        ],
    )
    deduplicated_df = repeats.remove_repeats(docs, length=12)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text", "spans").collect()) == [
        (doc_id, text, "extra")
        for doc_id, text in enumerate(["one!", "two?", None, "alone"], 1)
    ]
    assert repeats.remove_repeats(create_documents_df(spark, [])).count() == 0


def test_repeated_passages_match_brute_force(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents").collect()
    expected = []
    for doc, spans in zip(docs, brute_force_spans([doc.text for doc in docs], 400)):
        deduplicated = text = (doc.text or "").encode()
        for start, stop in reversed(spans):
            deduplicated = deduplicated[:start] + deduplicated[stop:]
        expected.append(
            (
                doc.doc_id,
                len(text),
                len(text) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sort_rows(
        queries.repeated_passages(spark, small_data).collect()
    ) == sort_rows(expected)

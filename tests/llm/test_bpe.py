import hashlib
import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ragged,
    create_documents_df,
    create_df,
    generate_text,
)
from tripmart.llm import bpe, queries

EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'ll",
        "'re",
        "'",
        "''t",
        "'S",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u3000",
    ),
    *(
        "a",
        "aaaa",
        " the",
        "é",
        "ß",
        "東",
        "😀",
        "\u0301",
        "1",
        "000",
        "²",
        "!",
        "...",
        "-" * 9,
    ),
    *("<|endoftext|>", "<|"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.default_tokenizer_path())


def assert_matches_reference_tokenizer(codec, reference_tokenizer, texts):
    ids = codec.encode(as_ragged(texts))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in ids.rows()] == [
        encoding.ids for encoding in expected
    ]
    assert codec.decode(ids) == texts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_encoding_matches_reference_for_large_batches_and_long_pretokens(
    codec, library
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x32000)]))
            for _ in range(20000)
        )
    ]
    texts += [
        generate_text(2, 5000),
        generate_text(3, 5000).replace(" ", ""),
        "a" * 30001,
        " " * 999,
    ]
    assert_matches_reference_tokenizer(codec, library, texts)


def test_round_trip_preserves_row_order_and_columns_for_edge_cases(spark, library):
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_text(4, 200_000)]
    rows = bpe.decode(
        bpe.encode(create_documents_df(spark, [(None, text) for text in texts]))
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    for row in rows:
        assert (
            np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "").ids
        )
        assert (row.n_tokens, row.label) == (len(row.ids) // 4, "extra")
    assert bpe.encode(create_documents_df(spark, [])).count() == 0


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(spark, library):
    rng = random.Random(5)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(51000)]) for _ in range(20)]
        for _ in range(200)
    ]
    encoded_df = create_df(
        spark, [(np.array(ids, "<u4").tobytes(),) for ids in sequences], "ids binary"
    )
    assert [
        row.decoded for row in bpe.decode(encoded_df).collect()
    ] == library.decode_batch(sequences, False)


def test_rejects_unsupported_tokenizer(library, tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Codec(str(path))


def test_token_digests_match_reference(spark, small_data, library):
    expected = set()
    for doc in queries.read_table(spark, small_data, "documents").collect():
        ids = library.encode(doc.text or "").ids
        payloads = (np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode())
        expected.add(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        set(map(tuple, queries.token_digests(spark, small_data).collect())) == expected
    )

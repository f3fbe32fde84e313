from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    split_words,
)
from tripmart.llm import jaccard, queries
from tripmart.llm.shingles import Tile, signature


def build_shingles(text: str | None, n: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_groups(rows: list, n: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [build_shingles(text, n) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] != groups[j]
            and 100 * (overlap := len(a & b))
            >= threshold_pct * (len(a) + len(b) - overlap)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [
            doc_id
            for (doc_id, _), doc_group in zip(rows, groups)
            if doc_group == group and doc_id is not None
        ]
        for group in groups
    }
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return sort_rows(
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.integers(0, 2**63), min_size=1, max_size=200),
    st.sets(st.integers(0, 2**63)),
)
def test_signature_filter_has_no_false_negatives_at_threshold(
    base_hashes, extra_hashes
):
    shingle_sets = [
        np.array(sorted(hashes), np.uint64)
        for hashes in (base_hashes, base_hashes | extra_hashes)
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    tile = Tile(
        sizes,
        list(map(signature, shingle_sets)),
        np.arange(2),
        Fraction(*sizes.tolist()),
    )
    assert tile.candidates().all()
    tile.link(shingle_sets)
    assert tile.labels.tolist() == [0, 0]


def test_large_clusters_transitive_matches_and_edge_cases_match_brute_force(spark):
    edit_chain = [generate_text(0, 120)]
    for seed in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    unique_words = [f"w{index}" for index in range(140)]
    texts = [
        *edit_chain,
        *(
            apply_random_edits(generate_text(1, 90), seed, 1 + seed % 3)
            for seed in range(120)
        ),
        *(" ".join(unique_words[:n_words]) for n_words in (20, 23, 28, 125, 135)),
        *EDGE_CASE_TEXTS * 2,
        *["Two Words", "two\twords", "two words more", "École", "école"],
        generate_text(2, 100_000),
        apply_random_edits(generate_text(2, 100_000), 0, 500),
    ]
    rows = [
        *enumerate(texts, -5),
        *[(900, generate_text(3, 30))] * 60,
        (None, generate_text(3, 30)),
        (None, "alone"),
        (3, "same id"),
    ]
    result_df = jaccard.near_duplicate_groups(
        create_documents_df(spark, rows), n=4, threshold=0.85, block_size=4
    )
    assert sort_rows(result_df.collect()) == brute_force_groups(rows, 4, 85)


def test_links_and_link_counts_match_brute_force(spark):
    near_duplicates = [
        apply_random_edits(generate_text(1, 130), seed, 1 + seed % 3)
        for seed in range(40)
    ]
    prefix_texts = [
        " ".join(f"w{index}" for index in range(n_words))
        for n_words in (20, 23, 28, 125, 135)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:5] * 3,
        *prefix_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    shingle_sets = [build_shingles(text, 5) for text in texts]
    expected = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    }

    links = jaccard.near_duplicate_links(
        create_documents_df(spark, enumerate(texts)), block_size=4
    )
    members = sorted(links.members.collect())
    similarity_by_pair = {
        (bytes(a), bytes(b)): similarity for a, b, similarity in links.pairs.collect()
    }
    assert len(similarity_by_pair) == links.pairs.count()
    similarity_by_pair |= {
        (bytes(member.class_id),) * 2: 1.0 for member in members if member.n_shingles
    }
    actual = {
        (a.doc_id, b.doc_id): similarity_by_pair[key]
        for a, b in combinations(members, 2)
        if (key := tuple(sorted((bytes(a.class_id), bytes(b.class_id)))))
        in similarity_by_pair
    }
    assert actual == expected
    assert [member.n_links for member in members] == [
        sum(i in pair for pair in expected) for i in range(len(texts))
    ]


def test_empty_input_returns_no_links(spark):
    assert all(
        df.isEmpty()
        for df in jaccard.near_duplicate_links(create_documents_df(spark, []))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, "other"),
        (7, None),
        (8, ""),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_near_duplicate_documents_match_brute_force(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(
        queries.near_duplicate_documents(spark, small_data).collect()
    ) == brute_force_groups(rows, 4, 85)

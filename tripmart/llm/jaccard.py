"""Exact Jaccard self-join on word shingles, returning near-duplicate groups or matching pairs.

Similar sets share one of their rarest shingles (prefix filter) and have similar sizes (length filter),
so the sets are bucketed into small tiles. Within a tile, bitmap signatures prune most pairs, and texts
are fetched and verified only for the remaining candidates. When computing groups, each tile emits a
spanning forest instead of all its pairs.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.llm.arrays import Ragged, hash_buckets, factorize, lengths_to_offsets
from tripmart.llm.shingles import (
    WORD_SLOT_BITS,
    Tile,
    frequency_levels,
    shingle_sets,
    signature,
    word_hashes,
)
from tripmart.llm.tasks import (
    Columns,
    count_slots,
    group_bounds,
    map_batches,
    map_groups,
    row_key,
    materialize_stage,
    iter_text_slices,
    utf8_bytes,
)
from tripmart.operators.components import connected_components
from tripmart.scratch import release

# Approximate limit on shingles per block. Blocks of large sets get fewer members to stay within it.
_BLOCK_SHINGLES = 1 << 20

_MEMBER_COLUMNS = ["node", "label", "row", "n_shingles", "signature"]


class Links(NamedTuple):
    """Similarity join result, with identical shingle sets grouped into classes keyed by the set's digest.

    ``members`` has each row's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other rows
    it matches. ``pairs`` has one row per pair of matching classes, ``class_a`` < ``class_b``, with its ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its distinct ``n``-word shingles after ASCII lowercasing; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``. Shingles
    are compared by 58-bit hashes. A task compares at most about twice ``block_size`` sets at a time,
    regardless of group size. ``block_size`` does not affect the result.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows are all
    returned. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    return _compute_groups(docs, n, threshold, id_col, text_col, block_size).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, choosing the smallest id and preserving all columns."""
    groups = _compute_groups(docs, n, threshold, id_col, text_col, block_size)
    rows = docs.select(
        row_key(id_col, text_col).alias("row"), F.struct("*").alias("columns")
    )
    return (
        _deduplicate_by_key(rows, "row")
        .join(groups.where("stays").select("row").distinct(), "row")
        .select("columns.*")
    )


def near_duplicate_links(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 512,
) -> Links:
    """Return all near-duplicate pairs. See ``near_duplicate_groups`` for the matching rules and edge cases.

    Exact duplicates are never expanded into pairs. Distinct but mutually similar texts still produce a
    quadratic number of pairs, so prefer ``near_duplicate_groups`` unless the pairs are needed.
    """
    join = _build_similarity_join(docs, n, threshold, id_col, text_col, block_size)
    profiles = materialize_stage(join.profiles())
    pairs = join.pairs(profiles)
    class_sizes = materialize_stage(
        profiles.where("n_shingles > 0").groupBy("node").count()
    )
    neighbours = pairs.selectExpr("stack(2, a, b, b, a) AS (node, other)").join(
        class_sizes.toDF("other", "rows"), "other"
    )
    partial_counts = neighbours.select("node", "rows").union(
        class_sizes.selectExpr("node", "count - 1")
    )
    link_counts = materialize_stage(
        partial_counts.groupBy("node").agg(F.sum("rows").alias("n_links"))
    )
    members = profiles.join(link_counts, "node", "left").fillna(0, ["n_links"])
    members = materialize_stage(
        members.selectExpr("doc_id", "n_shingles", "node AS class_id", "n_links")
    )
    release(profiles, class_sizes, link_counts)
    return Links(members, pairs.toDF("class_a", "class_b", "similarity"))


def _build_similarity_join(
    docs: DataFrame,
    n: int,
    threshold: float,
    id_col: str,
    text_col: str,
    block_size: int,
) -> "_Join":
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    texts = docs.select(
        F.col(quoted(id_col)), row_key(id_col, text_col), utf8_bytes(text_col)
    ).toDF("doc_id", "row", "text")
    return _Join(texts, n, Fraction(threshold).limit_denominator(10**6), block_size)


def _compute_groups(
    docs: DataFrame,
    n: int,
    threshold: float,
    id_col: str,
    text_col: str,
    block_size: int,
) -> DataFrame:
    join = _build_similarity_join(docs, n, threshold, id_col, text_col, block_size)
    profiles = materialize_stage(join.profiles())
    components = join.components(profiles)

    rows = profiles.select("doc_id", "row", "node", "n_shingles").join(
        components, "node", "left"
    )
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    representatives = materialize_stage(
        rows.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    groups = materialize_stage(
        rows.join(representatives, "component").selectExpr(
            "doc_id",
            "row",
            "n_shingles",
            "first.doc_id AS component_id",
            "row = first.row AS stays",
        )
    )
    release(profiles, components, representatives)
    return groups


class _Join:
    """Stages of a similarity join. A ``node`` is a distinct set keyed by its digest, so exact duplicates count once."""

    def __init__(self, texts: DataFrame, n: int, threshold: Fraction, block_size: int):
        self._texts = texts
        self._n = n
        self._threshold = threshold
        self._block_size = block_size
        word_counts = count_slots(
            texts.select("text"),
            lambda batch, _: hash_buckets(word_hashes(batch).values, WORD_SLOT_BITS),
            1 << WORD_SLOT_BITS,
        )
        self._levels = texts.sparkSession.sparkContext.broadcast(
            frequency_levels(word_counts)
        )

    def profiles(self) -> DataFrame:
        """Compute each row's node, set size, signature and ``prefix``. Prefixes of matching sets always overlap."""
        n = self._n
        threshold = self._threshold
        levels = self._levels

        def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for texts, rows in iter_text_slices(batches):
                sets = shingle_sets(texts, n, levels.value)
                prefixes = [
                    shingles[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
                    for shingles in sets
                ]
                offsets = lengths_to_offsets(
                    [len(prefix) for prefix in prefixes]
                ).astype(np.int32)
                keys = rows["row"].to_pylist()
                yield {
                    "doc_id": rows["doc_id"],
                    "row": rows["row"],
                    "node": [
                        hashlib.sha256(shingles).digest()[:16] if len(shingles) else key
                        for shingles, key in zip(sets, keys)
                    ],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "signature": [signature(shingles) for shingles in sets],
                    "prefix": pa.ListArray.from_arrays(
                        offsets, np.concatenate(prefixes).view(np.int64)
                    ),
                }

        id_type = self._texts.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, row binary, node binary, n_shingles long, signature binary, prefix array<long>"
        return map_batches(self._texts, compute_profiles, schema).withColumn(
            "number", F.monotonically_increasing_id()
        )

    def components(self, profiles: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each node that has a match.

        A tile too large for one task is first hash-partitioned into blocks twice, with different salts, which
        connects a large group of near duplicates in linear time. Only nodes still in different components
        are then compared across block pairs.
        """
        members = self._members(profiles)
        is_large = F.col("count") > 2 * F.col("capacity")
        n_blocks = F.when(
            is_large, F.ceil(F.col("count") / F.col("capacity"))
        ).otherwise(1)
        salted = members.withColumn(
            "deal", F.explode(F.sequence(F.lit(0), is_large.cast("int")))
        )
        cell = F.xxhash64(
            "tile", "deal", F.pmod(F.xxhash64("node", "tile", "deal"), n_blocks)
        )
        components = self._connect(
            salted.withColumns({"cell": cell, "label": F.col("node")})
        )

        if not members.where(is_large).isEmpty():
            labelled = members.where(is_large).join(components, "node", "left")
            labelled = materialize_stage(
                labelled.withColumn("label", F.coalesce("component", "node"))
            )
            cells = materialize_stage(_build_block_pairs(labelled))
            if not cells.isEmpty():
                previous_components = components
                components = self._connect(cells, previous_components)
                release(previous_components)
            release(labelled, cells)
        release(members)
        return components

    def pairs(self, profiles: DataFrame) -> DataFrame:
        """Return matching node pairs, ``a`` < ``b``, with their ``similarity``. Large tiles are compared block by block."""
        threshold = self._threshold

        def find_pairs(members: pa.RecordBatch, sets: list[np.ndarray]) -> Columns:
            nodes = members["node"].to_pylist()
            similarities = {
                tuple(
                    sorted((nodes[rows.start + i], nodes[rows.start + j]))
                ): similarity
                for rows, tile in _iter_tiles(members, threshold)
                for i, j, similarity in tile.pairs(sets[rows])
            }
            return {
                "a": [a for a, _ in similarities],
                "b": [b for _, b in similarities],
                "similarity": list(similarities.values()),
            }

        members = self._members(profiles)
        n_blocks = F.ceil(F.col("count") / F.col("capacity"))
        cell = F.xxhash64(
            "tile", F.least("block", "partner"), F.greatest("block", "partner")
        )
        cells = (
            members.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .where((F.col("partner") != F.col("block")) | (n_blocks == 1))
            .withColumns({"cell": cell, "label": F.col("node")})
        )
        matches = self._compare(
            cells, find_pairs, "a binary, b binary, similarity double"
        )
        pairs = materialize_stage(matches.distinct())
        release(members, matches)
        return pairs

    def _members(self, profiles: DataFrame) -> DataFrame:
        """Return the nodes of each multi-node ``tile``, with the tile's node ``count`` and block ``capacity``.

        A prefix shingle's hub is the lowest-numbered row in its posting list, and shingles with the same hub
        share tiles. Near duplicates share hundreds of shingles but only a few hubs, which limits redundant
        comparisons.
        """
        postings = profiles.select("number", F.explode("prefix").alias("shingle"))
        hubs = postings.groupBy("shingle").agg(
            F.min("number").alias("hub"), F.count("*").alias("holders")
        )
        shared_shingles = materialize_stage(hubs.where("holders > 1").drop("holders"))
        row_hubs = postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        row_hubs = row_hubs.groupBy("number").agg(F.collect_set("hub").alias("hubs"))

        # Band b holds sets whose size has bit length b. Sets are also replicated to lower bands that may hold a match.
        min_match_size = f"(n_shingles * {self._threshold.numerator} - 1) DIV {self._threshold.denominator} + 1"
        bands = F.expr(
            f"sequence(length(bin({min_match_size})), length(bin(n_shingles)))"
        )
        capacity = F.expr(
            f"greatest(least({self._block_size}, shiftright({_BLOCK_SHINGLES}L, band)), 2)"
        )
        assignments = (
            row_hubs.join(profiles.drop("prefix"), "number")
            .withColumn("hub", F.explode("hubs"))
            .withColumn("band", F.explode(bands))
            .withColumns({"tile": F.xxhash64("hub", "band"), "capacity": capacity})
            .select("tile", "capacity", "node", "row", "n_shingles", "signature")
        )
        assignments = materialize_stage(
            _deduplicate_by_key(assignments, "tile", "node")
        )
        tile_sizes = materialize_stage(
            assignments.groupBy("tile").count().where("count > 1")
        )
        members = materialize_stage(assignments.join(tile_sizes, "tile"))
        release(shared_shingles, assignments, tile_sizes)
        return members

    def _connect(
        self, cells: DataFrame, previous_components: DataFrame | None = None
    ) -> DataFrame:
        """Compute connected components from the matches in each ``cell``, merged with any ``previous_components``."""
        threshold = self._threshold

        def build_spanning_forest(
            members: pa.RecordBatch, sets: list[np.ndarray]
        ) -> Columns:
            nodes = members["label"].to_pylist()
            edges = set()
            for rows, tile in _iter_tiles(members, threshold):
                tile.link(sets[rows])
                labelled = sorted(zip(tile.labels.tolist(), nodes[rows]), reverse=True)
                roots = dict(labelled)
                edges.update(
                    (node, roots[label])
                    for label, node in labelled
                    if node != roots[label]
                )
            return {"a": [a for a, _ in edges], "b": [b for _, b in edges]}

        edges = self._compare(cells, build_spanning_forest, "a binary, b binary")
        components = connected_components(
            edges if previous_components is None else edges.union(previous_components)
        )
        release(edges)
        return components

    def _compare(
        self,
        cells: DataFrame,
        verify_fn: Callable[[pa.RecordBatch, list[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Filter each ``cell`` by bitmap signature, then materialise ``verify_fn`` applied to the candidates and their sets."""
        n = self._n
        threshold = self._threshold
        levels = self._levels

        def filter_candidates(members: pa.RecordBatch) -> Columns:
            filtered = members.filter(
                np.concatenate(
                    [tile.candidates() for _, tile in _iter_tiles(members, threshold)]
                )
            )
            return dict(zip(filtered.schema.names, filtered.columns))

        def verify_candidates(members: pa.RecordBatch) -> Columns:
            sets = [
                shingles
                for texts, _ in iter_text_slices([members])
                for shingles in shingle_sets(texts, n, levels.value)
            ]
            return verify_fn(members, sets)

        cells = cells.select("cell", *_MEMBER_COLUMNS)
        candidates = map_groups(
            cells, "cell", filter_candidates, cells.schema.toNullable().toDDL()
        )
        candidate_cells = materialize_stage(
            candidates.groupBy(*_MEMBER_COLUMNS).agg(
                F.collect_list("cell").alias("cells")
            )
        )
        with_text = self._texts.drop("doc_id").join(
            candidate_cells.hint("shuffle_hash"), "row"
        )
        with_text = _deduplicate_by_key(with_text, "row", "node").select(
            F.explode("cells").alias("cell"), *_MEMBER_COLUMNS, "text"
        )
        matches = materialize_stage(
            map_groups(with_text, "cell", verify_candidates, schema)
        )
        release(candidate_cells)
        return matches


def _iter_tiles(
    members: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[slice, Tile]]:
    sizes = members["n_shingles"].to_numpy()
    signatures = members["signature"].to_pylist()
    labels = factorize(members["label"])
    for start, stop in pairwise(group_bounds(members["cell"]).tolist()):
        rows = slice(start, stop)
        yield rows, Tile(sizes[rows], signatures[rows], labels[rows], threshold)


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build block-pair cells covering every pair of members in a tile, except pairs within its largest component."""
    component_sizes = members.groupBy("tile", "label").agg(F.count("*").alias("size"))
    largest = materialize_stage(
        component_sizes.groupBy("tile").agg(
            F.max(F.struct("size", "label")).alias("largest")
        )
    )
    n_other_blocks = F.ceil(
        (F.col("count") - F.col("largest.size")) / F.col("capacity")
    )
    n_largest_blocks = F.ceil(F.col("largest.size") / F.col("capacity"))
    in_largest = F.col("label") == F.col("largest.label")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest, n_other_blocks + F.pmod(node_hash, n_largest_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0), n_other_blocks + F.when(in_largest, 0).otherwise(n_largest_blocks) - 1
    )
    cell = F.xxhash64(
        "tile", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        members.join(largest, "tile")
        .where("largest.size < count")
        .withColumns({"block": block, "partners": paired_blocks})
        .withColumn("partner", F.explode("partners"))
        .where("partner != block")
        .select(cell.alias("cell"), *_MEMBER_COLUMNS)
    )


def _deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the record with the lowest ``row`` for each key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("row"))
    return df.withColumn("place", row_number).where("place = 1").drop("place")

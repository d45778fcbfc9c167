"""Find near-duplicate groups using locality-sensitive hashing (LSH) over SetSketch registers.

Documents with identical shingle sets collapse into one node, and nodes that match on a band of registers share a
bucket. Buckets are never exploded into pairs or truncated. The edges within a bucket are found in three steps:

1. Compare each member with the bucket's most central member. This connects a group of duplicates in linear time.
2. Rebucket the members of buckets that remain oversized by their rarest shingles. No edges are lost.
3. Split the unresolved members into blocks, and compare each pair of blocks that may contain a new edge in one task.

Each comparison first estimates Jaccard similarity from the register likelihood, then verifies it on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.arrays import (
    binary_array,
    to_byte_buffer,
    iter_chunk_slices,
    struct_array,
)
from ledgerdock.llm.columns import (
    map_batches,
    pack_rows,
    apply_chunked_udf,
    unpack_rows,
    sanitize_text,
)
from ledgerdock.llm.set_sketch import REGISTER, JaccardLikelihood, shingle_sets, sketch
from ledgerdock.operators.components import connected_components
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import union_all
from ledgerdock.scratch import Materialized, materialize

# Join key for matching results back to input rows, even when doc_id is null or duplicated.
_ROW_KEY = {"id_key": "nvl(doc_id, 0)", "row_hash": "xxhash64(doc_id, nvl(text, ''))"}

# Target load per block. A set's load is its size plus a fixed overhead, which also bounds the sets per block.
BLOCK_LOAD = 256_000
_LOAD = "n_shingles + 1000"
_PAIRS_AT_ONCE = 8_192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``%.
    For a pair exactly at the threshold, the probability of sharing no band is below ``miss``, and the probability of
    being rejected by the estimate is lower still. Both drop sharply as similarity rises. There are no false positives.
    """

    percent: int = 80
    width: int = 5
    registers: int = 256
    miss: float = 5e-6

    @cached_property
    def band_size(self) -> int:
        """The largest number of registers per band that keeps the false negative rate within ``miss``."""
        sizes = range(1, self.registers + 1)
        miss_rates = {
            size: (1 - (self.percent / 100) ** size) ** (self.registers // size)
            for size in sizes
        }
        return max((size for size in sizes if miss_rates[size] <= self.miss), default=1)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, with nulls ordered last, and ``kept`` is
    true if it equals ``doc_id``. Documents without words have no shingles and never match. Matching uses only the
    text, so rows with the same id can belong to different groups. Duplicate input rows produce duplicate output rows,
    and empty input produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    return _with_group_representatives(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id per near-duplicate group, and all rows without words."""
    grouped = (
        _with_group_representatives(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy(*_ROW_KEY)
    )
    key_stats = grouped.agg(
        *named_columns(is_first="bool_or(first.row_hash = row_hash)", copies="count(*)")
    )
    duplicate_keys = materialize(
        key_stats.filter("copies > 1 OR NOT is_first"),
        repeated_firsts="count_if(is_first)",
    )

    keyed_docs = pack_rows(docs, *named_columns(**_ROW_KEY))
    deduplicated = lookup_join(keyed_docs, duplicate_keys, list(_ROW_KEY), "left_anti")
    if duplicate_keys.measures["repeated_firsts"]:
        representative_copies = lookup_join(
            keyed_docs,
            duplicate_keys.select(*_ROW_KEY, where="is_first"),
            list(_ROW_KEY),
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            representative_copies.dropDuplicates(list(_ROW_KEY))
        )
    return unpack_rows(deduplicated)


def _with_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's keys and ``n_shingles``, with its representative's ``doc_id`` and ``row_hash`` in ``first``."""
    key_cols = named_columns(**_ROW_KEY, node="monotonically_increasing_id()")
    sketched = docs.select(
        "doc_id", *key_cols, _sketch_column(similarity).alias("sketch")
    )
    rows = materialize(sketched.select("doc_id", *_ROW_KEY, "node", "sketch.*")).rows
    rows = rows.withColumn(
        "own", F.expr("struct(doc_id IS NULL AS nameless, doc_id, row_hash)")
    )

    digest_groups = rows.filter("n_shingles > 0").groupBy("digest")
    distinct_sets = materialize(
        digest_groups.agg(
            *named_columns(node="min(node)", first="min(own)", copies="count(*)")
        )
    )
    nodes = lookup_join(rows, distinct_sets.select("node"), ["node"], "left_semi")
    components = materialize(
        connected_components(_find_verified_edges(docs, nodes, similarity))
    )

    duplicates = lookup_join(distinct_sets.rows, components, ["node"]).filter(
        "copies > 1 OR lowest IS NOT NULL"
    )
    duplicates = duplicates.selectExpr(
        "digest", "first", "nvl(lowest, node) AS component"
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(*named_columns(first="min(first)"))
    )
    digest_lookup = materialize(
        lookup_join(duplicates.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
    return lookup_join(rows, digest_lookup, ["digest"]).withColumn(
        "first", F.coalesce("first", "own")
    )


def _sketch_column(similarity: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, similarity.width)
        registers = sketch(shingles, offsets, similarity.registers).view(np.uint8)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                [
                    xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                pa.binary(),
            ),
            registers=binary_array(
                registers.reshape(-1), np.arange(len(offsets)) * registers.shape[1]
            ),
        )

    return apply_chunked_udf(
        compute_sketches, "n_shingles bigint, digest binary, registers binary", "text"
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to give the same components as comparing all pairs per bucket."""
    members = _find_candidate_buckets(nodes, similarity)
    # The total size of a node's buckets approximates its centrality within its group.
    ranks = materialize(
        members.groupBy("node").agg(
            *named_columns(rank="struct(sum(size) AS company, node)")
        )
    )
    sketches = lookup_join(nodes, ranks.select("node"), ["node"], "left_semi")
    sketches = materialize(
        sketches.select(*_ROW_KEY, "node", "n_shingles", "registers")
    )
    texts = lookup_join(
        docs.select(*named_columns(**_ROW_KEY), sanitize_text().alias("text")),
        sketches,
        list(_ROW_KEY),
        "inner",
    )
    candidates = materialize(texts.drop(*_ROW_KEY).dropDuplicates(["node"])).rows

    ranked = lookup_join(members, ranks, ["node"])
    centres = materialize(
        ranked.groupBy("bucket").agg(*named_columns(centre="max(rank)"))
    )
    non_centres = lookup_join(ranked, centres, ["bucket"], skew_of=members).filter(
        "node != centre.node"
    )
    star_edges = _compare(_build_star_tiles(non_centres), candidates, similarity)

    # Label each node with the most central node it matched, so nodes that share a label are already connected.
    hubs = (
        lookup_join(star_edges, ranks, {"node": "a"})
        .groupBy(F.col("b").alias("node"))
        .agg(*named_columns(hub="max(rank)"))
    )
    labelled = lookup_join(non_centres, materialize(hubs), ["node"], skew_of=members)
    unresolved = _find_unresolved_members(
        labelled.selectExpr(
            "bucket", "band", "node", "n_shingles", "greatest(rank, hub) AS label"
        )
    )
    if unresolved.measures["crowded"]:
        rebucketed = _rebucket_by_prefix_filter(
            unresolved.rows.filter("crowded"), candidates, similarity
        )
        unresolved = _find_unresolved_members(
            union_all([unresolved.rows.filter("NOT crowded"), rebucketed])
        )
    return star_edges.unionByName(
        _compare(_build_block_tiles(unresolved.rows), candidates, similarity)
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets containing multiple nodes, with each bucket's ``size`` and ``load``."""
    band_bytes = similarity.band_size * REGISTER.itemsize
    band_expr = f"explode(sequence(0, {similarity.registers // similarity.band_size - 1})) AS band"
    bucket_expr = f"xxhash64(band, substring(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket"
    members = nodes.selectExpr("*", band_expr).selectExpr(
        bucket_expr, "band", "node", "n_shingles"
    )
    bucket_stats = members.groupBy("bucket").agg(
        *named_columns(size="count(*)", load=f"sum({_LOAD})")
    )
    return materialize(
        lookup_join(
            members, materialize(bucket_stats.filter("size > 1")), ["bucket"], "inner"
        )
    ).rows


def _find_unresolved_members(members: DataFrame) -> Materialized:
    """Return the members of buckets that contain more than one label.

    In oversized (``crowded``) buckets, members with the most central label are flagged ``inside`` and need not be
    compared with each other. ``outer_blocks`` is the number of blocks for the other members, ``blocks`` is the
    bucket's total block count, and ``smallest`` is its minimum set size.
    """
    members = materialize(
        members.select("bucket", "band", "node", "n_shingles", "label")
    ).rows
    label_stats = members.groupBy("bucket", "label").agg(
        *named_columns(load=f"sum({_LOAD})", smallest="min(n_shingles)")
    )
    bucket_aggs = named_columns(
        load="sum(load)",
        inner_load="max_by(load, label)",
        inner="max(label)",
        smallest="min(smallest)",
    )
    unresolved_buckets = materialize(
        label_stats.groupBy("bucket").agg(*bucket_aggs).filter("load > inner_load")
    )
    unresolved_members = lookup_join(
        members, unresolved_buckets, ["bucket"], "inner"
    ).selectExpr(
        *members.columns,
        "smallest",
        f"load > {BLOCK_LOAD} AS crowded",
        "crowded AND label = inner AS inside",
        f"int(ceil((load - inner_load) / {BLOCK_LOAD})) AS outer_blocks",
        f"outer_blocks + if(crowded, int(ceil(inner_load / {BLOCK_LOAD})), 0) AS blocks",
    )
    return materialize(unresolved_members, crowded="count_if(crowded)")


def _rebucket_by_prefix_filter(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket members of oversized buckets by prefix filtering, so that every matching pair still shares a bucket.

    The intersection of two sets is limited to their rarest shared shingle and the more frequent ones, so a set only
    needs buckets for shingles that leave enough possible overlap to reach the threshold. For templated pages and
    heavily edited copies, few other documents contain those shingles. Shingles that occur in exactly the same nodes
    share a bucket. See Bayardo et al., "Scaling up all pairs similarity search".
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for chunk in iter_chunk_slices(batch["text"]):
            shingles, offsets = shingle_sets(batch["text"][chunk], similarity.width)
            node_ids = np.repeat(batch["node"][chunk].to_numpy(), np.diff(offsets))
            yield pa.table({"shingle": shingles.view(np.int64), "node": node_ids})

    nodes = materialize(
        members.groupBy("node", "n_shingles", "label").agg(
            *named_columns(smallest="min(smallest)")
        )
    )
    texts = lookup_join(
        candidates.select("node", "text"), nodes.select("node"), ["node"], "left_semi"
    )
    shingles = materialize(
        map_batches(texts, explode_shingles, "shingle bigint, node bigint")
    ).rows
    shingle_counts = shingles.groupBy("shingle").agg(
        *named_columns(holders="count(*)", bucket="bit_xor(xxhash64(node))")
    )
    shared_shingles = lookup_join(
        shingles,
        materialize(shingle_counts.filter("holders > 1")),
        ["shingle"],
        "inner",
    )
    frequency_rank_expr = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket)"
    )
    ranked = shared_shingles.selectExpr("*", f"bigint({frequency_rank_expr}) AS most")
    prefix_filter = f"100 * most >= {similarity.percent} * (n_shingles + greatest(smallest - most, 0))"
    prefix_shingles = ranked.join(nodes.join_side, "node").filter(prefix_filter)
    return prefix_shingles.selectExpr(
        "bucket", "0 AS band", "node", "n_shingles", "label"
    ).distinct()


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each centre with blocks of its buckets' members, covering each member once per centre.

    Blocks are kept small because each can span several buckets and an extra block only costs one copy of the centre.
    """
    num_blocks_expr = f"int(ceil(max(load) / {BLOCK_LOAD // 8}))"
    pairs = members.groupBy(F.col("centre.node").alias("owner"), "node").agg(
        *named_columns(low=num_blocks_expr)
    )
    tile_members = pairs.selectExpr(
        "owner", "low", "int(pmod(xxhash64(node), low)) AS high", "node"
    )
    centres = tile_members.drop("node").distinct().withColumn("node", F.col("owner"))
    tile_cols = named_columns(
        label="node", on_left="node = owner", on_right="node != owner", band="0"
    )
    return tile_members.unionByName(centres).select("*", *tile_cols)


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outer block with itself and every other block in its bucket."""
    block_expr = "if(inside, outer_blocks + pmod(xxhash64(node), blocks - outer_blocks), pmod(xxhash64(node), outer_blocks))"
    partner_expr = "explode(sequence(0, if(inside, outer_blocks, blocks) - 1))"
    return members.selectExpr(
        "*", f"int({block_expr}) AS block", f"{partner_expr} AS partner"
    ).selectExpr(
        "bucket AS owner",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "node",
        "label.node AS label",
        "block <= partner AS on_left",
        "block >= partner AS on_right",
        "band",
    )


def _compare(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges found in each tile. Tiles are keyed by ``owner``, ``low`` and ``high``."""
    tile_groups = lookup_join(
        candidates, materialize(tiles), ["node"], "inner"
    ).groupBy("owner", "low", "high")
    return materialize(
        tile_groups.applyInArrow(
            lambda tile: _compute_tile_spanning_forest(tile, similarity),
            "a bigint, b bigint",
        )
    ).rows


def _compute_tile_spanning_forest(
    tile: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return a spanning forest of the edges between the tile's two sides, verified on the full shingle sets."""
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    pairs = np.concatenate(
        [np.empty((0, 2), np.intp), *_iter_candidate_pairs(tile, similarity)]
    )
    edges = []
    if len(pairs):
        candidate_rows = np.flatnonzero(np.bincount(pairs.ravel()))
        shingles, offsets = shingle_sets(
            tile["text"].take(candidate_rows).combine_chunks(), similarity.width
        )
        sets_by_row = dict(
            zip(candidate_rows.tolist(), np.split(shingles, offsets[1:-1]))
        )
        for left, right in pairs.tolist():
            if labels[left] != labels[right] and _meets_jaccard_threshold(
                sets_by_row[left], sets_by_row[right], similarity.percent
            ):
                labels[labels == labels[right]] = labels[left]
                edges.append((nodes[left], nodes[right]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _iter_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs whose sketches may match, skipping pairs handled by an earlier shared band."""
    on_left = tile["on_left"].to_numpy()
    on_right = tile["on_right"].to_numpy()
    labels = tile["label"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    registers = (
        to_byte_buffer(tile["registers"].combine_chunks())[0]
        .view(REGISTER)
        .reshape(len(tile), -1)
    )
    band = tile["band"].to_numpy().min()
    band_size = similarity.band_size
    left_idx = np.flatnonzero(on_left)[:, None]
    right_idx = np.flatnonzero(on_right)
    rows, columns = np.nonzero(
        (labels[left_idx] != labels[right_idx])
        & ((left_idx < right_idx) | ~on_right[left_idx])
    )
    pairs = np.column_stack([left_idx[rows], right_idx[columns]])

    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        batch = pairs[start : start + _PAIRS_AT_ONCE]
        earlier_matches = np.equal(*registers[batch.T, : band * band_size]).reshape(
            len(batch), band, band_size
        )
        batch = batch[~earlier_matches.all(axis=2).any(axis=1)]
        if len(batch):
            likelihood = JaccardLikelihood(*registers[batch.T], *sizes[batch.T])
            yield batch[likelihood.may_reach(similarity.percent / 100, similarity.miss)]


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        first.take(first.searchsorted(second), mode="clip") == second
    )
    return 100 * intersection_size >= percent * (
        len(first) + len(second) - intersection_size
    )

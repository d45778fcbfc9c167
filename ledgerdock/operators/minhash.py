"""Set similarity search using one-permutation MinHash and LSH banding to avoid comparing all pairs.

Each element is hashed once into one of `BINS` bins, and only the minimum hash per bin is kept, so large
sets are reduced map-side. See Li, Owen and Zhang, "One permutation hashing", NIPS 2012. Candidate pairs
are compared by their `BINS` lowest hashes overall (a bottom-k sketch), which is exact for small sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns, row_hash
from ledgerdock.operators.dedupe import top_n_per_key
from ledgerdock.scratch import materialize

# Estimates have a standard error of at most 0.023. Pairs with a similarity of 0.7 share no band with a
# probability below 1e-15; 1 in 80 pairs with a similarity of 0.1 becomes a candidate.
BINS = 512
BINS_PER_BAND = 4


def find_similar_sets(
    df: DataFrame, set_id: str, element_columns: Sequence[str], threshold: float
) -> DataFrame:
    """Find set pairs ``first`` < ``second`` whose estimated Jaccard ``similarity`` is at least ``threshold``.

    Identical sketches are deduplicated before the search, so duplicate sets add output rows but no comparisons.
    """
    members = materialize(_build_sketches(df, set_id, element_columns)).rows
    sketches = members.select("sketch_id", "lowest").distinct()
    union_sketch = f"slice(sort_array(array_union(xs, ys)), 1, {BINS})"
    similarity = f"size(array_intersect(array_intersect(xs, ys), {union_sketch})) / size({union_sketch})"
    similar_pairs = (
        _find_lsh_candidates(members.select("sketch_id", "minima").distinct())
        .join(sketches.toDF("x", "xs"), "x")
        .join(sketches.toDF("y", "ys"), "y")
        .selectExpr("x", "y", f"{similarity} AS similarity")
        .filter(f"similarity >= {threshold}")
    )
    return (
        similar_pairs.join(members.selectExpr("sketch_id AS x", "member AS one"), "x")
        .join(members.selectExpr("sketch_id AS y", "member AS other"), "y")
        .filter("x != y OR one < other")
        .selectExpr(
            "least(one, other) AS first", "greatest(one, other) AS second", "similarity"
        )
    )


def _build_sketches(
    df: DataFrame, set_id: str, element_columns: Sequence[str]
) -> DataFrame:
    hashes = df.selectExpr(
        f"{set_id} AS member", f"{row_hash(element_columns)} AS hash"
    ).distinct()
    per_bin = hashes.groupBy("member", *named_columns(bin=f"pmod(hash, {BINS})")).agg(
        *named_columns(hash="min(hash)")
    )
    sorted_hashes = "sort_array(collect_list(hash))"
    minima = per_bin.groupBy("member").agg(*named_columns(minima=sorted_hashes))
    bottom_k = (
        top_n_per_key(hashes, ["member"], "hash", BINS, "rank")
        .groupBy("member")
        .agg(*named_columns(lowest=sorted_hashes))
    )
    return minima.join(bottom_k, "member").selectExpr(
        "*", "xxhash64(minima, lowest) AS sketch_id"
    )


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Find sketch pairs ``x`` <= ``y`` that match on every bin of at least one band.

    Near-duplicates collide in most bands, so buckets are deduplicated by a fingerprint of their members before pairing.
    """
    bucket_fingerprint = (
        "bit_xor(sketch_id) OVER (PARTITION BY band, digest) AS company"
    )
    buckets = (
        sketches.selectExpr("sketch_id", "explode(minima) AS hash")
        .groupBy(
            "sketch_id", *named_columns(band=f"pmod(hash, {BINS}) div {BINS_PER_BAND}")
        )
        .agg(*named_columns(digest="bit_xor(hash)"))
        .selectExpr("sketch_id", bucket_fingerprint)
        .distinct()
    )
    pairs = buckets.toDF("x", "company").join(buckets.toDF("y", "company"), "company")
    return pairs.filter("x <= y").select("x", "y").distinct()

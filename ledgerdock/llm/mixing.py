"""Mix data sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are randomly ordered, concatenated and split into blocks of words. The source's target sets
an exact block quota, spanning as many epochs as needed. The tree recursively bisects the output shards and splits
the quotas between the halves by sampling without replacement, which gives each shard a contiguous range of draw
indices per source. A permutation maps those indices to disjoint blocks, and each shard is then shuffled locally.
Blocks are distributed as in a global random shuffle, but each task only processes its own shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns, row_hash
from ledgerdock.llm.arrays import concat_ranges, splitmix64
from ledgerdock.llm.columns import WORD_COUNT, map_batches, pack_rows, unpack_rows
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.ordered import CHUNK_SIZE, with_preceding_aggregates
from ledgerdock.scratch import materialize

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler only supports populations smaller than this.
_NUMPY_HYPERGEOMETRIC_LIMIT = 10**9

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    Attributes:
        share: Output size as a multiple of the total input size.
        max_epochs: Maximum number of times a document can be sampled.
        shards: Number of output shards. Defaults to the square root of the block count, so that both shard count
            and shard size scale with the data.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 1_024
    shards: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The sampled rows and per-source targets of a mix.

    Attributes:
        rows: One row per sampled document and ``epoch``, with its ``shard``. Each shard is stored in a single
            partition, in shuffled order.
        targets: At most `MAX_SOURCES` rows, with columns ``source``, ``source_size`` and ``target``.
    """

    rows: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    size: str = WORD_COUNT,
    identity_cols: Sequence[str] = ("doc_id", "text"),
) -> MixResult:
    """Sample whole documents from each ``source`` until its target is met to within half a document.

    The result does not depend on input partitioning. A null source is treated as a regular source. Documents of
    size 0 and sources without a weight are never sampled. Empty input produces an empty mix. All input columns are
    preserved, except that existing ``epoch`` and ``shard`` columns are replaced.

    Args:
        weights: Mapping from source to weight, or a function that builds one from the sources, which it receives
            sorted by code point with null last.
        size: SQL expression for a document's size.
        identity_cols: Columns that identify duplicates within a source. Duplicates are sampled independently, and
            any one of them may represent the others in the output.

    Raises:
        ValueError: If there are more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    key_exprs = {
        "source_key": row_hash(["source"]),
        "key": row_hash(["source", *identity_cols], config.seed),
    }
    doc_sizes = docs.select(
        *named_columns(source="string(source)", size=size, **key_exprs)
    )
    doc_counts = doc_sizes.groupBy("source", *key_exprs).agg(
        *named_columns(size="bigint(nvl(max(size), 0))", copies="count(*)")
    )
    distinct_docs = materialize(doc_counts, has_copies="any(copies > 1)")
    doc_copies = explode_copies(distinct_docs.rows)
    source_plan = _plan_sources(doc_copies, weights, config)
    targets = spark.createDataFrame(source_plan)

    with_targets = doc_copies.alias("unit").join(
        F.broadcast(targets.alias("own")), F.expr("unit.source <=> own.source")
    )
    slots = _slots(with_targets.filter("size > 0").drop("source"), config)
    shard_assignments = _assign_slots_to_shards(
        spark, source_plan["quota"].to_numpy(), config
    )
    sampled_keys = materialize(
        slots.join(shard_assignments, ["source_no", "slot"]).select(
            *key_exprs, "epoch", "shard"
        )
    )

    keyed_docs = pack_rows(docs, *named_columns(**key_exprs))
    deduplicated = (
        keyed_docs.dropDuplicates(list(key_exprs))
        if distinct_docs.measures["has_copies"]
        else keyed_docs
    )
    sharded = lookup_join(
        deduplicated, sampled_keys, list(key_exprs), "inner"
    ).repartition("shard")
    shuffled = sharded.sortWithinPartitions("shard", F.xxhash64("key", "epoch"))
    return MixResult(
        unpack_rows(shuffled, "epoch", "shard"),
        targets.select("source", "source_size", "target"),
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy``. Exploding in two stages avoids one huge array."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, copies, {CHUNK_SIZE})) AS first_copy"
    )
    copy_expr = f"explode(sequence(first_copy, least(first_copy + {CHUNK_SIZE - 1}, copies))) AS copy"
    return chunks.selectExpr("*", copy_expr).drop("first_copy", "copies")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[Fraction]:
    """Allocate target sizes by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    targets = [Fraction(0)] * len(sizes)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_size = Fraction(config.share) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        targets[i] = min(
            remaining_size * nonzero_weights[i] / remaining_weight,
            Fraction(config.max_epochs * sizes[i]),
        )
        remaining_size -= targets[i]
        remaining_weight -= nonzero_weights[i]
    return targets


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with its per-source draw offsets and draw counts.

    Each split is seeded by the node's position in the tree, so tasks handling different shards compute the same split.
    """
    total_blocks = int(quotas.sum())

    def split_range(
        low: int, high: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, offsets, counts
            return
        middle = (low + high) // 2
        left_capacity = (
            middle * total_blocks // num_shards - low * total_blocks // num_shards
        )
        left_counts = sample_multivariate_hypergeometric(
            np.random.default_rng([seed % 2**64, low, high]), counts, left_capacity
        )
        yield from split_range(low, middle, offsets, left_counts)
        yield from split_range(
            middle, high, offsets + left_counts, counts - left_counts
        )

    return split_range(0, num_shards, np.zeros_like(quotas), quotas)


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, draws: int
) -> np.ndarray:
    """Return per-category counts for ``draws`` items sampled without replacement from a population of any size."""
    sampled = np.zeros_like(counts)
    remaining = int(counts.sum())
    for category, count in enumerate(counts.tolist()):
        if remaining < _NUMPY_HYPERGEOMETRIC_LIMIT:
            sampled[category:] = rng.multivariate_hypergeometric(
                counts[category:], draws
            )
            break
        # The tail probability beyond this radius around the mean is below floating-point precision.
        mean = count * draws // remaining
        radius = 5 * math.isqrt(min(count, draws)) + 10
        remaining -= count
        support = np.arange(
            max(mean - radius, draws - remaining, 0),
            min(mean + radius, count, draws) + 1,
        )
        k = support[:-1].astype(float)
        log_pmf_ratios = np.log(
            (count - k) * (draws - k) / ((k + 1) * (remaining - draws + k + 1))
        )
        sampled[category] = support[
            np.argmax(
                np.append(0, log_pmf_ratios.cumsum()) + rng.gumbel(size=len(support))
            )
        ]
        draws -= int(sampled[category])
    return sampled


def feistel_permute(
    indices: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``[0, limit)``, using a Feistel network with cycle walking."""
    permuted = indices.astype(np.uint64)
    limits = limits.astype(np.uint64)
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(4):
            left, right = (
                right,
                left ^ splitmix64(splitmix64(keys[pending], round_idx), right) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= limits[pending]]
    return permuted.astype(np.int64)


def _plan_sources(
    doc_copies: DataFrame, weights: Weights, config: MixConfig
) -> pa.Table:
    """Compute each source's full ``epochs``, remainder (``rest``), ``blocks`` per epoch and total block ``quota``."""
    sizes = dict(
        doc_copies.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = compute_capped_targets(
        [sizes[name] for name in sources],
        [weights.get(name, 0) for name in sources],
        config,
    )

    int_fields = dict.fromkeys(
        ["source_no", "source_size", "epochs", "rest", "blocks", "quota"], pa.int64()
    )
    schema = pa.schema({"source": pa.string(), "target": pa.float64(), **int_fields})
    rows = []
    for source_no, (source, target) in enumerate(zip(sources, targets)):
        epochs, remainder = divmod(round(target), sizes[source] or 1)
        blocks, remainder_blocks = (
            -(-word_count // config.block_size)
            for word_count in (sizes[source], remainder)
        )
        row = (
            source,
            float(target),
            source_no,
            sizes[source],
            epochs,
            remainder,
            blocks,
            epochs * blocks + remainder_blocks,
        )
        rows.append(dict(zip(schema.names, row)))
    return pa.Table.from_pylist(rows, schema)


def _slots(doc_copies: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with its block's ``slot`` in the source's quota.

    A document belongs to the block containing its midpoint. The sort key ``place`` is a uniform hash, so equal-width
    ranges distribute even the largest source evenly across tasks.
    """
    num_chunks = 4 * int(
        doc_copies.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed = doc_copies.withColumn("place", F.xxhash64("key", "copy"))
    return (
        with_preceding_aggregates(
            hashed,
            ["source_no"],
            "place",
            sums={"start": "size"},
            chunk_size=2**64 // num_chunks,
        )
        .selectExpr(
            "*",
            "start + size div 2 AS middle",
            "explode(sequence(0, int(epochs))) AS epoch",
        )
        .filter("epoch < epochs OR middle < rest")
        .selectExpr("*", f"epoch * blocks + middle div {config.block_size} AS slot")
    )


def _assign_slots_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign each ``slot`` of each source to a ``shard``.

    Spark would estimate the result's size from the shard count and broadcast it, so a hint forces a sort-merge join.
    """
    num_shards = config.shards or max(math.isqrt(int(quotas.sum())), 1)
    source_keys = splitmix64(np.array([config.seed]), np.arange(len(quotas)))

    def assign_slots(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, offsets, counts in split_quotas(
            quotas, num_shards, shard_range, config.seed
        ):
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            slots = feistel_permute(
                concat_ranges(offsets, counts),
                quotas[source_ids],
                source_keys[source_ids],
            )
            yield pa.table(
                {
                    "source_no": source_ids,
                    "slot": slots,
                    "shard": np.full(len(slots), shard, np.int32),
                }
            )

    return map_batches(
        spark.range(num_shards),
        assign_slots,
        "source_no bigint, slot bigint, shard int",
    ).hint("merge")

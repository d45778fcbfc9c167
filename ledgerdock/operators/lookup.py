"""Skew-tolerant joins between facts and a materialized lookup table of any size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.scratch import Materialized, materialize

BUCKETS_PER_PARTITION = 4


def lookup_join(
    facts: DataFrame,
    lookup_table: Materialized,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    condition: str = "true",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if it is small and a salted shuffle join otherwise.

    Args:
        on: Join key columns shared by both sides, or a mapping from lookup columns to SQL expressions over
            the facts. Key types must match. The lookup table's key columns are dropped from the result.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: Additional SQL join predicate.
        skew_of: A cheaper DataFrame with a key distribution similar to the facts', scanned once to estimate skew.
    """
    join_keys = {
        f"_on_{name}": on[name] if isinstance(on, Mapping) else name for name in on
    }
    lookup_df = lookup_table.join_side.withColumnsRenamed(dict(zip(on, join_keys)))
    if not lookup_table.is_small:
        salt_plan = _SaltPlan(facts if skew_of is None else skew_of, join_keys.values())
        facts = salt_plan.deal(facts, join_keys.values(), "_salt")
        lookup_df = salt_plan.copy(lookup_df, join_keys, "_on_salt")
        join_keys["_on_salt"] = "_salt"
    keys_match = " AND ".join(
        f"{name} = {expression}" for name, expression in join_keys.items()
    )
    return facts.join(lookup_df, F.expr(f"{keys_match} AND ({condition})"), how).drop(
        "_salt", *join_keys
    )


class _SaltPlan:
    """The number of salt values to use for each join key.

    Keys are hashed into a fixed number of buckets, and a bucket with ``n`` times the average number of
    facts gets ``n`` salts. This needs no list of hot keys, and a lookup table that is evenly distributed
    across the buckets at most doubles in size.
    """

    def __init__(self, facts: DataFrame, key: Iterable[str]) -> None:
        self._buckets = BUCKETS_PER_PARTITION * int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sizes = materialize(
            facts.groupBy(*named_columns(_bucket=self._bucket(key))).count(),
            total="nvl(sum(count), 1)",
        )
        salt_counts = sizes.rows.selectExpr(
            "_bucket",
            f"int(count / {sizes.measures['total']} * {self._buckets}) AS _salts",
        )
        self._crowded = F.broadcast(salt_counts.filter("_salts > 1"))

    def deal(self, facts: DataFrame, key: Iterable[str], salt_column: str) -> DataFrame:
        """Assign each fact a salt by partition ID, which also spreads identical rows and is stable across retries."""
        return self._with(
            facts, key, f"pmod(spark_partition_id(), nvl(_salts, 1)) AS {salt_column}"
        )

    def copy(
        self, lookup_df: DataFrame, key: Iterable[str], salt_column: str
    ) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return self._with(
            lookup_df, key, f"explode(sequence(0, nvl(_salts, 1) - 1)) AS {salt_column}"
        )

    def _with(self, df: DataFrame, key: Iterable[str], salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            self._crowded, F.expr(f"_bucket = {self._bucket(key)}"), "left"
        )
        return with_salt_counts.selectExpr(*df.columns, salt_expr)

    def _bucket(self, key: Iterable[str]) -> str:
        return f"pmod(xxhash64({', '.join(key)}), {self._buckets})"

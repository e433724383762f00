"""Many-to-one lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode_outer,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from yieldlab.functions.hashing import row_hash
from yieldlab.sources.scratch import materialize, materialize_with_size

# Broadcast threshold; larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_MAX_CHECKED_ROWS = 100_000

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
_SAMPLED_SHARE = 0.01
_HOT_ROWS = 10_000
# Keys below this fraction of the rows cannot cause stragglers, and at most a million can reach it.
_HOT_KEY_FRACTION = 1e-6
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a fact table, detected lazily on first use and then cached."""

    facts: DataFrame
    keys: Sequence[str]

    @cached_property
    def table(self) -> DataFrame | None:
        """The hash and salt count of each hot key (at most 12 MB), or None if no key is hot."""
        sample = self.facts.select(xxhash64(*self.keys).alias("_hot")).sample(
            _SAMPLED_SHARE, 0
        )
        count = col("count")
        min_count = _HOT_ROWS * _SAMPLED_SHARE
        frequent_keys = materialize(
            sample.groupBy("_hot").count().filter(count >= min_count)
        )
        (total,) = frequent_keys.agg(F.sum(count)).first()
        if total is None:
            return None
        # Salted keys are hash-partitioned, so an even spread needs several salts per partition.
        num_partitions = int(
            self.facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = _SALTS_PER_TASK * least(
            ceil(count / min_count), lit(num_partitions)
        ).cast("int")
        return frequent_keys.filter(count >= total * _HOT_KEY_FRACTION).select(
            "_hot", num_salts.alias("_salts")
        )

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a per-row ``_salt`` that distributes the rows of hot keys, including duplicates.

        Rows are sorted within each partition first, so salts are deterministic across task retries.
        """
        sort_key = when(isnotnull("_salts"), row_hash(facts))
        salt = pmod(F.hash(monotonically_increasing_id()), "_salts")
        return _salt_hot_keys(self._marked(facts).sortWithinPartitions(sort_key), salt)

    def repeated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per ``_salt`` value."""
        exploded_salt = explode_outer(sequence(lit(0), col("_salts") - 1))
        # Spark 4.1 can mishandle struct fields at a generator whose input is unused downstream.
        return _salt_hot_keys(
            self._marked(lookup).withColumn("_salt", exploded_salt), col("_salt")
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        is_hot_key = xxhash64(*self.keys) == col("_hot")
        return rows.join(broadcast(self.table), is_hot_key, "left").drop("_hot")


@dataclass(frozen=True)
class Lookup:
    """A table with one row per join key; ``is_small`` means it is known to be safe to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def stored(cls, rows: DataFrame) -> "Lookup":
        """Materialize ``rows`` to a scratch table and check its size against the broadcast limit."""
        table, size_bytes = materialize_with_size(rows)
        return cls(table, size_bytes <= MAX_BROADCAST_BYTES)

    @classmethod
    def checked(cls, rows: DataFrame, key: str) -> "Lookup":
        """Estimate the size of a manually maintained table and validate that ``key`` is unique.

        A duplicate key would fan out the join and distort every yield.
        """
        row_bytes = octet_length(to_json(struct("*")))
        head = rows.select(key, row_bytes).take(_MAX_CHECKED_ROWS + 1)
        is_complete = len(head) <= _MAX_CHECKED_ROWS
        if not is_complete or len(dict(head)) < len(head):
            require_unique(rows, key)
        return cls(
            rows, is_complete and sum(size for _, size in head) <= MAX_BROADCAST_BYTES
        )

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter, projection or rename; ``transform`` must not make the lookup larger."""
        return Lookup(transform(self.rows), self.is_small)

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to the lookup on ``keys`` with an inner, left, semi or anti join.

        A small lookup is broadcast. Otherwise hot keys are salted to spread their fact rows across
        tasks.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), list(keys), how)
        hot_keys = HotKeys(facts, keys)
        if hot_keys.table is None:
            return facts.join(self.rows, list(keys), how)
        # Align the key types so that equal keys have the same hash on both sides.
        key_casts = {key: col(key).cast(facts.schema[key].dataType) for key in keys}
        replicated = hot_keys.repeated(self.rows.withColumns(key_casts))
        return (
            hot_keys.salted(facts).join(replicated, [*keys, "_salt"], how).drop("_salt")
        )


def join_lookup(
    facts: DataFrame, rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``rows`` as a single-use lookup and join ``facts`` to it."""
    return Lookup.stored(rows).join_to(facts, keys, how)


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` has duplicate non-null values."""
    duplicate = (
        rows.groupBy(key).count().filter(isnotnull(key) & (col("count") > 1)).first()
    )
    if duplicate is not None:
        raise ValueError(f"The lookup has {key} {duplicate[key]!r} more than once")


def _salt_hot_keys(df: DataFrame, salt: Column) -> DataFrame:
    salt = when(isnotnull("_salts"), salt).otherwise(0)
    return df.withColumn("_salt", salt).drop("_salts")

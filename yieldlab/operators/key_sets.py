"""Selective filtering of a large table by a large key set, without shuffling the whole table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldlab.operators.bloom import BloomTable
from yieldlab.operators.lookups import MAX_BROADCAST_BYTES, Lookup
from yieldlab.sources.runs import IN_LONG_RUN
from yieldlab.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class KeySet:
    """The distinct values of ``key`` in a lookup, used for exact semi and anti joins.

    If the key set is too large to broadcast, a Bloom filter of bounded size prefilters the rows,
    and only the possible matches are shuffled for the join.
    """

    values: Lookup
    key: str

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = (
            rows if self.values.is_small else self._screened(rows, may_match=True)
        )
        return self.values.join_to(candidates, [self.key], "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        if self.values.is_small:
            return self.values.join_to(rows, [self.key], "anti")
        # The join's shuffle breaks up runs of rows, so the run marker no longer applies.
        candidates = self._screened(rows, may_match=True).drop(IN_LONG_RUN)
        false_positives = self.values.join_to(candidates, [self.key], "anti")
        return self._screened(rows, may_match=False).unionByName(
            false_positives, allowMissingColumns=True
        )

    def _screened(self, rows: DataFrame, may_match: bool) -> DataFrame:
        flagged = self._filter.screen(rows, self.key, "_may_match")
        return flagged.filter(col("_may_match") == may_match).drop("_may_match")

    @cached_property
    def _filter(self) -> BloomTable:
        spark = self.values.rows.sparkSession
        bloom_filter = BloomTable(
            spark, new_scratch_path(spark, "keys"), MAX_BROADCAST_BYTES
        )
        bloom_filter.build(self.values.rows, self.key)
        return bloom_filter

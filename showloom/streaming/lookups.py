"""Persisted lookup tables that a batch can query by key without a full scan or shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.session import shuffle_partitions
from showloom.sources.store import PARTITION_COLUMN, Draft, Release


@dataclass(frozen=True)
class Lookup:
    """A table that is hash-partitioned by its key.

    As with Spark's streaming state, the partition count is fixed to the session's number of shuffle
    partitions on the first write. It is stored in the release metadata.
    """

    table: str
    key: tuple[str, ...]

    def _part(self, release: Release) -> Column:
        num_partitions = release.notes.setdefault(
            f"{self.table}.parts", shuffle_partitions(release.spark)
        )
        return F.pmod(F.xxhash64(*self.key), num_partitions)

    def laid_out(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to minimize files per partition."""
        return df.withColumn(PARTITION_COLUMN, self._part(draft)).hint(
            "rebalance", PARTITION_COLUMN
        )

    def matching(self, release: Release, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only the partitions those keys hash to.

        ``keys`` should be materialized so that Spark knows its size and can broadcast it if it is
        small.
        """
        partition_ids = [
            row[0] for row in keys.select(self._part(release)).distinct().collect()
        ]
        return release.parts(self.table, partition_ids).join(
            keys, list(self.key), "left_semi"
        )

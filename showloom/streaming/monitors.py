"""Streaming jobs that monitor the data quality of the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.model import Tables
from showloom.operators.cleaning import markers_to_null
from showloom.sources.scratch import materialize
from showloom.sources.store import Draft, Store
from showloom.staging.titles import is_complete, explode_dimension_names
from showloom.streaming.job import APPENDS_PER_MERGE, StreamJob, apply_merge_rule
from showloom.streaming.lookups import Lookup
from showloom.warehouse.stacked import all_members

LATENESS_THRESHOLD = timedelta(hours=24)

KNOWN_NAMES = Lookup("known_names", ("dimension", "name"))
SUM_MENTIONS_SQL = """
    SELECT dimension, name, sum(mentions) mentions, min(first_exported_at) first_exported_at
    FROM {rows} GROUP BY dimension, name
"""


class DailyQuality(StreamJob):
    """Maintain total, complete and late delivery counts per export day in ``daily_quality``.

    The streaming state holds one small row per day, so it needs no watermark to stay bounded.
    Spark commits a state store per shuffle partition in every batch, and two partitions suffice.
    """

    output_mode = "complete"
    stream_settings = {"spark.sql.shuffle.partitions": "2"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(F.to_date("exported_at").alias("export_day")).agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_complete()).alias("complete_rows"),
            F.count_if(
                F.col("loaded_at") > F.col("exported_at") + LATENESS_THRESHOLD
            ).alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.write("daily_quality", batch)


class UnknownNames(StreamJob):
    """Track names that appear in documents but are missing from the dimensions.

    ``unknown_names`` holds each name's mention count and earliest export time. Each batch is
    aggregated before the lookup, so a hot key costs only one row. The dimensions are read once,
    when the job is initialized.
    """

    appended = {"batch_mentions": SUM_MENTIONS_SQL}
    views = {"unknown_names": (SUM_MENTIONS_SQL, "batch_mentions")}

    def __init__(
        self,
        store: Store,
        warehouse: Tables,
        appends_per_merge: int = APPENDS_PER_MERGE,
    ):
        super().__init__(store, appends_per_merge)
        names = all_members(warehouse).select("dimension", "name").distinct()
        with Store.scratch(store.spark, "known-names").transaction() as self.known:
            self.known.write(KNOWN_NAMES.table, KNOWN_NAMES.laid_out(self.known, names))

    def prepare(self, stream: DataFrame) -> DataFrame:
        names = explode_dimension_names(markers_to_null(stream), keep=["exported_at"])
        return names.withColumnRenamed("exported_at", "first_exported_at")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        aggregated = apply_merge_rule(
            SUM_MENTIONS_SQL, batch.withColumn("mentions", F.lit(1))
        )
        mentions = materialize(aggregated, "names")
        matched = KNOWN_NAMES.matching(self.known, mentions)
        draft.append(
            "batch_mentions", mentions.join(matched, list(KNOWN_NAMES.key), "left_anti")
        )

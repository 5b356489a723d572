"""Base class for streaming jobs, with exactly-once writes across all of a job's tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showloom.model import Tables
from showloom.operators.frames import empty_frame
from showloom.session import changed_settings
from showloom.sources.scratch import scratch_scope
from showloom.sources.store import Draft, Store
from showloom.streaming.lookups import Lookup

# Compaction fan-in: the number of appends in one tier that are merged into one in the next tier.
APPENDS_PER_MERGE = 16

# No-op merge rule for tables whose appended rows are final.
PASSTHROUGH_SQL = "SELECT * FROM {rows}"


def apply_merge_rule(merge_sql: str, df: DataFrame) -> DataFrame:
    """Run a merge rule, a SQL query whose ``{rows}`` placeholder is bound to ``df``."""
    return df.sparkSession.sql(merge_sql, rows=df)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of a stream to the tables of one store.

    A batch's writes and its batch ID are published atomically in one release. When Spark replays a
    batch after a failure, either none of it was committed or it is detected and skipped. Each job
    class has its own checkpoint and batch IDs, so several can run sequentially against one store.

    Large tables are not rewritten per batch. A job appends each batch's changes and declares the
    table's merge rule in ``appended``. Older appends undergo tiered compaction, so a row is
    rewritten a logarithmic number of times. The ``views``, each a merge rule and its source table,
    are also published and provide merge-on-read over the remaining appends.
    """

    appended: Mapping[str, str] = {}
    views: Mapping[str, tuple[str, str]] = {}
    lookups: Sequence[Lookup] = ()
    output_mode = "append"
    stream_settings: Mapping[str, str] = {}

    def __init__(self, store: Store, appends_per_merge: int = APPENDS_PER_MERGE):
        if appends_per_merge < 2:
            raise ValueError("a merge takes at least two appends")
        self.name = type(self).__name__
        self.store = store
        self.appends_per_merge = appends_per_merge

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Draft) -> None:
        """Write one batch of the prepared stream, with one append per table in ``appended``."""

    def _update(self, batch: DataFrame, draft: Draft, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            self.apply(batch, draft)
        for view_name, (merge_sql, table) in self.views.items():
            draft.define_view(view_name, merge_sql, table)
        draft.notes[f"{self.name}.batch_id"] = batch_id

    def _merged_for_good(self, draft: Draft, table: str, df: DataFrame) -> DataFrame:
        df = apply_merge_rule(self.appended[table], df)
        table_lookups = (lookup for lookup in self.lookups if lookup.table == table)
        return next((lookup.laid_out(draft, df) for lookup in table_lookups), df)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish a batch idempotently, skipping it if already committed."""
        draft = self.store.draft()
        if batch_id <= draft.notes.get(f"{self.name}.batch_id", -1):
            # Stateful operators only commit their state once their output has been consumed.
            batch.write.format("noop").mode("append").save()
            return
        self._update(batch, draft, batch_id)
        tier_append_count = batch_id + 1
        while tier_append_count % self.appends_per_merge == 0:
            for table in self.appended:
                merge_fn = partial(self._merged_for_good, draft, table)
                draft.compact(table, self.appends_per_merge, merge_fn)
            tier_append_count //= self.appends_per_merge
        draft.publish()

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .foreachBatch(self.process)
        )
        # A streaming query copies the session configuration when it starts.
        with changed_settings(stream.sparkSession, self.stream_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> Tables:
        """Process all available data, then stop and return the store's tables."""
        self.start(stream, availableNow=True).awaitTermination()
        if f"{self.name}.batch_id" not in self.store.current().notes:
            # No data has arrived yet, so create empty tables for readers to query.
            with self.store.transaction() as draft:
                self._update(
                    self.prepare(empty_frame(self.store.spark, stream.schema)),
                    draft,
                    -1,
                )
        return self.store.current()

"""Streaming ingestion jobs for staging, cleaning and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.model import SHOW_COLUMNS, TITLE_FIELDS
from showloom.plans import ingest
from showloom.sources.store import Draft
from showloom.staging.titles import clean_titles, rejected_documents
from showloom.streaming.job import PASSTHROUGH_SQL, StreamJob

VERDICTS = (ingest.ACCEPTED, ingest.QUARANTINED, ingest.SKIPPED)
DELIVERY_COLUMNS = (*TITLE_FIELDS, "exported_at")

SUM_PER_FILE_SQL = """
    SELECT file_name, sum(accepted) accepted, sum(quarantined) quarantined, sum(skipped) skipped
    FROM {rows} GROUP BY file_name
"""


class StageRecords(StreamJob):
    """Route CSV records to ``staging`` or ``quarantine``, with status counts in ``file_audit``."""

    appended = {
        ingest.STAGING: PASSTHROUGH_SQL,
        ingest.QUARANTINE: PASSTHROUGH_SQL,
        "batch_audits": SUM_PER_FILE_SQL,
    }
    views = {"file_audit": (SUM_PER_FILE_SQL, "batch_audits")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ingest.parse_records(stream)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        status_counts = [
            F.count_if(F.col("verdict") == status).alias(status) for status in VERDICTS
        ]
        # Cache the batch to avoid re-parsing the records for each of the three tables.
        batch.persist()
        try:
            draft.append_all(
                {
                    ingest.STAGING: ingest.accepted_records(batch),
                    ingest.QUARANTINE: ingest.quarantined_records(batch),
                    "batch_audits": batch.groupBy("file_name").agg(*status_counts),
                }
            )
        finally:
            batch.unpersist()


class CleanTitles(StreamJob):
    """Route complete documents to ``clean_titles`` and the rest to ``quarantined_documents``."""

    appended = {
        "clean_titles": PASSTHROUGH_SQL,
        "quarantined_documents": PASSTHROUGH_SQL,
    }

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.append_all(
            {
                "clean_titles": clean_titles(batch).select("raw_id", *SHOW_COLUMNS),
                "quarantined_documents": rejected_documents(batch),
            }
        )


class DeduplicateDeliveries(StreamJob):
    """Deduplicate the stream into ``deliveries``, regardless of how late duplicates arrive.

    The state store holds a 32-byte fingerprint of every delivery. RocksDB keeps the state on disk
    with changelog checkpointing enabled, so a batch costs one lookup per row.
    """

    appended = {"deliveries": PASSTHROUGH_SQL}
    stream_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        string_casts = ", ".join(f"STRING({column})" for column in DELIVERY_COLUMNS)
        fingerprint = f"unhex(sha2(to_json(array({string_casts})), 256)) AS fingerprint"
        deliveries = stream.selectExpr(*DELIVERY_COLUMNS, fingerprint)
        return deliveries.dropDuplicates(["fingerprint"]).drop("fingerprint")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.append("deliveries", batch)

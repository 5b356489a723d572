"""Read and write folders of Zstandard-compressed web archives (``.warc.zst``).

I/O goes through Spark's built-in readers and writers, so any storage that Spark supports works,
and task retries do not leave duplicate files.
"""

from __future__ import annotations

import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.concurrency import run_concurrently
from showloom.llm.blocks import BLOCK_BYTES, Columns, iter_blocks, map_batches
from showloom.llm.rows import column
from showloom.llm.warc_format import (
    SKIPPABLE_HEADER,
    SKIPPABLE_MAGIC,
    build_dictionary_frame,
    serialize_record,
    iter_records,
)
from showloom.operators.joins import skew_join
from showloom.sources import files
from showloom.sources.scratch import materialize

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20

# Spark's text writer appends a newline to each row. This header wraps it in a skippable frame.
CLOSING_FRAME = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGIC, 1)

FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def _batch_by_size(items: Iterable, size_fn, target_size: int) -> Iterator[list]:
    """Yield batches of items, flushing each once it reaches or exceeds ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the archives in a folder into a DataFrame with one row per record.

    Each row has its ``archive``, the ``offset`` and ``length`` of its frame, all header ``fields``
    keyed by lowercase name, the most common fields as columns, and the ``payload``. Headers,
    lengths, checksums and digests are validated. A record that is invalid or exceeds
    ``max_record_bytes`` produces a row with only its location and the error in ``problem``; other
    records are still read. Each task holds a compressed archive in memory and decompresses it in
    small batches of records.
    """

    def estimate_size(record) -> int:
        return len(record.payload or b"") + 1000

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            record_iter = iter_records(content.as_py(), max_record_bytes)
            for records in _batch_by_size(record_iter, estimate_size, BLOCK_BYTES):
                columns = dict(zip(records[0]._fields, zip(*records)))
                for name, field in FIELD_COLUMNS.items():
                    columns[name] = [record.fields.get(field) for record in records]
                yield columns | {"archive": [path.as_py()] * len(records)}

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    header_schema = ", ".join(f"{name} string" for name in FIELD_COLUMNS)
    schema = f"archive string, offset long, length long, {header_schema}, fields map<string,string>"
    schema += ", payload binary, problem string"
    return map_batches(archives.select("path", "content"), parse_archives, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the referenced record's ``columns`` (null for non-revisits)."""
    by_record_id = records.filter("record_type != 'revisit'").groupBy("record_id")
    originals = by_record_id.agg(F.min(F.struct(*columns))).toDF(
        "refers_to", "original"
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = skew_join(records.filter(is_revisit), originals, "refers_to", "left")
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr((page_id, digest)))}>"


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["revisits"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["id"] and quote(page["id"], safe=string.punctuation),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(page["payload"])
    return serialize_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Compress a task's records into archives, using a dictionary trained on the first records."""
    sample = next(_batch_by_size(records, len, DICTIONARY_SAMPLE_BYTES), [])
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
    except zstandard.ZstdError:
        # Too few records to train a dictionary, which also means too few to benefit from one.
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""
    for frames in _batch_by_size(
        map(compressor.compress, chain(sample, records)), len, archive_bytes
    ):
        yield b"".join([dictionary_frame, *frames, CLOSING_FRAME])


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to a new folder, in archives of about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest non-null id
    are written as responses, and the rest as revisit records that reference them. The id is stored
    in the ``Page-ID`` field. Null HTML becomes an empty payload, and a null URL becomes
    ``about:blank``. Duplicate rows produce duplicate records, other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    date = f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(column(html_col), F.lit("")).cast("binary")
    rows = pages.select(column(id_col), F.make_valid_utf8(column(url_col)), payload)
    rows = rows.toDF("id", "url", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )
    by_digest = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    flagged = skew_join(
        rows, materialize(duplicates.drop("n"), "payloads"), "digest", "left"
    )
    flagged = flagged.withColumn(
        "revisits", F.expr("first IS NOT NULL AND NOT id <=> first")
    )
    flagged = flagged.withColumns(
        {name: F.col(name).cast("string") for name in ("id", "first")}
    )

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (
            page
            for block in iter_blocks(batches, "payload")
            for page in block.to_pylist()
        )
        for archive in _build_archives(
            (_build_page_record(page, date) for page in page_iter), archive_bytes
        ):
            yield {"archive": [archive]}

    archives = map_batches(flagged, serialize_partition, "archive binary").selectExpr(
        "CAST(archive AS STRING)"
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )

    def rename_part_file(path: str) -> None:
        files.rename(spark, path, path.removesuffix(".txt") + SUFFIX)

    run_concurrently(
        spark, rename_part_file, files.list_matches(spark, f"{folder}/part-*.txt")
    )

"""Tests for WARC round trips and corruption reporting. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from showloom.llm.tables import TABLE_SCHEMAS
from showloom.llm.warc import read_archives, resolve_revisits, write_archives
from showloom.llm.warc_format import DICTIONARY_MAGIC, serialize_record, iter_records
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_rows, frame

NOON = datetime(2020, 5, 1, 12, tzinfo=timezone.utc)
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-05-01T12:00Z",
}
VALID_RECORD = serialize_record(FIELDS, b"hello")


def _zstd_frame(content: bytes, **settings) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **settings).compress(content)


def _read(archive: bytes) -> list:
    return [
        record.problem or record.payload for record in iter_records(archive, 10_000)
    ]


def test_pages_round_trip_with_dictionary_compression(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n % 700)}\r\n\r\n")
        for n in range(800)
    ]
    rows += [(800, "https://example.org/long", generate_text(0, 60_000))]
    pages_df = with_clashing_columns(
        frame(spark, TABLE_SCHEMAS["pages"], rows)
    ).coalesce(2)
    write_archives(pages_df, str(tmp_path / "out"), NOON, archive_bytes=50_000)

    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    assert len(archives) > 2
    assert {struct.unpack_from("<I", archive)[0] for archive in archives} == {
        DICTIONARY_MAGIC
    }
    without_dictionary = archives[0][8 + struct.unpack_from("<I", archives[0], 4)[0] :]
    assert all(isinstance(result, str) for result in _read(without_dictionary))

    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), "payload"
    ).selectExpr(
        "int(fields['page-id'])",
        "url",
        "string(coalesce(original.payload, payload))",
        "record_type",
    )
    assert_rows(
        records_df,
        [(*row, "revisit" if 700 <= row[0] < 800 else "response") for row in rows],
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    pages_df = frame(
        spark,
        TABLE_SCHEMAS["pages"],
        [(1, "é\r\nWARC-Type: x", ""), (None, None, None)],
    )
    write_archives(pages_df, str(tmp_path / "out"), NOON)
    records_df = read_archives(spark, str(tmp_path / "out")).select(
        "url", "record_type", "payload"
    )
    urls = ["%C3%A9%0D%0AWARC-Type:%20x", "about:blank"]
    assert_rows(records_df, [(url, "response", b"") for url in urls])


def test_reads_third_party_archives():
    dictionary = VALID_RECORD * 3
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"\0" * 5000).digest()).decode()
    folded_header_record = serialize_record(
        FIELDS | {"warc-block-digest": digest, "Note": "a\r\n b"}, b"\0" * 5000
    )
    settings = {
        "dict_data": zstandard.ZstdCompressionDict(dictionary),
        "write_content_size": False,
    }
    archive = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    archive += _zstd_frame(
        VALID_RECORD.replace(b"1.1", b"1.0"), **settings
    ) + struct.pack("<II", 0x184D2A53, 0)
    assert _read(archive + _zstd_frame(folded_header_record, **settings)) == [
        b"hello",
        b"\0" * 5000,
    ]
    assert _read(b"") == []


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (_zstd_frame(VALID_RECORD.replace(b"1.1", b"9.9")), "version"),
        (_zstd_frame(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")), "colon"),
        (
            _zstd_frame(VALID_RECORD.replace(b"WARC-Record-ID", b"Other")),
            "lacks warc-record-id",
        ),
        (_zstd_frame(VALID_RECORD.replace(b"2020-05-01T", b"May 1 ")), "warc-date"),
        (
            _zstd_frame(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (
            _zstd_frame(VALID_RECORD.replace(b"Length: 5", b"Length: five")),
            "content-length",
        ),
        (_zstd_frame(VALID_RECORD + VALID_RECORD), "content-length"),
        (_zstd_frame(VALID_RECORD[:-2]), "blank line"),
        (
            _zstd_frame(
                serialize_record(FIELDS | {"WARC-Payload-Digest": "sha256:00"}, b"x")
            ),
            "digest",
        ),
        (_zstd_frame(serialize_record(FIELDS, b"x" * 20_000)), "more than 10000 bytes"),
        (_zstd_frame(VALID_RECORD)[:-1] + b"\0", "checksum"),
        (_zstd_frame(VALID_RECORD)[:30], ""),
        (b"stray bytes", "no frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_affects_only_one_record(damaged, problem):
    before, error, after = _read(
        _zstd_frame(VALID_RECORD) + damaged + _zstd_frame(VALID_RECORD)
    )
    assert before == after == b"hello" and problem in error


def test_truncated_archive_preserves_complete_records():
    complete_frame = _zstd_frame(VALID_RECORD)
    for length in range(1, len(complete_frame)):
        payload, error = _read(complete_frame + complete_frame[:length])
        assert payload == b"hello" and isinstance(error, str)

"""WARC record serialization and Zstandard framing, following the IIPC specifications.

An archive may start with a skippable frame that holds a compression dictionary. Each record has its
own frame, which allows random access by offset and isolates corruption to a single record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers for a standard frame, the dictionary's skippable frame, and any skippable frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
SKIPPABLE_MASK = 0xFFFFFFF0
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class WarcFormatError(ValueError):
    """Raised when part of an archive is malformed."""


class Record(NamedTuple):
    """One parsed archive frame. If ``problem`` is set, it has no fields or payload."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes | None
    problem: str | None = None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build an archive's leading skippable frame, which holds the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(content)) + content


def _skippable_end(archive: bytes, start: int) -> int | None:
    """Return the end offset of the skippable frame at ``start``, or None if there isn't one."""
    if start + SKIPPABLE_HEADER_BYTES > len(archive):
        return None
    magic, size = struct.unpack_from(SKIPPABLE_HEADER, archive, start)
    if magic & SKIPPABLE_MASK != SKIPPABLE_MAGIC:
        return None
    if start + SKIPPABLE_HEADER_BYTES + size > len(archive):
        raise WarcFormatError("frame is cut off")
    return start + SKIPPABLE_HEADER_BYTES + size


def _frame_end(archive: bytes, start: int) -> int:
    """Return the end offset of the frame at ``start``, using the sizes in its block headers."""
    if not archive.startswith(FRAME_MAGIC, start):
        raise WarcFormatError("no frame starts here")
    end = start + zstandard.frame_header_size(archive[start : start + 18])
    is_last = False
    while not is_last and end < len(archive):
        header = int.from_bytes(archive[end : end + 3], "little")
        is_last, is_rle = header & 1, header >> 1 & 3 == 1
        end += 3 + (1 if is_rle else header >> 3)
    end += 4 if archive[start + 4] & 4 else 0
    if not is_last or end > len(archive):
        raise WarcFormatError("frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise WarcFormatError(f"frame holds more than {max_bytes} bytes")
    return bytes(content)


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and not _matches_base32(expected, actual):
            raise WarcFormatError(f"{name} does not match")


def _matches_base32(expected: str, actual: bytes) -> bool:
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its fields, keyed by lowercase name, and payload."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    if version not in VERSIONS:
        raise WarcFormatError("record does not start with a known version")
    fields = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise WarcFormatError("header line has no colon")
        fields[name.strip().lower()] = value.strip()
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcFormatError(f"header lacks {', '.join(missing)}")
    if not DATE.fullmatch(fields["warc-date"]):
        raise WarcFormatError("warc-date is malformed")
    if not body.endswith(BLANK_LINE):
        raise WarcFormatError("record does not end with a blank line")
    block = body[: -len(BLANK_LINE)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcFormatError("content-length is not the length of the block")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def iter_records(archive: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive, resuming at the next frame after a corrupt one."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        try:
            end = _skippable_end(archive, start)
            if end is None:
                end = _frame_end(archive, start)
                content = _decompress_frame(
                    decompressor, archive[start:end], max_record_bytes
                )
                yield Record(start, end - start, *parse_record(content))
            elif (
                struct.unpack_from(SKIPPABLE_HEADER, archive, start)[0]
                == DICTIONARY_MAGIC
            ):
                content = archive[start + SKIPPABLE_HEADER_BYTES : end]
                if content.startswith(FRAME_MAGIC):
                    content = _decompress_frame(
                        zstandard.ZstdDecompressor(), content, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        except (WarcFormatError, zstandard.ZstdError) as error:
            end = archive.find(FRAME_MAGIC, start + 1) % (len(archive) + 1)
            yield Record(start, end - start, {}, None, str(error))
        start = end

"""Assemble CSV lines into records, with any number of input splits per file.

A line that ends inside quotes starts a multiline record. If that record is truncated, the line is
emitted on its own as a malformed record and the following lines are handled independently.

A task that starts mid-file cannot tell whether it is inside a quoted field until it reaches a line
that cannot continue one. The few lines before that boundary, and those of an incomplete record at
the end of the split, are flagged ``loose`` and assembled in a second pass.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = r'[^"]*(?:""[^"]*)*'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*)'
_OPEN_RECORD_PATTERN = re.compile(rf'(?:{_FIELD},)*"{_QUOTED}')
_CONTINUATION_PATTERN = re.compile(rf'{_QUOTED}(?:"(?:,{_FIELD})*(?:,"{_QUOTED}|\r)?)?')

FRAGMENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "position": pa.int64(),
        "text": pa.string(),
        "loose": pa.bool_(),
    }
)
ROWS_PER_BATCH = 10_000

# The (position, text) of a line or record within a file.
PositionedLine = tuple[int, str]


def _field_count(record: str) -> int:
    return 1 + sum(unquoted.count(",") for unquoted in record.split('"')[::2])


class _RecordAssembler:
    """Assembles ordered lines, starting at a record boundary. ``held`` buffers a partial record."""

    def __init__(self, fields: int):
        self.fields = fields
        self.held: list[PositionedLine] = []

    def give_up(self) -> list[PositionedLine]:
        """Flush the buffered lines as one record each. Only the first has an odd quote count."""
        buffered, self.held = self.held, []
        return buffered

    def take(self, position: int, line: str) -> Iterator[PositionedLine]:
        """Consume a line and yield any records it completes or flushes."""
        has_odd_quotes = line.count('"') % 2
        if self.held and _CONTINUATION_PATTERN.fullmatch(line):
            if not has_odd_quotes:
                self.held.append((position, line))
                return
            record = "\n".join([*(text for _, text in self.held), line])
            if _field_count(record) == self.fields:
                yield self.give_up()[0][0], record
                return
        yield from self.give_up()
        if has_odd_quotes and _OPEN_RECORD_PATTERN.fullmatch(line):
            self.held = [(position, line)]
        else:
            yield position, line


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batches(fragments: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(fragments, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=FRAGMENT_SCHEMA)


def assemble_splits(
    batches: Iterable[pa.RecordBatch], fields: int
) -> Iterator[pa.RecordBatch]:
    """Convert (file name, split offset, line) rows into records and unresolved ``loose`` lines.

    A ``loose`` fragment with null text marks the first known record boundary in a mid-file split.
    """

    def iter_fragments() -> Iterator[tuple]:
        for (path, offset), rows in groupby(_rows(batches), itemgetter(0, 1)):
            assembler, boundary_found = _RecordAssembler(fields), offset == 0
            for position, (_, _, line) in enumerate(rows, offset + (offset > 0)):
                if not boundary_found and not _CONTINUATION_PATTERN.fullmatch(line):
                    boundary_found = True
                    yield path, position, None, True
                if boundary_found:
                    yield from (
                        (path, *record, False)
                        for record in assembler.take(position, line)
                    )
                else:
                    yield path, position, line, True
            yield from ((path, *line, True) for line in assembler.held)

    return _to_record_batches(iter_fragments())


def assemble_loose(
    batches: Iterable[pa.RecordBatch], fields: int
) -> Iterator[pa.RecordBatch]:
    """Assemble records from ``loose`` fragments, which must be sorted by file, position and text."""

    def iter_records() -> Iterator[tuple]:
        for path, rows in groupby(_rows(batches), itemgetter(0)):
            assembler = _RecordAssembler(fields)
            for _, position, line, _ in chain(rows, [(path, None, None, True)]):
                records = (
                    assembler.give_up()
                    if line is None
                    else assembler.take(position, line)
                )
                yield from ((path, *record, False) for record in records)

    return _to_record_batches(iter_records())

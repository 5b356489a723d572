"""CSV readers and writers that round-trip data losslessly.

Spark's defaults escape quotes with backslashes, trim whitespace and read empty strings as null.
This module uses UTF-8 with a header and doubled quotes. Null is an unquoted empty field and an
empty string is a quoted one.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from showloom.operators.frames import union_all
from showloom.operators.joins import matching, anti_join
from showloom.sources.csv_lines import FRAGMENT_SCHEMA, assemble_loose, assemble_splits
from showloom.sources.scratch import materialize_with_count

LINE_END = "\n"
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable, so capping file size bounds each read task.
MAX_RECORDS_PER_FILE = 500_000

# A record's position never exceeds its byte offset, so this supports files up to 512 GiB.
POSITIONS_PER_FILE = 2**39

_FILE = "_metadata.file_path"


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of CSV files, each with a header.

    Lines end in LF: with any other separator, Spark would also rewrite LFs inside fields.
    """
    df.write.options(
        **DIALECT,
        lineSep=LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(path)


def _crlf_files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """List the files whose header ends in CRLF. Only the first split of each file is read."""
    lines = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0")
    endings = lines.select(
        _FILE, F.col("value").endswith("\r"), F.monotonically_increasing_id()
    )
    headers = (
        endings.toDF("file", "crlf", "line")
        .groupBy("file")
        .agg(F.min_by("crlf", "line"))
    )
    return [row.file for row in headers.toDF("file", "crlf").where("crlf").collect()]


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing fast on a mismatched header or record.

    Unless ``line_sep`` is given, each file's line separator is detected from its header. Spark's
    own detection would rewrite line breaks inside quoted fields.
    """

    def read(line_sep: str) -> DataFrame:
        # Spark parses unquoted empty fields as ``nullValue``; quoted ones stay empty strings as
        # long as ``nullValue`` is non-empty. A random sentinel cannot collide with real data.
        options = {**DIALECT, "nullValue": uuid.uuid4().hex, "lineSep": line_sep}
        reader = spark.read.options(
            **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.schema(schema).csv(path)

    if line_sep or not (crlf_files := _crlf_files(spark, path)):
        return read(line_sep or LINE_END)
    is_crlf = F.col(_FILE).isin(crlf_files)
    return read("\r\n").where(is_crlf).union(read(LINE_END).where(~is_crlf))


def read_record_texts(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Read every record in a CSV directory as unparsed ``record_text``, including headers.

    Each row has a ``file_name`` and a ``position`` that increases within the file. Lines may end
    in LF or CRLF, and empty lines between records are skipped. Lines are merged into a multiline
    record only if their quotes balance and the field count equals ``fields``; otherwise each line
    is a separate record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        _FILE, "_metadata.file_block_start", F.make_valid_utf8("value").alias("line")
    )
    schema = from_arrow_schema(FRAGMENT_SCHEMA)
    fragments = lines.mapInArrow(partial(assemble_splits, fields=fields), schema)
    is_ambiguous = F.col("loose") & F.col("text").contains('"')
    records, ambiguous_count = materialize_with_count(
        fragments, "records", is_ambiguous
    )
    if ambiguous_count:
        unresolved = records.where("loose")
        ambiguous = records.where(is_ambiguous)
        ordered = matching(unresolved, ambiguous, "file_name").repartition("file_name")
        ordered = ordered.sortWithinPartitions("file_name", "position", "text")
        reassembled = ordered.mapInArrow(partial(assemble_loose, fields=fields), schema)
        unquoted = anti_join(unresolved, ambiguous, "file_name")
        records = union_all([records.where("NOT loose"), reassembled, unquoted])

    text = F.col("text")
    without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records = records.select("file_name", "position", without_cr.alias("record_text"))
    return records.where("record_text != ''")

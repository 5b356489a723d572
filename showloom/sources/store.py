"""A versioned table store with atomic multi-table commits.

Spark commits one directory at a time, but warehouse tables must change together to stay
consistent. Each table is therefore written to a new directory, and a small JSON manifest, the
*release*, then maps tables to directories. Readers use the latest release, so they never see
partial writes or a mix of versions, and a job can safely replace the tables it is reading.

A release can also define *views*: SQL queries over one of its tables, evaluated on each read.

Nothing is overwritten or deleted. A store supports a single writer job at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showloom.concurrency import run_concurrently
from showloom.model import Tables
from showloom.sources import files
from showloom.sources.csv_files import LINE_END, read_csv, write_csv
from showloom.sources.scratch import COMPACT_CODEC, scratch_path

log = logging.getLogger(__name__)

# Tables with this integer column are partitioned by it on write. It is omitted on read.
PARTITION_COLUMN = "stored_part"


class PublishConflict(RuntimeError):
    """Another job published to the store after this one had read it."""


def _release_file(root: str, version: int) -> str:
    return f"{root}/_releases/{version:012d}.json"


class Release(Mapping[str, DataFrame]):
    """A snapshot of a store's tables, with the metadata published alongside them in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        manifest = (
            json.loads(files.read_text(spark, _release_file(root, version)))
            if version
            else {}
        )
        self.spark = spark
        self.root = root
        self.number = version
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def paths(self, name: str) -> list[str]:
        """Return the table's data directories, oldest first. A view has none."""
        return [
            f"{self.root}/{folder}" for folder in self._tables[name].get("folders", ())
        ]

    def parts(self, name: str, partition_values: Iterable[int]) -> DataFrame:
        """Read only the table's partitions with the given ``PARTITION_COLUMN`` values."""
        partition_glob = "{" + ",".join(map(str, partition_values)) + "}"
        patterns = (
            f"{path}/{PARTITION_COLUMN}={partition_glob}" for path in self.paths(name)
        )
        matches = (files.list_matches(self.spark, pattern) for pattern in patterns)
        return self._read(name, [path for paths in matches for path in paths])

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        for name, table in self.items():
            table.createOrReplaceTempView(name)

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if self._tables[name]["format"] == "csv":
            return read_csv(self.spark, paths, schema, LINE_END)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name!r} has been published in {self.root}")
        if (entry := self._tables[name])["format"] == "view":
            return self.spark.sql(entry["query"], rows=self[entry["over"]])
        return self._read(name, self.paths(name))

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


class Draft(Release):
    """An uncommitted release. Its changes are visible only to the writer until published."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        super().__init__(spark, root, version)
        self._lock = threading.Lock()

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Create or replace a table, as ``parquet`` or ``csv``."""
        self._save(name, df, file_format, kept=[])

    def write_all(self, tables: Tables, file_format: str = "parquet") -> None:
        """Create or replace several tables concurrently."""
        run_concurrently(
            self.spark, lambda item: self.write(*item, file_format), tables.items()
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet table, creating it if it does not exist."""
        self._save(
            name,
            df,
            "parquet",
            kept=self._tables[name]["folders"] if name in self else [],
        )

    def append_all(self, tables: Tables) -> None:
        """Append rows to several Parquet tables concurrently."""
        run_concurrently(self.spark, lambda item: self.append(*item), tables.items())

    def define_view(self, name: str, query: str, base_table: str) -> None:
        """Create or replace a view. ``query`` refers to ``base_table`` as ``{rows}``."""
        with self._lock:
            self._tables[name] = {"format": "view", "query": query, "over": base_table}

    def compact(
        self, name: str, num_appends: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the last ``num_appends`` directories into one, applying ``merge`` to the rows."""
        recent = self._read(name, self.paths(name)[-num_appends:])
        self._save(
            name,
            merge(recent),
            "parquet",
            kept=self._tables[name]["folders"][:-num_appends],
        )

    def publish(self) -> None:
        """Commit all completed writes. The draft remains usable and can be published again."""
        with self._lock:
            number = self.number + 1
            manifest = json.dumps({"notes": self.notes, "tables": self._tables})
            try:
                files.create_text(
                    self.spark, _release_file(self.root, number), manifest
                )
            except FileExistsError as error:
                raise PublishConflict(
                    f"{self.root} already has a release {number}"
                ) from error
            self.number = number
        log.info("published release %d of %s", number, self.root)

    def _save(
        self, name: str, df: DataFrame, file_format: str, kept: list[str]
    ) -> None:
        folder = f"{name}/{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"
        if file_format == "csv":
            write_csv(df, f"{self.root}/{folder}")
        elif file_format == "parquet":
            partition_cols = (
                [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else None
            )
            writer = df.write.option("compression", COMPACT_CODEC)
            writer.parquet(f"{self.root}/{folder}", partitionBy=partition_cols)
        else:
            raise ValueError(
                f"a store holds parquet or csv tables, not {file_format!r}"
            )
        schema = df.drop(PARTITION_COLUMN).schema.jsonValue()
        entry = {"format": file_format, "folders": [*kept, folder], "schema": schema}
        with self._lock:
            self._tables[name] = entry


class Store:
    """A root directory that jobs publish versioned tables to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._last_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the checkpoint directory, deleted on application exit."""
        return cls(spark, scratch_path(spark, label))

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self.spark, self.root, self._newest_number())

    def draft(self) -> Draft:
        """Start a draft from the latest release, for jobs that publish incrementally."""
        return Draft(self.spark, self.root, self._newest_number())

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def publish(self, tables: Tables, file_format: str = "parquet") -> Release:
        """Create or replace the given tables in one release, leaving other tables unchanged."""
        with self.transaction() as draft:
            draft.write_all(tables, file_format)
        return draft

    def superseded_folders(self) -> list[str]:
        """List superseded and failed-write directories. Delete them only when no job is running."""
        current = self.current()
        in_use = {
            path.rpartition("/")[2] for name in current for path in current.paths(name)
        }
        all_folders = files.list_matches(self.spark, f"{self.root}/[^_]*/[0-9]*-*")
        return [
            folder for folder in all_folders if folder.rpartition("/")[2] not in in_use
        ]

    def _newest_number(self) -> int:
        """Return the latest release number.

        Streaming jobs create many releases, so list them once and then probe for newer ones.
        """
        if not self._last_seen:
            latest_manifest = files.last_match(
                self.spark, f"{self.root}/_releases/*.json"
            )
            self._last_seen = (
                int(PurePosixPath(latest_manifest).stem) if latest_manifest else 0
            )
        while files.exists(self.spark, _release_file(self.root, self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

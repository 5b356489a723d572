"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showloom.model import SCHEMAS, TITLE_FIELDS
from showloom.session import changed_settings, local_session
from showloom.sql_specs import sql_spec, with_shared_ctes

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def start_session(folder: Path) -> SparkSession:
    """Start a session tuned for small, short queries, where the optimizing JIT isn't worth its cost."""
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    jvm_options += " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    settings = {
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.shuffle.checksum.enabled": "false",
        "spark.broadcast.blockSize": "256k",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def force_partitions(spark: SparkSession, num_partitions: int = 5):
    """Simulate a large table by disabling partition coalescing and automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return changed_settings(spark, overrides)


def _arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a table name or a DDL string."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_arrow_table(spark_schema, rows), spark_schema)


def write_table(path: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write the rows of a catalog table to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table], rows), path)


def write_tables(folder: Path, **rows: Iterable[Sequence | Mapping]) -> str:
    """Write every catalog table to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows.get(name, ()))
    return str(folder)


def make_document(raw_id: int, **overrides: object) -> dict[str, object]:
    """Build a complete synthetic staged document with optional field overrides."""
    return {
        "raw_id": raw_id,
        "show_id": f"s{raw_id}",
        "show_type": "Movie",
        "title": "Tide",
        "director": "Dee",
        "cast_list": "Ann, Bo",
        "country": "Norland",
        "date_added": "March 4, 2019",
        "release_year": 2018,
        "rating": "12+",
        "duration": "95 min",
        "listed_in": "Drama",
        "description": "A diver returns.",
        "exported_at": datetime(2022, 3, 1),
        "loaded_at": datetime(2022, 3, 1, 1),
    } | overrides


def record(show_id: str, **overrides: object) -> str:
    """Serialize the title fields of ``make_document`` as a CSV record, with optional overrides."""
    fields = make_document(0, show_id=show_id) | overrides
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields[field] for field in TITLE_FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def show(show_id: str, **overrides: object) -> dict[str, object]:
    """Build the ``shows`` row corresponding to ``make_document``, with optional overrides."""
    fields = make_document(0, show_id=show_id, date_added=date(2019, 3, 4)) | overrides
    return {column: fields[column] for column in SCHEMAS["shows"].names}


def valid_warehouse() -> dict[str, list]:
    """Return rows for the nine warehouse tables that satisfy all key constraints."""
    return {
        "shows": [show("s1"), show("s2", title="Reef")],
        "directors": [("dt00000", "Dee")],
        "casting": [("dt000000", "Ann"), ("dt000001", "Bo")],
        "genres": [("dt000", "Drama")],
        "countries": [("dt000", "Norland")],
        "rt_show_directors": [("s1", "dt00000"), ("s2", "dt00000")],
        "rt_show_casting": [("s1", "dt000000"), ("s1", "dt000001"), ("s2", "dt000000")],
        "rt_show_genres": [("s1", "dt000"), ("s2", "dt000")],
        "rt_show_countries": [("s1", "dt000"), ("s2", "dt000")],
    }


def fail_on_read(df: DataFrame) -> DataFrame:
    """Inject a fault so that any task reading a row of the DataFrame fails."""
    return df.where(
        F.assert_true(F.spark_partition_id() < 0, "planted failure").isNull()
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Collect the DataFrame and return the metric's value from each plan node that reports it."""

    def iter_metric_values(node) -> Iterator[int]:
        if node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metric_values(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_metric_values(node.plan())
        for index in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(index))

    df.collect()
    return list(iter_metric_values(df._jdf.queryExecution().executedPlan()))


def group_by_key(pairs: Iterable[Sequence]) -> dict[Hashable, set]:
    """Group key-value pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def shortest_path_lengths(
    start: Hashable, get_neighbors: Callable[[Hashable], Iterable]
) -> dict[Hashable, int]:
    """Return the distance from ``start`` to each reachable node, using breadth-first search."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            neighbor for node in frontier for neighbor in get_neighbors(node)
        } - distances.keys()
        depth += 1
    return distances


def connected_components(
    nodes: Iterable, get_neighbors: Callable[[Hashable], Iterable]
) -> list[set]:
    """Return the connected components of the graph as sets of nodes."""
    unvisited, components = set(nodes), []
    while unvisited:
        components.append(set(shortest_path_lengths(unvisited.pop(), get_neighbors)))
        unvisited -= components[-1]
    return components


def one_edit_apart(a: str, b: str) -> bool:
    """Return whether the strings have a Levenshtein distance of exactly one, by code point."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in positions)


def sorted_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort records as plain tuples, ignoring floats so rounding error cannot affect the order."""
    return sorted(
        map(tuple, records),
        key=lambda record: repr(
            [value for value in record if not isinstance(value, float)]
        ),
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(x, y, rel_tol=1e-9)
                if isinstance(x, float) and y is not None
                else x == y
            )
            for x, y in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row!r} is not {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(df.collect(), expected)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def fetch(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the folder's tables and the shared CTEs, and return its rows."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def assert_matches_sql(spark: SparkSession, query: Callable, folder: str) -> None:
    """Assert that a query's column names, types and rows match its SQL spec."""
    result_df = query(spark, folder)
    with connect(folder) as connection:
        expected = connection.sql(sql_spec(query))
        expected_types = [
            SPARK_TYPES[str(column_type)] for column_type in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), result_df.dtypes
        assert_rows(result_df, expected.fetchall())

"""Validation of the warehouse's nine primary key and eight foreign key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.model import (
    BRIDGE_TABLES,
    FOREIGN_KEYS,
    PARENT_KEYS,
    PRIMARY_KEYS,
    WAREHOUSE_TABLES,
    Tables,
)
from showloom.operators.constraints import find_key_violations
from showloom.operators.frames import constant_rows, deduplicate_with_counts, union_all
from showloom.sources.store import Store
from showloom.warehouse.stacked import (
    all_keys,
    all_members,
    dimension_of_table,
    has_null_key,
)


class ConstraintViolationError(RuntimeError):
    """Raised when the warehouse violates a key constraint and must not be served."""


@dataclass(frozen=True)
class ConstraintReport:
    """The number of violating rows per (table, kind, key columns), for all 17 constraints."""

    violations: dict[tuple[str, str, str], int]

    @property
    def accepted(self) -> bool:
        """Whether all constraints are satisfied."""
        return not any(self.violations.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per constraint, each with the warehouse-wide ``accepted`` flag."""
        rows = [
            {
                "table_name": table,
                "kind": kind,
                "key_columns": columns,
                "violations": count,
            }
            for (table, kind, columns), count in self.violations.items()
        ]
        schema = "table_name string, kind string, key_columns string, violations bigint"
        return constant_rows(spark, schema, rows).withColumn(
            "accepted", F.lit(self.accepted)
        )

    def enforce(self) -> None:
        """Raise ``ConstraintViolationError`` if any constraint is violated."""
        messages = [
            f"{count} rows of {table} break its {kind} key ({columns})"
            for (table, kind, columns), count in self.violations.items()
            if count
        ]
        if messages:
            raise ConstraintViolationError("; ".join(messages))


def count_rows_per_key(tables: Tables) -> DataFrame:
    """Return the ``row_count`` for each table and distinct key."""
    return deduplicate_with_counts(all_keys(tables), "row_count")


def _key_usage(tables: Tables) -> DataFrame:
    """Return the ``row_count`` per table and key, plus one reference count column per bridge.

    Each bridge row is counted under its primary key and both foreign keys. One aggregation thus
    covers all 17 checks without a join, and hot keys are partially aggregated before the shuffle.
    """
    null_string = "STRING(NULL)"
    key_occurrences = (
        all_keys(tables)
        .withColumn("dimension", dimension_of_table())
        .selectExpr(f"""stack(3, table_name, show_id, member_id, {null_string},
                         'shows', show_id, {null_string}, table_name,
                         dimension, {null_string}, member_id, table_name)
                AS (table_name, show_id, member_id, referrer)""")
    )
    referrer = F.col("referrer")
    is_reference = (
        referrer.isin(*BRIDGE_TABLES) & F.coalesce("show_id", "member_id").isNotNull()
    )
    return (
        key_occurrences.filter(referrer.isNull() | is_reference)
        .groupBy("table_name", "show_id", "member_id")
        .agg(
            F.count_if(referrer.isNull()).alias("row_count"),
            *(F.count_if(referrer == bridge).alias(bridge) for bridge in BRIDGE_TABLES),
        )
    )


def find_primary_key_violations(
    tables: Tables, bridges: Sequence[str] = BRIDGE_TABLES
) -> DataFrame:
    """Return keys that are duplicated or contain a null. ``distinct_rows`` is 1 for exact duplicates."""
    shows = tables["shows"].withColumn("table_name", F.lit("shows"))
    members = all_members(tables).withColumnRenamed("dimension", "table_name")
    checks = [(shows, ["show_id"]), (members, ["member_id"])]
    if bridges:
        checks.append((all_keys(tables, bridges), ["show_id", "member_id"]))
    violations = union_all(
        find_key_violations(df, ["table_name", *key]) for df, key in checks
    )
    return violations.select(
        "table_name", "show_id", "member_id", "row_count", "distinct_rows"
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return the ids missing from the ``parent`` table, with row counts per bridge and column."""
    missing_ids = (
        _key_usage(tables)
        .filter(F.col("table_name").isin(*PARENT_KEYS) & (F.col("row_count") == 0))
        .selectExpr(
            "table_name AS parent", "coalesce(show_id, member_id) AS id", *BRIDGE_TABLES
        )
    )
    orphan_counts = missing_ids.unpivot(
        ["parent", "id"], list(BRIDGE_TABLES), "table_name", "row_count"
    )
    return orphan_counts.filter("row_count > 0").select(
        "table_name",
        typed_literal(PARENT_KEYS, "map<string,string>")[F.col("parent")].alias(
            "column_name"
        ),
        "parent",
        F.col("id").alias("missing_id"),
        "row_count",
    )


def check_constraints(tables: Tables) -> ConstraintReport:
    """Run all 17 checks in one query, reporting every failure rather than failing fast."""
    row_count = F.col("row_count")
    totals = (
        _key_usage(tables)
        .groupBy("table_name")
        .agg(
            F.sum(F.when((row_count > 1) | has_null_key(), row_count)).alias("primary"),
            *(
                F.sum(F.when(row_count == 0, F.col(bridge))).alias(bridge)
                for bridge in BRIDGE_TABLES
            ),
        )
    )
    totals_by_table = {row.table_name: row.asDict() for row in totals.collect()}

    def get_violation_count(table: str, check: str) -> int:
        return totals_by_table.get(table, {}).get(check) or 0

    pk_violations = {
        (name, "primary", ",".join(key)): get_violation_count(name, "primary")
        for name, key in PRIMARY_KEYS.items()
    }
    fk_violations = {
        (key.table, "foreign", key.column): get_violation_count(key.parent, key.table)
        for key in FOREIGN_KEYS
    }
    return ConstraintReport(pk_violations | fk_violations)


def publish_if_valid(tables: Tables, target: Store) -> ConstraintReport:
    """Validate the nine tables and publish them as is, only if all constraints are satisfied."""
    report = check_constraints(tables)
    if report.accepted:
        target.publish({name: tables[name] for name in WAREHOUSE_TABLES})
    return report

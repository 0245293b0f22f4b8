"""Data tests: each returns the violating rows; an empty result passes.

Every check is one aggregate pass (partial aggregation before the shuffle)
or an anti-join, so it scales with the table and never collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataTestFailed(RuntimeError):
    """Raised by a pipeline step whose output fails a data test."""


VIOLATION_COLUMNS = ("rule_name", "table_name", "offending_value", "occurrences")


def _violations(df: DataFrame, rule: str, table: str, value: Column, occurrences: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule_name"),
        F.lit(table).alias("table_name"),
        value.cast("string").alias("offending_value"),
        occurrences.cast("long").alias("occurrences"),
    )


def not_null(df: DataFrame, column: str, table: str, rule: str | None = None) -> DataFrame:
    """One row with the null count when any value is null."""
    rule = rule or f"not_null_{table}_{column}"
    counted = df.agg(F.count_if(F.col(column).isNull()).alias("n")).filter("n > 0")
    return _violations(counted, rule, table, F.lit(None).cast("string"), F.col("n"))


def unique(df: DataFrame, columns: Sequence[str], table: str, rule: str | None = None) -> DataFrame:
    """Each repeated (non-null) key value with its number of occurrences."""
    rule = rule or f"unique_{table}_{'_'.join(columns)}"
    cols = [F.col(c) for c in columns]
    repeated = (
        df.filter(F.greatest(*[c.isNotNull() for c in cols]) if len(cols) > 1 else cols[0].isNotNull())
        .groupBy(*columns)
        .count()
        .filter("count > 1")
    )
    key_text = F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]) if len(cols) > 1 else cols[0]
    return _violations(repeated, rule, table, key_text, F.col("count"))


def accepted_values(df: DataFrame, column: str, values: Sequence, table: str, rule: str | None = None) -> DataFrame:
    rule = rule or f"accepted_values_{table}_{column}"
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).groupBy(column).count()
    return _violations(bad, rule, table, F.col(column), F.col("count"))


def relationship(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, table: str, rule: str | None = None
) -> DataFrame:
    """Each non-null value of ``column`` missing from ``parent_column``."""
    rule = rule or f"relationship_{table}_{column}"
    keys = parent.select(F.col(parent_column).alias("__k")).distinct()
    missing = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .join(keys, F.col(column) == F.col("__k"), "left_anti")
    )
    return _violations(missing, rule, table, F.col(column), F.col("count"))


def expression(df: DataFrame, predicate: str, table: str, rule: str | None = None) -> DataFrame:
    """Each row failing ``predicate``; reported by the row's first column."""
    rule = rule or f"expression_{table}"
    first = df.columns[0]
    failing = df.filter(~F.coalesce(F.expr(predicate), F.lit(False))).groupBy(first).count()
    return _violations(failing, rule, table, F.col(first), F.col("count"))


@dataclass
class Rule:
    """A declared data test on one table."""

    name: str
    table: str
    kind: str  # not_null | unique | accepted_values | relationship | expression
    columns: Sequence[str] = ()
    values: Sequence = ()
    parent_table: str | None = None
    parent_column: str | None = None
    predicate: str | None = None
    options: dict = field(default_factory=dict)


def run_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate declared rules over named tables; the union of all violations."""
    parts = []
    for r in rules:
        df = tables[r.table]
        if r.kind == "not_null":
            parts.append(not_null(df, r.columns[0], r.table, r.name))
        elif r.kind == "unique":
            parts.append(unique(df, r.columns, r.table, r.name))
        elif r.kind == "accepted_values":
            parts.append(accepted_values(df, r.columns[0], r.values, r.table, r.name))
        elif r.kind == "relationship":
            parts.append(relationship(df, r.columns[0], tables[r.parent_table], r.parent_column, r.table, r.name))
        elif r.kind == "expression":
            parts.append(expression(df, r.predicate, r.table, r.name))
        else:
            raise ValueError(f"unknown rule kind {r.kind}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_key(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Fail when ``keys`` are null or repeated; one aggregate pass."""
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    row = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .agg(
            F.coalesce(F.sum(F.when(~any_null & (F.col("n") > 1), 1).otherwise(0)), F.lit(0)).alias("repeated"),
            F.coalesce(F.sum(F.when(any_null, F.col("n")).otherwise(0)), F.lit(0)).alias("nulls"),
        )
        .first()
    )
    if row["repeated"] or row["nulls"]:
        raise DataTestFailed(
            f"{table}: {row['repeated']} repeated and {row['nulls']} null keys on {list(keys)}"
        )

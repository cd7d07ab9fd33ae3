"""Integrity checks that stand in for NOT NULL, PRIMARY KEY and FOREIGN KEY.

Parquet tables accept these constraints in DDL but do not enforce them, so every write
runs the checks on the rows it is about to store and refuses the write on a violation.
Each check returns its violations as a DataFrame; ``require_none`` turns a non-empty
result into an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """Raised when rows about to be written break a table constraint."""


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("null_rows"))
        for c in columns])).alias("r")).select("r.*")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count ``n``."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose ``child_key`` matches no ``parent_key`` (a left anti join)."""
    parent_keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.join(parent_keys, F.col(child_key) == F.col("_pk"), "left_anti")


def require_none(violations: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` if ``violations`` has any row (reads at most one)."""
    if not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise IntegrityError(f"{what}: {sample}")


def require_zero_nulls(counts: DataFrame, what: str) -> None:
    require_none(counts.where(F.col("null_rows") > 0), what)


def violations(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """All violations of several checks as (check, detail) rows, in one plan.

    Evaluating the union once runs every check in a single job instead of one job per
    check.
    """
    out = None
    for name, df in checks:
        rows = df.select(F.lit(name).alias("check"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("detail"))
        out = rows if out is None else out.unionByName(rows)
    return out


def require_no_violations(checks: list[tuple[str, DataFrame]]) -> None:
    """Raise ``IntegrityError`` listing a few violations if any check finds one."""
    found = violations(checks).limit(10).collect()
    if found:
        raise IntegrityError("; ".join(f"{r.check}: {r.detail}" for r in found))

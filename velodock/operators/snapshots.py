"""Snapshot selection: the latest day of a dated table, and as-of day mapping.

Snapshot tables are keyed by (entity, created_date).  "Latest" is always one table-wide
greatest date, never a per-entity maximum: a feed that did not load on the latest day
simply has no rows there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_date(table: DataFrame, column: str = "created_date") -> Column:
    """The table's greatest date as an uncorrelated scalar subquery (null if empty).

    Used in a filter on a partitioned table, Spark evaluates it once and prunes the
    scan to the matching partition.
    """
    return table.agg(F.max(column)).scalar()


def latest_snapshot(table: DataFrame, column: str = "created_date") -> DataFrame:
    """Rows of ``table`` at its single greatest ``created_date``."""
    return table.where(F.col(column) == max_date(table, column))


def anchored_snapshot(table: DataFrame, anchor: DataFrame,
                      column: str = "created_date") -> DataFrame:
    """Rows of ``table`` dated on **another** table's greatest date."""
    return table.where(F.col(column) == max_date(anchor, column))


def versions(history: DataFrame, key: str, values: list[str],
             day: str = "created_date") -> DataFrame:
    """Reduce dated rows, one per key and day, to the periods in which the values held.

    Consecutive rows of a key with equal ``values`` (null equals null) form one version.
    Returns the key, the values, ``valid_from`` and ``valid_to``, the first day of the next
    version, null for the last.  Every day from a key's first row on lies in one version.
    """
    by_key = Window.partitionBy(key).orderBy(day)
    state = F.struct(*values)
    changed = ~F.lag(state).over(by_key).eqNullSafe(state) | (F.row_number().over(by_key) == 1)
    return (history.withColumn("_changed", changed).where("_changed")
            .select(key, *values, F.col(day).alias("valid_from"),
                    F.lead(day).over(by_key).alias("valid_to")))


def held_on(day: Column | str) -> Column:
    """Condition that a version from :func:`versions` held on ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


def as_of(run_dates: DataFrame, snapshot_dates: DataFrame, name: str) -> DataFrame:
    """Map each run date to the greatest snapshot date at or before it.

    ``run_dates`` has a ``run_date`` column, ``snapshot_dates`` a ``created_date``
    column.  Returns (run_date, <name>) with ``name`` null when no snapshot precedes the
    run.  Both inputs are reduced to distinct calendar days first, so the running
    maximum below sorts one row per day: a calendar, not the data.
    """
    days = (run_dates.select(F.col("run_date").alias("d"), F.lit(1).alias("is_run"),
                             F.lit(None).cast("date").alias("snap"))
            .unionByName(snapshot_dates.select(F.col("created_date").alias("d"))
                         .distinct()
                         .select("d", F.lit(0).alias("is_run"),
                                 F.col("d").alias("snap")))
            .distinct())
    w = Window.orderBy("d", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("snap", F.max("snap").over(w))
            .where(F.col("is_run") == 1)
            .select(F.col("d").alias("run_date"), F.col("snap").alias(name)))

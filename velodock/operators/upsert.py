"""Keyed upserts and scoped replacement, as DataFrame-to-DataFrame functions.

Plain Parquet has no MERGE, so an upsert is "stored rows whose key the incoming rows do
not carry, plus the incoming rows".  Callers restrict ``stored`` to the partitions the
incoming rows touch, so only those partitions are read and rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key; all other rows stay."""
    key = list(key)
    kept = stored.join(incoming.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def scoped_delete(stored: DataFrame, scopes: DataFrame, day_col: str = "created_date",
                  scope_col: str = "city_name") -> DataFrame:
    """Drop stored rows whose ``scope_col`` equals a scope listed for their day.

    ``scopes`` has (created_date, delete_scope).  The match is exact and
    case-sensitive; rows with a null ``scope_col`` never match and always stay.
    """
    s = scopes.select(F.col("created_date").alias("_d"),
                      F.col("delete_scope").alias("_scope")).distinct()
    cond = (F.col(day_col) == F.col("_d")) & (F.col(scope_col) == F.col("_scope"))
    return stored.join(s, cond, "left_anti")


def scoped_replace(stored: DataFrame, incoming: DataFrame, scopes: DataFrame,
                   key: Sequence[str]) -> DataFrame:
    """Scoped delete of the stored day, then upsert of the incoming rows.

    All loaded feeds are applied together, so one feed's delete never removes rows the
    same run writes.
    """
    return upsert(scoped_delete(stored, scopes), incoming, key)

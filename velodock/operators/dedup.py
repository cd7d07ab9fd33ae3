"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are smallest.

    ``order`` must be unique within a key (for records: feed and array position), so the
    result does not depend on partitioning or row order.  Implemented as a grouped
    ``min_by`` rather than a ranking window: the partial aggregate removes duplicates
    inside each map task before the shuffle, and a hot key cannot pile its rows into
    one reducer.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"))
            .select(*key, "_first.*"))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal in every listed column collapse to one; two nulls count as equal."""
    return df.select(*columns).distinct()


def latest_per_key(df: DataFrame, key: Sequence[str], order: str,
                   columns: Sequence[str]) -> DataFrame:
    """For each key, the listed columns from its row with the greatest ``order``."""
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*columns), F.col(order)).alias("_last"))
            .select(*key, *[F.col(f"_last.{c}").alias(c) for c in columns]))

"""Backfill: load a whole span of fetch logs into the warehouse in one job.

The result equals one daily run per run date in date order, each with no cutoff:

* the dated snapshot tables are the union over run dates of each day's rows (with one
  run per day the scoped delete of earlier same-day rows removes nothing);
* each dimension row comes from its id's newest snapshot, which is what upserting the
  latest snapshot after every run leaves behind, and later days never roll it back;
* the facts of each run date use the newest snapshot at or before that date in each
  table (``velodock.plans.star``).

Bodies are landed first and consolidation reads only what was landed.  Every table is
checked (not-null, unique key, and for facts both foreign keys) before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from velodock.operators.checks import (
    duplicate_keys,
    null_counts,
    orphans,
    require_no_violations,
)
from velodock.plans.history import History
from velodock.session import stored
from velodock.sources.landing import landed_bodies, write_landing
from velodock.sources.polls import FetchLogs
from velodock.tables import ALL_TABLES, BY_NAME
from velodock.warehouse import Warehouse


def table_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """NOT NULL, key and foreign-key checks of the six tables, as violation frames."""
    checks = []
    for spec in ALL_TABLES:
        df = tables[spec.name]
        checks.append((f"null in {spec.name}",
                       null_counts(df, spec.name, spec.required).where(F.col("null_rows") > 0)))
        checks.append((f"repeated key in {spec.name}", duplicate_keys(df, spec.key)))
        for column, parent, parent_key in spec.foreign_keys:
            checks.append((f"{spec.name}.{column} missing from {parent}",
                           orphans(df.select(column), tables[parent], column, parent_key)))
    return checks


def check_tables(tables: dict[str, DataFrame]) -> None:
    """Refuse a write whose rows break a NOT NULL, key or foreign-key constraint."""
    require_no_violations(table_checks(tables))


def land(spark: SparkSession, logs: FetchLogs, warehouse: Warehouse, cutoff=None) -> DataFrame:
    """Land the span's bodies and return them.

    The landing folder has a file per feed and day.  What follows reads the bodies several
    times, so it gets them from a copy in a few large files.
    """
    landed = stored(landed_bodies(logs.polls(), cutoff), "landed")
    write_landing(landed, warehouse.landing_path)
    return landed


def backfill(spark: SparkSession, logs: FetchLogs, warehouse: Warehouse,
             cutoff=None, check: bool = True) -> None:
    """Land, consolidate and build the star schema for every run date in ``logs``."""
    landed = land(spark, logs, warehouse, cutoff)
    tables = History(logs, store=True, landed=landed).tables()
    if check:
        check_tables(tables)
    for spec in ALL_TABLES:
        warehouse.replace_all(spec.name, tables[spec.name])


def backfill_tables(spark: SparkSession, logs: FetchLogs, warehouse: Warehouse,
                    cutoff=None) -> dict[str, DataFrame]:
    """Run ``backfill`` and return the six stored tables."""
    backfill(spark, logs, warehouse, cutoff)
    return {name: warehouse.read(name) for name in BY_NAME}

"""Same-day reruns: history up to the day before, then two runs of one day.

The first run sees only fetches landed by ``first_cutoff``, the second those landed by
``second_cutoff`` (``None``: all).  What the second run does not replace survives:
readings and facts are upserted by key, and station rows are replaced only for the
cities the second run's feeds cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from velodock.plans.backfill import backfill
from velodock.plans.daily import MissingRegistryError, _as_date, daily_refresh
from velodock.sources.polls import FetchLogs
from velodock.warehouse import Warehouse


def history_before(logs: FetchLogs, day: dt.date) -> FetchLogs:
    """Fetch logs of run dates strictly before ``day``."""
    before = F.col("run_date") < F.lit(day)
    return logs.with_polls(logs.feed_polls.where(before), logs.registry_polls.where(before))


def same_day_rerun(spark: SparkSession, logs: FetchLogs, warehouse: Warehouse, run_date,
                   first_cutoff, second_cutoff=None) -> list:
    """Backfill dates before ``run_date``, then run that day twice.

    Returns the two status frames (``None`` for a run that failed for want of a
    registry body; such a run changes nothing).
    """
    day = _as_date(run_date)
    backfill(spark, history_before(logs, day), warehouse)
    statuses = []
    for cutoff in (first_cutoff, second_cutoff):
        try:
            statuses.append(daily_refresh(spark, logs, warehouse, day, cutoff).checkpoint(eager=True))
        except MissingRegistryError:
            statuses.append(None)
    return statuses

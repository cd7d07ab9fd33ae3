"""Fetch every export and load it in the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.plans.daily import daily_refresh
from velodock.sources.http import REGISTRY_URL, fetch_feeds, fetched_logs
from velodock.warehouse import Warehouse


def fetch_and_load(spark: SparkSession, feeds: DataFrame, warehouse: Warehouse, run_date,
                   registry_url: str = REGISTRY_URL, timeout: float = 30.0) -> DataFrame:
    """Fetch each feed and the registry once and load them as the run of ``run_date``.

    Returns the run's status per feed with the result of its fetch, ``http_status`` and
    ``error``.  A feed that can't be fetched is skipped.  Without the registry the run fails
    and writes nothing.
    """
    responses = fetch_feeds(feeds, registry_url, timeout).checkpoint()
    status = daily_refresh(spark, fetched_logs(feeds, responses, run_date), warehouse, run_date)
    result = responses.where("feed_id is not null").select("feed_id", "http_status", F.col("error"))
    return status.join(result, "feed_id", "left")

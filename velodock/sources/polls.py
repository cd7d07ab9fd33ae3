"""Fetch logs: the feed manifest and the logs of every station-feed and registry fetch.

``feed_polls`` and ``registry_polls`` hold one row per fetch with the verbatim response
body.  The same fetch may be delivered more than once (identical rows sharing a
``poll_id``); every consumer here is written so that copies count once without shuffling
bodies just to drop them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SOURCE = "feed"
REGISTRY_SOURCE = "registry"

POLL_COLUMNS = ("source", "poll_id", "feed_id", "run_date", "fetched_at", "landed_at",
                "http_status", "body")


@dataclass(frozen=True)
class FetchLogs:
    """The three input tables of the warehouse."""

    feeds: DataFrame
    feed_polls: DataFrame
    registry_polls: DataFrame

    def polls(self) -> DataFrame:
        """Station-feed and registry fetches in one frame.

        ``source`` is ``feed`` or ``registry``; registry rows carry a null ``feed_id``.
        """
        feed = self.feed_polls.select(
            F.lit(FEED_SOURCE).alias("source"), "poll_id", "feed_id", "run_date",
            "fetched_at", "landed_at", "http_status", "body")
        registry = self.registry_polls.select(
            F.lit(REGISTRY_SOURCE).alias("source"), "poll_id",
            F.lit(None).cast("bigint").alias("feed_id"), "run_date", "fetched_at",
            "landed_at", "http_status", "body")
        return feed.unionByName(registry)

    def with_polls(self, feed_polls: DataFrame, registry_polls: DataFrame) -> FetchLogs:
        return FetchLogs(self.feeds, feed_polls, registry_polls)


def read_fetch_logs(spark: SparkSession, source_dir: str) -> FetchLogs:
    """Read ``feeds``, ``feed_polls`` and ``registry_polls`` Parquet tables from a folder."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

    return FetchLogs(table("feeds"), table("feed_polls"), table("registry_polls"))


def manifest(feeds: DataFrame) -> DataFrame:
    """Columns of the feed manifest the jobs use, renamed to avoid clashes with records."""
    return feeds.select(
        "feed_id", "feed_name", "layout", "id_prefix",
        F.col("city_name").alias("feed_city_name"), "delete_scope")

"""Fetch feed exports over HTTP on the executors.

:class:`FeedExports` is a data source with one partition per export, so each is fetched by a task
of its own and nothing passes through the driver but the addresses.  :func:`fetched_logs` gives
the responses the shape of the fetch logs, so that they land by the usual rules.  A retried task
fetches again, so callers store the responses before they use them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from velodock.sources.polls import FetchLogs

REGISTRY_URL = "https://geo.api.gouv.fr/communes?format=json&geometry=centre"
RETRIES = 2  # after a server error or no response
_PAUSE = 0.25  # seconds before the first retry, doubled before each further one


def fetch(url: str, timeout: float, retries: int = RETRIES) -> tuple:
    """HTTP status, content type, body and error of one request.

    Status is null if no response came.  A server error or a missing response is tried again, at
    most ``retries`` times; the last result counts.
    """
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(_PAUSE * 2 ** (attempt - 1))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                charset = response.headers.get_content_charset() or "utf-8"
                # file:// responses carry no status; a completed read counts as 200.
                return (getattr(response, "status", None) or 200, response.headers.get("Content-Type"),
                        response.read().decode(charset, "replace"), None)
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp is not None else None
            result = e.code, e.headers.get("Content-Type") if e.headers else None, body, None
            if e.code < 500:
                return result
        except Exception as e:  # a feed that can't be reached is reported, not fatal
            result = None, None, None, f"{type(e).__name__}: {e}"
    return result


class FeedExports(DataSource):
    """``spark.read.format("feed_exports")``: one row per export, fetched when the frame is read.

    Option ``feeds`` is a JSON array of ``[feed_id, url]``; ``timeout`` (seconds) and ``retries``
    hold for each request.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_exports"

    def schema(self) -> str:
        return ("feed_id bigint, url string, fetched_at timestamp_ntz, http_status int, "
                "content_type string, body string, error string")

    def reader(self, schema) -> DataSourceReader:
        return FeedExportsReader(json.loads(self.options.get("feeds", "[]")), float(self.options.get("timeout", 30)),
                                 int(self.options.get("retries", RETRIES)))


class FeedExportsReader(DataSourceReader):
    def __init__(self, feeds: list, timeout: float, retries: int):
        self.feeds, self.timeout, self.retries = feeds, timeout, retries

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(feed) for feed in self.feeds]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None or partition.value is None:  # no feeds, no partitions
            return
        feed_id, url = partition.value
        result = fetch(url, self.timeout, self.retries)
        yield (feed_id, url, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), *result)


def fetch_feeds(feeds: DataFrame, registry_url: str | None = REGISTRY_URL, timeout: float = 30.0,
                retries: int = RETRIES) -> DataFrame:
    """One fetch per manifest feed and of the registry (unless its URL is ``None``).

    Returns (feed_id, url, fetched_at, http_status, content_type, body, error);
    ``feed_id`` is null for the registry, ``http_status`` null when no response came.
    """
    spark = feeds.sparkSession
    targets = [[r.feed_id, r.url] for r in feeds.select("feed_id", "url").collect()]
    if registry_url:
        targets.append([None, registry_url])
    spark.dataSource.register(FeedExports)
    return (spark.read.format(FeedExports.name()).option("feeds", json.dumps(targets))
            .option("timeout", timeout).option("retries", retries).load())


def fetched_logs(feeds: DataFrame, responses: DataFrame, run_date) -> FetchLogs:
    """Stored responses of :func:`fetch_feeds` as the fetch logs of ``run_date``.

    Every response belongs to that date whatever the clock says.  Requests without a response
    are left out.
    """
    polls = responses.where("http_status is not null").select(
        F.abs(F.xxhash64("feed_id", "url", "fetched_at")).alias("poll_id"), "feed_id",
        F.lit(str(run_date)).cast("date").alias("run_date"), "fetched_at",
        F.col("fetched_at").alias("landed_at"), "http_status", "content_type", "body")
    return FetchLogs(feeds, polls.where("feed_id is not null"),
                     polls.where("feed_id is null").drop("feed_id"))

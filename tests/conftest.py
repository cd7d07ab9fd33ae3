"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import json
import os
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
sys.path.insert(0, str(Path(__file__).resolve().parent))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO), os.environ.get("PYTHONPATH", "")]).strip(os.pathsep)


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]")
               .appName("velodock-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        path = data_root().parent / "odd"
    if not path.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(path)


class Logs:
    """Builds small fetch logs in memory.  All names, codes and counts are made up."""

    def __init__(self):
        self.feeds = []
        self.feed_polls = []
        self.registry_polls = []
        self._next = 1

    def feed(self, feed_id, name, layout, prefix, city_name, scope):
        self.feeds.append((feed_id, name, layout, prefix, city_name, scope,
                           f"http://feeds.invalid/{name}", None))
        return self

    def poll(self, feed_id, run_date, fetched_at, body, status=200, landed_at=None, poll_id=None):
        import datetime as dt
        pid = poll_id or self._next
        self._next += 1
        text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        fa = dt.datetime.fromisoformat(fetched_at)
        la = dt.datetime.fromisoformat(landed_at) if landed_at else fa
        self.feed_polls.append((pid, feed_id, dt.date.fromisoformat(run_date), fa, la, status,
                                "application/json", text))
        return pid

    def registry(self, run_date, fetched_at, communes, status=200, landed_at=None):
        import datetime as dt
        pid = 900000 + self._next
        self._next += 1
        text = communes if isinstance(communes, str) else json.dumps(communes, ensure_ascii=False)
        fa = dt.datetime.fromisoformat(fetched_at)
        la = dt.datetime.fromisoformat(landed_at) if landed_at else fa
        self.registry_polls.append((pid, dt.date.fromisoformat(run_date), fa, la, status,
                                    "application/json", text))
        return pid

    def frames(self, spark):
        from velodock.sources.polls import FetchLogs
        feeds = spark.createDataFrame(self.feeds, (
            "feed_id bigint, feed_name string, layout string, id_prefix string, "
            "city_name string, delete_scope string, url string, time_zone string"))
        fp = spark.createDataFrame(self.feed_polls, (
            "poll_id bigint, feed_id bigint, run_date date, fetched_at timestamp_ntz, "
            "landed_at timestamp_ntz, http_status int, content_type string, body string"))
        rp = spark.createDataFrame(self.registry_polls, (
            "poll_id bigint, run_date date, fetched_at timestamp_ntz, "
            "landed_at timestamp_ntz, http_status int, content_type string, body string"))
        return FetchLogs(feeds, fp, rp)

    def write(self, spark, folder: str) -> str:
        lg = self.frames(spark)
        lg.feeds.write.mode("overwrite").parquet(f"{folder}/feeds.parquet")
        lg.feed_polls.write.mode("overwrite").parquet(f"{folder}/feed_polls.parquet")
        lg.registry_polls.write.mode("overwrite").parquet(f"{folder}/registry_polls.parquet")
        return folder


@pytest.fixture
def logs_builder():
    return Logs()

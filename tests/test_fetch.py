"""Fetching exports, from files instead of a network.  All exports are made up."""

from __future__ import annotations

import json
import urllib.error
import urllib.request

from velodock.plans.fetch import fetch_and_load
from velodock.sources import http
from velodock.warehouse import Warehouse


def write(folder, name, rows) -> str:
    (folder / name).write_text(json.dumps(rows, ensure_ascii=False), encoding="utf-8")
    return f"file://{folder / name}"


def test_exports_are_fetched_and_loaded(spark, logs_builder, tmp_path):
    lg = logs_builder.feed(1, "a", "city_fixed", "1", "Orléans", "Orléans").feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    served = write(tmp_path, "a", [{
        "number": 7, "name": "Gare", "address": "x", "position": {"lon": 1.0, "lat": 2.0}, "status": "OPEN", "bike_stands": 10,
        "available_bike_stands": 4, "available_bikes": 6, "last_update": "2025-03-01T05:00:00+01:00"}])
    registry = write(tmp_path, "registry", [{"code": "45234", "nom": "Orléans", "population": 5}])
    urls = {1: served, 2: f"file://{tmp_path}/missing"}
    feeds = lg.frames(spark).feeds.drop("url").join(spark.createDataFrame(list(urls.items()), "feed_id bigint, url string"), "feed_id")
    rows = {r.feed_id: r for r in http.fetch_feeds(feeds, registry).collect()}
    assert rows[1].http_status == 200 and json.loads(rows[1].body)[0]["name"] == "Gare"
    assert rows[2].http_status is None and "missing" in rows[2].error and "Orléans" in rows[None].body
    assert http.fetch_feeds(feeds.limit(0), None).count() == 0

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    status = {r.feed_id: r for r in fetch_and_load(spark, feeds, warehouse, "2025-03-01", registry).collect()}
    assert status[1].http_status == 200 and status[2].error
    fact = warehouse.read("fact_station_statement").collect()
    assert [(r.station_id, r.city_id, r.bicycle_available, str(r.created_date)) for r in fact] == [("1-7", "45234", 6, "2025-03-01")]


def test_requests_are_retried_a_few_times(monkeypatch):
    monkeypatch.setattr(http, "_PAUSE", 0)
    calls = []

    def answer(code):
        def urlopen(url, timeout):
            calls.append(url)
            raise urllib.error.HTTPError(url, code, "no", None, None)
        return urlopen

    for code, tries in ((503, 3), (404, 1)):
        calls.clear()
        monkeypatch.setattr(urllib.request, "urlopen", answer(code))
        assert http.fetch("http://feeds.invalid/a", 1)[0] == code and len(calls) == tries

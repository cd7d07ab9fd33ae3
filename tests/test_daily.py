"""A three-run scenario over two days, run through the stored warehouse.

Station names, codes and counts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from velodock.plans import analytics as A
from velodock.plans.backfill import backfill
from velodock.plans.daily import MissingRegistryError, daily_refresh
from velodock.warehouse import Warehouse

COMMUNES = [
    {"code": "75056", "nom": "Paris", "population": 2100000},
    {"code": "44109", "nom": "Nantes", "population": 320000},
    {"code": "44109", "nom": "Nantes", "population": 320000},
    {"code": "31555", "nom": "Toulouse", "population": 500000},
    {"code": "92040", "nom": "Issy", "population": "68000"},
    {"code": "2A004", "nom": "Ajaccio", "population": None},
]


def paris(code, name, commune, commune_name, docks, bikes, day):
    return {"stationcode": code, "name": name, "code_insee_commune": commune,
            "nom_arrondissement_communes": commune_name,
            "coordonnees_geo": {"lon": 2.25, "lat": 48.75}, "is_installed": "OUI",
            "capacity": 30, "numdocksavailable": docks, "numbikesavailable": bikes,
            "duedate": f"{day}T08:15:00+00:00"}


def city(number, name, docks, bikes, day):
    return {"number": number, "name": name, "address": "1 rue de l'Été",
            "position": {"lon": -1.5, "lat": 47.25}, "status": "OPEN", "bike_stands": 15,
            "available_bike_stands": docks, "available_bikes": bikes,
            "last_update": f"{day}T00:30:00+01:00"}


D1, D2 = "2025-03-01", "2025-03-02"


@pytest.fixture
def scenario(logs_builder):
    lg = logs_builder
    lg.feed(1, "paris", "commune_rows", "1", None, "Paris")
    lg.feed(2, "nantes", "city_fixed", "2", "Nantes", "Nantes")
    lg.feed(3, "toulouse", "city_fixed", "3", "Toulouse", "Toulouse")
    lg.registry(D1, f"{D1} 04:00:00", COMMUNES)
    lg.registry(D2, f"{D2} 04:00:00", COMMUNES)
    lg.poll(1, D1, f"{D1} 05:00:00", [
        paris("101", "Alpha", "75056", "Paris", 20, 10, D1),
        paris("101", "Alpha bis", "75056", "Paris", 1, 29, D1),
        paris("102", "Bravo", "75056", "Paris", 5, 15, D1),
        paris("201", "Charlie", "92040", "Issy", 7, 3, D1),
        paris("301", "Delta", "0", "Zero", 4, 6, D1),
        paris("302", "Echo", None, None, 4, 6, D1),
        paris("303", "Foxtrot", "99999", "Unknown", 4, 6, D1)])
    lg.poll(2, D1, f"{D1} 05:00:00", [city(1, "Golf", 9, 6, D1), city(2, "Hotel", None, None, D1)])
    lg.poll(3, D1, f"{D1} 05:00:00", [city(1, "India", 12, 8, D1)])
    lg.poll(1, D2, f"{D2} 05:00:00", [
        paris("101", "Alpha", "75056", "Paris", 26, 4, D2),
        paris("102", "Bravo", "75056", "Paris", 8, 12, D2),
        paris("201", "Charlie", "92040", "Issy", 2, 8, D2),
        paris("302", "Echo", None, None, 4, 6, D2)])
    lg.poll(2, D2, f"{D2} 05:00:00", [city(1, "Golf", 4, 11, D2)])
    lg.poll(1, D2, f"{D2} 13:00:00", [paris("101", "Alpha", "75056", "Paris", 25, 5, D2)])
    lg.poll(2, D2, f"{D2} 13:00:00", [city(1, "Golf", 4, 11, D2)])
    return lg


def _state(wh):
    t = wh.tables()
    counts = {name: df.count() for name, df in t.items()}
    q1 = {r.name: r.sum_bicycle_docks_available for r in A.docks_available_by_city(
        t["fact_station_statement"], t["dim_city"], t["consolidate_station"]).collect()}
    q2 = {r.name: r.avg_dock_available for r in A.avg_bikes_by_station(
        t["fact_station_statement"], t["dim_station"]).collect()}
    return counts, q1, q2


def _snapshot(wh):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in wh.tables().items()}


def test_three_runs(spark, scenario):
    logs = scenario.frames(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="velodock-test-"))

    daily_refresh(spark, logs, wh, dt.date(2025, 3, 1))
    counts, q1, q2 = _state(wh)
    assert counts == {"consolidate_city": 5, "consolidate_station": 9,
                      "consolidate_station_statement": 9, "dim_city": 5, "dim_station": 9,
                      "fact_station_statement": 6}
    assert q1 == {"Paris": 25, "Nantes": 9, "Toulouse": 12}
    assert q2 == {"Alpha": 10.0, "Bravo": 15.0, "Charlie": 3.0, "Golf": 6.0, "Hotel": None,
                  "India": 8.0}

    status = daily_refresh(spark, logs, wh, dt.date(2025, 3, 2), "2025-03-02 12:00:00")
    by_feed = {r.feed_id: r for r in status.collect()}
    assert by_feed[3].landed is False and by_feed[1].station_rows == 4
    assert not any(r.stale for r in by_feed.values())
    counts, q1, q2 = _state(wh)
    assert (counts["consolidate_city"], counts["consolidate_station"],
            counts["consolidate_station_statement"], counts["fact_station_statement"]) == (10, 14, 14, 10)
    assert q1 == {"Paris": 34, "Nantes": 4}
    assert q2["Alpha"] == 7.0 and q2["Bravo"] == 13.5 and q2["Golf"] == 8.5

    daily_refresh(spark, logs, wh, dt.date(2025, 3, 2))
    counts, q1, q2 = _state(wh)
    assert (counts["consolidate_city"], counts["consolidate_station"],
            counts["consolidate_station_statement"], counts["dim_station"],
            counts["fact_station_statement"]) == (10, 13, 14, 9, 10)
    assert q1 == {"Paris": 33, "Nantes": 4}
    assert q2 == {"Alpha": 7.5, "Bravo": 13.5, "Charlie": 5.5, "Golf": 8.5, "Hotel": None,
                  "India": 8.0}
    day2 = wh.read("consolidate_station").where(F.col("created_date") == dt.date(2025, 3, 2))
    assert sorted(r.name for r in day2.collect()) == ["Alpha", "Charlie", "Echo", "Golf"]

    # Running again with the same inputs changes no table.
    before = _snapshot(wh)
    daily_refresh(spark, logs, wh, dt.date(2025, 3, 2))
    assert _snapshot(wh) == before


def test_run_without_registry_writes_nothing(spark, scenario):
    logs = scenario.frames(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="velodock-test-"))
    with pytest.raises(MissingRegistryError):
        daily_refresh(spark, logs, wh, dt.date(2025, 3, 2), "2025-03-02 03:00:00")
    assert not wh.exists("consolidate_station")


def test_backfill_equals_daily_runs(spark, scenario):
    logs = scenario.frames(spark)
    daily = Warehouse(spark, tempfile.mkdtemp(prefix="velodock-test-"))
    daily_refresh(spark, logs, daily, dt.date(2025, 3, 1))
    daily_refresh(spark, logs, daily, dt.date(2025, 3, 2))
    once = Warehouse(spark, tempfile.mkdtemp(prefix="velodock-test-"))
    backfill(spark, logs, once)
    assert _snapshot(once) == _snapshot(daily)

"""Landing validity, strict conversions, and runs of past days.  All bodies are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from velodock import jobs
from velodock.functions import as_count, as_double
from velodock.plans.daily import daily_refresh
from velodock.sources.landing import classify_polls, landed_bodies
from velodock.sources.records import station_bodies, station_records
from velodock.warehouse import Warehouse


def station(number, name="A", **more):
    return {"number": number, "name": name, "address": "x", "position": {"lon": 1.0, "lat": 2.0},
            "status": "OPEN", "bike_stands": 10, "available_bike_stands": 4, "available_bikes": 6,
            "last_update": "2025-03-01T05:00:00+01:00"} | more


def test_only_whole_json_arrays_are_good(spark, logs_builder):
    kinds = {"[1]\r\n": "good", "\n [1] \t": "good", "[[1]]": "good", "[1]]": "unparsable", "[1] [2]": "unparsable",
             "[1],[2]": "unparsable", "[] junk": "unparsable", "1]": "unparsable", " []\n": "empty_array",
             "{}\n": "not_array", "3": "not_array", "": "unparsable", "[1": "unparsable"}
    lg = logs_builder.feed(1, "a", "city_fixed", "1", "Nantes", "Nantes")
    ids = {lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", body): kind for body, kind in kinds.items()}
    got = {r.poll_id: r.kind for r in classify_polls(lg.frames(spark).polls()).collect()}
    assert got == ids


def test_bodies_are_not_sorted_to_land(spark, logs_builder):
    lg = logs_builder.feed(1, "a", "city_fixed", "1", "Nantes", "Nantes")
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [1])
    plan = jobs.winning_polls(lg.frames(spark).polls())._jdf.queryExecution().executedPlan().toString()
    assert all("body" not in line for line in plan.splitlines() if "Sort [" in line or "Exchange hash" in line)


def test_numbers_are_read_strictly(spark):
    texts = ["12", "12.0", "12.5", "NaN", "1.5d", "-3.25", "1e2", "99999999999", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_count("t").alias("n"), as_double("t").alias("d")).collect()
    assert [r.n for r in rows][:5] == [12, 12, None, None, None] and rows[7].n is None
    assert [r.d for r in rows] == [12.0, 12.0, 12.5, None, None, -3.25, 100.0, 99999999999.0, None, None]


def test_codes_given_as_decimal_numbers(spark, logs_builder):
    lg = logs_builder.feed(2, "b", "city_fixed", "x-2", "Nantes", "Nantes")
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", json.dumps([station(12.0), station("12.0"), station(7)]))
    logs = lg.frames(spark)
    rows = station_records(station_bodies(landed_bodies(logs.polls()), logs.feeds)).orderBy("pos").collect()
    assert [r.station_id for r in rows] == ["x-2-12", "x-2-12.0", "x-2-7"]


def test_past_day_replayed_with_a_late_new_station(spark, logs_builder, tmp_path):
    lg = logs_builder.feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    for day in ("2025-03-01", "2025-03-02"):
        lg.registry(day, f"{day} 04:00:00", [{"code": "44109", "nom": "Nantes", "population": 5}])
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", [station(1, "old name")])
    lg.poll(2, "2025-03-02", "2025-03-02 05:00:00", [station(1, "new name")])
    lg.poll(2, "2025-03-01", "2025-03-01 06:00:00", [station(1, "old name"), station(9, "late")], landed_at="2025-03-03 01:00:00")
    logs, warehouse = lg.frames(spark), Warehouse(spark, str(tmp_path))
    for day in ("2025-03-01", "2025-03-02"):
        daily_refresh(spark, logs, warehouse, day, f"{day} 12:00:00")
    names = lambda: {r.id: r.name for r in warehouse.read("dim_station").collect()}
    assert names() == {"2-1": "new name"}
    daily_refresh(spark, logs, warehouse, "2025-03-01")
    assert names() == {"2-1": "new name", "2-9": "late"}
    assert warehouse.read("fact_station_statement").where(F.col("station_id") == "2-9").count() == 1
    # An earlier cutoff hides the late body again, though it has been landed.
    status = daily_refresh(spark, logs, warehouse, "2025-03-01", "2025-03-01 12:00:00").first()
    assert status.station_rows == 1


def test_changed_logs_are_seen_in_the_same_session(spark, logs_builder, tmp_path):
    lg = logs_builder.feed(2, "b", "city_fixed", "2-x", "Nantes", "Nantes")
    lg.registry("2025-03-01", "2025-03-01 04:00:00", [{"code": "44109", "nom": "Nantes", "population": 5}])
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", [station(1)])
    folder = lg.write(spark, str(tmp_path))
    assert jobs.dim_station(spark, folder).count() == jobs.stations_city_layout(spark, folder).count() == 1
    lg.poll(2, "2025-03-01", "2025-03-01 06:00:00", [station(1), station(2)])
    lg.write(spark, folder)
    spark.catalog.refreshByPath(folder)
    assert jobs.dim_station(spark, folder).count() == 2

"""Parsing landed bodies into records and the per-body field checks."""

from __future__ import annotations

from velodock.sources.landing import landed_bodies
from velodock.sources.records import station_bodies, station_records


def _records(spark, lg):
    logs = lg.frames(spark)
    return station_records(station_bodies(landed_bodies(logs.polls()), logs.feeds))


def test_positions_counts_and_codes(spark, logs_builder):
    lg = logs_builder.feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    body = ('[{"number": 12, "name": "A", "bike_stands": "15", "available_bikes": 12.0, "x": 1, "x": 2},'
            ' {"number": 12, "name": "A again", "bike_stands": null},'
            ' {"number": null, "name": "no code", "bike_stands": "n/a"},'
            ' 7]')
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", body)
    rows = {r.pos: r for r in _records(spark, lg).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[0].station_id == "2-12" and rows[0].code == "12"
    assert rows[0].capacity == 15 and rows[0].bikes == 12
    assert rows[0].n_fields == 5  # duplicate keys count once
    assert rows[1].station_id == "2-12" and rows[1].capacity is None
    assert rows[2].station_id is None and rows[2].capacity is None
    assert rows[3].n_fields is None  # not an object
    assert rows[0].city_name == "Nantes" and rows[0].address is None


def test_missing_fields_are_listed_per_body(spark, logs_builder):
    lg = logs_builder.feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    # total_stands instead of bike_stands in every record; position lacks lat everywhere
    body = [{"number": 1, "name": "A", "address": "x", "position": {"lon": 1.0},
             "status": "OPEN", "total_stands": 10, "available_bike_stands": 1,
             "available_bikes": 2, "last_update": "2025-03-01T05:00:00+01:00"},
            {"number": 2, "name": "B", "address": None, "position": None, "status": "OPEN",
             "available_bike_stands": None, "available_bikes": 1,
             "last_update": "2025-03-01T05:00:00+01:00"}]
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", body)
    rec = _records(spark, lg).select("missing_station", "missing_reading").first()
    assert rec.missing_station == ["bike_stands", "position.lat"]
    assert rec.missing_reading == []


def test_a_regular_body_is_read_in_one_pass(spark, logs_builder):
    lg = logs_builder.feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    record = {"number": 1, "name": "A", "address": "x", "position": {"lon": 1.5, "lat": 47.0}, "status": "OPEN",
              "bike_stands": 10, "available_bike_stands": 1, "available_bikes": 2,
              "last_update": "2025-03-01T05:00:00+01:00"}
    lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", [record, record | {"number": "2.0"}])
    lg.poll(2, "2025-03-02", "2025-03-02 05:00:00", [record, record | {"number": 3.0}])
    lg.poll(2, "2025-03-03", "2025-03-03 05:00:00", [record, record | {"number": 4}])
    records = _records(spark, lg)
    rows = {(r.created_date.day, r.pos): r for r in records.collect()}
    # A number loses its zero fraction, text keeps it; both make their body take the closer look.
    assert [rows[day, 1].code for day in (1, 2, 3)] == ["2.0", "3", "4"]
    assert {(r.name, r.longitude, r.docks, r.n_fields) for r in rows.values()} == {("A", 1.5, 1, 9)}
    assert not any(r.missing_station or r.missing_reading for r in rows.values())
    plan = records.select("station_id", "bikes")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(StructType") == 1

"""Reports over the intraday readings.  All readings are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velodock.plans.nearby import commune_centres
from velodock.plans.readings import (
    moment_utc,
    reading_bodies,
    reading_history,
    reading_rows,
    skipped_bodies,
    station_outages,
    station_turnover_daily,
)
from velodock.sources.landing import landed_bodies

READINGS = "station_id string, read_at timestamp_ntz, bicycle_available int, bicycle_docks_available int"


def test_turnover_and_outages(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    rows = [("a", at(29, 20), 5, 1), ("a", at(29, 22), 2, 1), ("a", at(29, 23), 4, 0), ("a", at(30, 1), None, 0),
            ("a", at(30, 22), 0, 2), ("a", at(31, 9), 0, None), ("b", at(29, 20), 3, 3)]
    readings = spark.createDataFrame(rows[::-1], READINGS)
    got = {(r.station_id, r.day.day): (r.taken, r.returned, r.changes) for r in station_turnover_daily(readings).collect()}
    # 23:00 UTC is past midnight in Paris, and so is 22:00 UTC from 30 March on.
    assert got == {("a", 29): (3, 0, 1), ("a", 30): (0, 2, 1), ("a", 31): (4, 0, 2)}
    spells = {(r.station_id, r.kind): (r.started_at, r.ended_at, r.readings) for r in station_outages(readings).collect()}
    assert spells == {("a", "no_bike"): (at(30, 22), None, 2), ("a", "no_dock"): (at(29, 23), at(30, 22), 2)}


def test_bodies_are_parsed_once(spark, logs_builder):
    lg = logs_builder.feed(1, "a", "commune_rows", "1", None, "Paris")
    reading = {"stationcode": "7", "numdocksavailable": 3, "numbikesavailable": 4, "duedate": "2025-03-01T05:00:00+01:00"}
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [reading, reading | {"stationcode": None}])
    partial = lg.poll(1, "2025-03-01", "2025-03-01 06:00:00", [{"stationcode": "7", "numbikesavailable": 1}])
    logs = lg.frames(spark)
    rows = reading_rows(reading_bodies(logs))
    history = reading_history(rows)
    assert [tuple(r) for r in history.collect()] == [("1-7", dt.datetime(2025, 3, 1, 4), 4, 3)]
    assert [tuple(r) for r in skipped_bodies(rows).collect()] == [(1, partial, ["duedate", "numdocksavailable"])]
    centres = commune_centres(landed_bodies(logs.polls()))
    for frame in (history, centres):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType(StringType,true), body") == 1


def test_moments_with_and_without_the_usual_format(spark):
    texts = ["2025-03-01T05:00:00+01:00", "2025-03-01 05:00:00-03:30", "2025-03-01T05:00Z", "2025-03-01T05:00:00.5+0100",
             "2025-02-30T05:00:00+01:00", "2025-03-01T05:00:00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", moment_utc(F.col("t")).alias("m"))
    at = lambda hour, minute=0, micro=0: dt.datetime(2025, 3, 1, hour, minute, 0, micro)
    assert dict(map(tuple, rows.collect())) == {0: at(4), 1: at(8, 30), 2: at(5), 3: at(4, 0, 500000), 4: None, 5: None}

"""Nearest neighbours against brute force, and the catalog tables.  All places are made up."""

from __future__ import annotations

import math
import random

from velodock import jobs
from velodock.catalog import declare_tables
from velodock.operators.nearest import EARTH_RADIUS_M, nearest
from velodock.plans.nearby import nearest_alternative_station
from velodock.tables import CONSOLIDATE_STATION, CONSOLIDATE_STATION_STATEMENT

PLACE = "id string, longitude double, latitude double"


def metres(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_brute_force(spark):
    r = random.Random(3)
    near = lambda lon, lat, d, n: [(lon + r.uniform(-d, d), lat + r.uniform(-d, d)) for _ in range(n)]
    places = (near(2.3, 48.8, .05, 60) + near(2.3, 48.8, 1e-4, 20) + near(-1.5, 47.2, .02, 30) + near(0, 0, 80, 20)
              + [(179.9999, 10.0), (-179.9999, 10.0), (12.0, 90.0), (-100.0, 89.9999), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0),
                 (0.0, 1.0), (0.0, -1.0)])
    rows = [(f"s{i}", *p) for i, p in enumerate(places)]
    odd = [("no latitude", 1.0, None), ("not a number", float("nan"), 1.0)]
    df = spark.createDataFrame(rows + odd, PLACE)
    got = {x.id: (x.nearest_id, x.distance_m) for x in nearest(df, df, others=True).collect()}
    assert len(got) == len(rows)
    for i, *p in rows:
        d, best = min((round(metres(p, q), 6), j) for j, *q in rows if j != i)
        assert got[i][0] == best and abs(got[i][1] - d) < 1e-4, i
    assert nearest(df, df.limit(0)).count() == 0
    alone = spark.createDataFrame(rows[:1], PLACE)
    assert nearest(alone, alone, others=True).count() == 0 and nearest(alone, alone).first().distance_m == 0


def test_alternatives_are_open_and_offer_what_is_needed(spark):
    place = lambda i, lon, status: (i, i, "n", None, None, None, lon, 45.0, status, None, 10)
    stations = spark.createDataFrame([place("a", 1.0, "CLOSED"), place("b", 1.1, "CLOSED"), place("c", 1.2, "OPEN"),
                                      place("d", 1.3, "OUI"), place("e", None, "OPEN")],
                                     "id string, code string, name string, city_name string, city_code string, address string, "
                                     "longitude float, latitude float, status string, created_date date, capacity int")
    day = jobs.dt.date(2025, 3, 1)
    stations = CONSOLIDATE_STATION.conform(stations.drop("created_date"), {"created_date": day})
    readings = spark.createDataFrame([("a", 5, 5), ("b", 5, 5), ("c", 0, 3), ("d", 2, None), ("e", 9, 9)],
                                     "station_id string, bicycle_docks_available int, bicycle_available int")
    readings = CONSOLIDATE_STATION_STATEMENT.conform(readings, {"created_date": day})
    got = {(r.station_id, r.need): r.alternative_id for r in nearest_alternative_station(readings, stations).collect()}
    assert got == {("a", "bike"): "c", ("b", "bike"): "c", ("d", "bike"): "c",
                   ("a", "dock"): "d", ("b", "dock"): "d", ("c", "dock"): "d"}


def test_lost_readings_go_to_the_nearest_commune(spark, logs_builder, tmp_path):
    lg = logs_builder.feed(1, "p", "commune_rows", "1", None, "Paris")
    town = lambda code, *at: {"code": code, "nom": code, "population": 1, "centre": {"type": "Point", "coordinates": list(at)}}
    lg.registry("2025-03-01", "2025-03-01 04:00:00", [
        town("75056", 2.35, 48.85), town("92012", 2.24, 48.83), town("92012", 2.30, 48.86), town("93001", None, 48.86)])
    bike = lambda code, commune, lon: {
        "stationcode": code, "name": code, "is_installed": "OUI", "capacity": 9, "numdocksavailable": 4, "numbikesavailable": 5,
        "duedate": "2025-03-01T05:00:00+01:00", "coordonnees_geo": lon and {"lon": lon, "lat": 48.86},
        "nom_arrondissement_communes": "?", "code_insee_commune": commune}
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [
        bike("a", "75056", 2.24), bike("b", "0", 2.25), bike("c", "99999", 2.31), bike("d", None, None)])
    folder = lg.write(spark, str(tmp_path))
    rows = jobs.recovered_facts(spark, folder).collect()
    assert {(r.station_id, r.city_id) for r in rows} == {("1-b", "92012"), ("1-c", "75056")}
    assert all(abs(r.distance_m - metres((2.25, 48.86), (2.24, 48.83))) < 1 for r in rows if r.station_id == "1-b")


def test_catalog_tables_join_without_a_shuffle(spark, sf_small):
    jobs.create_tables(spark, sf_small, "bikes_by_name")
    rows = spark.table("bikes_by_name.fact_station_statement").count()
    declare_tables(spark, "bikes_by_name")
    assert rows == spark.table("bikes_by_name.fact_station_statement").count() == jobs.table_scan(spark, sf_small).count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spark.sql("SELECT id, avg(bicycle_available) FROM bikes_by_name.dim_station "
                           "JOIN bikes_by_name.fact_station_statement ON id = station_id GROUP BY id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    spark.sql("DROP DATABASE bikes_by_name CASCADE")

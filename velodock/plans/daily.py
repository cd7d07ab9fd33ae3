"""The daily run: fold one run date's fetches into the stored warehouse.

``daily_refresh`` lands the day's bodies, upserts the three snapshot tables for that day
(station rows first lose the day's rows of the cities the loaded feeds cover), upserts
both dimensions, then the day's facts, and returns one status row per feed.  Only partitions of the run date are rewritten.

A run date without a landed registry body fails before anything is written.  Rerunning
with the same inputs changes no table: every step is a keyed upsert of deterministic rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.operators.upsert import scoped_replace, upsert
from velodock.plans import consolidate as C
from velodock.plans import star
from velodock.plans.backfill import check_tables
from velodock.sources.landing import landed_bodies, write_landing
from velodock.sources.polls import FetchLogs
from velodock.sources.records import station_bodies, station_records
from velodock.tables import (
    CONSOLIDATE_CITY,
    CONSOLIDATE_STATION,
    CONSOLIDATE_STATION_STATEMENT,
    DIM_CITY,
    DIM_STATION,
    FACT_STATION_STATEMENT,
    TableSpec,
)
from velodock.warehouse import Warehouse


class MissingRegistryError(RuntimeError):
    """The run date has no landed commune registry body; the run writes nothing."""


STATUS_SCHEMA = ("feed_id bigint, run_date date, landed boolean, stations_loaded boolean, "
                 "station_rows bigint, statement_rows bigint, missing array<string>, "
                 "stale boolean")


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _newest(warehouse: Warehouse, table: str, today: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot rows of the run's entities, of the day and of later days already stored.

    A replay of a past day thus adds its entities to a dimension without taking newer
    attributes back.  In a run of the newest day there are no later partitions to read.
    """
    later = warehouse.read(table).where(F.col("created_date") > F.lit(day))
    return today.unionByName(later.join(today.select("id"), "id", "left_semi").select(*today.columns))


def daily_refresh(spark: SparkSession, logs: FetchLogs, warehouse: Warehouse, run_date,
                  cutoff=None) -> DataFrame:
    """Run the daily job for ``run_date``; returns one status row per manifest feed.

    ``cutoff`` ignores fetches landed after it (a run at an earlier time of day), also those
    that an earlier run has landed.  All six tables are checked before the first is written.
    """
    day = _as_date(run_date)
    polls = logs.polls().where(F.col("run_date") == F.lit(day))
    landed = landed_bodies(polls, cutoff).checkpoint()
    if landed.where(F.col("source") == "registry").isEmpty():
        raise MissingRegistryError(f"no landed registry body for {day}")

    warehouse.declare()
    earlier = F.col("created_date") < F.lit(day)

    def merged(spec: TableSpec, rows: DataFrame) -> DataFrame:
        return upsert(warehouse.days(spec.name, [day]), rows, spec.key).checkpoint()

    def up_to_day(spec: TableSpec, today: DataFrame) -> DataFrame:
        return warehouse.read(spec.name).where(earlier).unionByName(today)

    cities_today = merged(CONSOLIDATE_CITY, C.consolidate_cities(landed))
    cities = up_to_day(CONSOLIDATE_CITY, cities_today)

    # Stations: scoped delete of the covered cities, then upsert.  Readings: upsert only.
    bodies = station_bodies(landed, logs.feeds).checkpoint()
    records = station_records(bodies)
    stations_first = C.first_stations(records, C.city_code_lookup(cities, bodies)).checkpoint()
    statements_first = C.first_statements(records).checkpoint()
    scopes = bodies.where(F.size("missing_station") == 0).select("created_date", "delete_scope")
    stations_today = scoped_replace(
        warehouse.days(CONSOLIDATE_STATION.name, [day]), CONSOLIDATE_STATION.conform(stations_first),
        scopes, CONSOLIDATE_STATION.key).checkpoint()
    statements_today = merged(CONSOLIDATE_STATION_STATEMENT,
                              CONSOLIDATE_STATION_STATEMENT.conform(statements_first))

    dim_city = upsert(warehouse.read(DIM_CITY.name), star.dim_city(
        _newest(warehouse, CONSOLIDATE_CITY.name, cities_today, day)), ["id"]).checkpoint()
    dim_station = upsert(warehouse.read(DIM_STATION.name), star.dim_station(
        _newest(warehouse, CONSOLIDATE_STATION.name, stations_today, day)), ["id"]).checkpoint()

    # Facts of the run date from the newest snapshots at or before it.
    stations = up_to_day(CONSOLIDATE_STATION, stations_today)
    statements = up_to_day(CONSOLIDATE_STATION_STATEMENT, statements_today)
    runs = spark.createDataFrame([(day,)], "run_date date")
    calendar = star.snapshot_calendar(runs, statements, stations, cities)
    facts_today = merged(FACT_STATION_STATEMENT, star.fact_rows(statements, stations, cities, calendar))

    tables = {
        CONSOLIDATE_CITY.name: cities_today, CONSOLIDATE_STATION.name: stations_today,
        CONSOLIDATE_STATION_STATEMENT.name: statements_today, DIM_CITY.name: dim_city,
        DIM_STATION.name: dim_station, FACT_STATION_STATEMENT.name: facts_today}
    check_tables(tables)
    write_landing(landed, warehouse.landing_path)
    for name, rows in tables.items():
        if warehouse.spec(name).partition_by:
            warehouse.replace_days(name, rows, [day])
        else:
            warehouse.replace_unpartitioned(name, rows)
    return run_status(logs.feeds, bodies, stations_first, statements_first, day)


def run_status(feeds: DataFrame, bodies: DataFrame, stations_first: DataFrame,
               statements_first: DataFrame, day: dt.date) -> DataFrame:
    """One row per manifest feed describing what the run loaded for it."""
    b = bodies.select(
        "feed_id", F.lit(True).alias("landed"),
        (F.size("missing_station") == 0).alias("stations_loaded"),
        F.array_sort(F.array_distinct(F.concat("missing_station", "missing_reading")))
        .alias("missing"))
    srows = stations_first.groupBy("feed_id").agg(F.count(F.lit(1)).alias("station_rows"))
    rrows = statements_first.groupBy("feed_id").agg(F.count(F.lit(1)).alias("statement_rows"))
    out = (feeds.select("feed_id").join(b, "feed_id", "left")
           .join(srows, "feed_id", "left").join(rrows, "feed_id", "left")
           .select(
               "feed_id", F.lit(day).alias("run_date"),
               F.coalesce("landed", F.lit(False)).alias("landed"),
               F.coalesce("stations_loaded", F.lit(False)).alias("stations_loaded"),
               F.coalesce("station_rows", F.lit(0)).cast("bigint").alias("station_rows"),
               F.coalesce("statement_rows", F.lit(0)).cast("bigint").alias("statement_rows"),
               F.coalesce("missing", F.array().cast("array<string>")).alias("missing")))
    totals = out.agg(F.sum("station_rows").alias("_s"), F.sum("statement_rows").alias("_r"))
    stale = (F.coalesce(F.col("_s"), F.lit(0)) == 0) | (F.coalesce(F.col("_r"), F.lit(0)) == 0)
    return out.withColumn("stale", totals.select(stale).scalar())

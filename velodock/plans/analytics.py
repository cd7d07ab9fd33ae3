"""Analytical queries over the star schema, and per-run reports.

Every query aggregates before it joins: the fact table is reduced per city or per
station with a partial (map-side) aggregate, and only the small aggregate meets a
dimension.  Queries on "the latest day" filter with a scalar subquery, which prunes the
scan of a stored table to one ``created_date`` partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import is_usable_city_code, lower_name
from velodock.operators.snapshots import (
    anchored_snapshot,
    as_of,
    held_on,
    latest_snapshot,
    max_date,
    versions,
)
from velodock.plans.star import snapshot_calendar

# Cities of the default free-docks report, compared with lower-cased dimension names.
DEFAULT_CITIES = ("paris", "nantes", "toulouse")


def sum_by_city(facts: DataFrame) -> DataFrame:
    """Free docks per city id (nulls skipped; all null gives null)."""
    return facts.groupBy("city_id").agg(
        F.sum("bicycle_docks_available").alias("sum_bicycle_docks_available"))


def city_aggregate_join(facts: DataFrame, dim_city: DataFrame,
                        stations: DataFrame) -> DataFrame:
    """Free docks per city on the latest station snapshot day, with the city's name."""
    totals = sum_by_city(anchored_snapshot(facts, stations))
    dim = dim_city.select(F.col("id").alias("city_id"), "name")
    return totals.join(dim, "city_id").select("city_id", "name", "sum_bicycle_docks_available")


def name_in_list(dim_city: DataFrame, names: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Cities whose lower-cased name is listed; no trimming or other normalisation."""
    return dim_city.where(lower_name("name").isin(list(names))).select("id", "name")


def docks_available_by_city(facts: DataFrame, dim_city: DataFrame, stations: DataFrame,
                            names: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Free docks in each listed city on the latest station snapshot day.

    One row per kept city id; namesakes give separate rows with the same name.
    """
    joined = city_aggregate_join(facts, dim_city, stations)
    return (joined.where(lower_name("name").isin(list(names)))
            .select("name", "sum_bicycle_docks_available"))


def avg_by_station(facts: DataFrame) -> DataFrame:
    """Mean available bikes per station id over all fact rows."""
    return facts.groupBy("station_id").agg(
        F.avg("bicycle_available").alias("avg_bicycle_available"))


def station_aggregate_join(facts: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean available bikes per station with its name, code and address."""
    means = avg_by_station(facts)
    dim = dim_station.select(F.col("id").alias("station_id"), "name", "code", "address")
    return means.join(dim, "station_id").select(
        "station_id", "name", "code", "address",
        F.col("avg_bicycle_available").alias("avg_dock_available"))


def avg_bikes_by_station(facts: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean available bikes per station over all history.

    The column keeps its historical name ``avg_dock_available`` although it averages
    bikes; the station id is not returned, so two rows may look identical.
    """
    return station_aggregate_join(facts, dim_station).drop("station_id")


def lower_city_names(dim_city: DataFrame) -> DataFrame:
    return dim_city.select("id", lower_name("name").alias("lower_name"))


def max_snapshot_dates(cities: DataFrame, stations: DataFrame,
                       statements: DataFrame) -> DataFrame:
    """Greatest ``created_date`` of each dated snapshot table (null when empty)."""
    parts = [(name, df.agg(F.max("created_date").alias("max_created_date")))
             for name, df in (("consolidate_city", cities),
                              ("consolidate_station", stations),
                              ("consolidate_station_statement", statements))]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("table_name"), "max_created_date")
        out = df if out is None else out.unionByName(df)
    return out


def valid_city_code(stations: DataFrame) -> DataFrame:
    """Latest station rows whose commune code is usable: (id, city_code)."""
    return (latest_snapshot(stations).where(is_usable_city_code("city_code"))
            .select("id", "city_code"))


def station_city_join(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Latest usable stations joined to the latest city snapshot on the commune code."""
    latest_cities = latest_snapshot(cities).select(
        F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (valid_city_code(stations)
            .join(latest_cities, F.col("city_code") == F.col("city_id"))
            .select("id", "city_id", "city_name"))


def statement_station_join(statements: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest readings joined to latest stations, each at its own greatest day."""
    st = latest_snapshot(stations).select(F.col("id").alias("_sid"), "city_code")
    return (latest_snapshot(statements)
            .join(st, F.col("station_id") == F.col("_sid"))
            .select("station_id", "city_code", "bicycle_docks_available",
                    "bicycle_available"))


def docks_available_by_city_daily(facts: DataFrame, cities: DataFrame,
                                  stations: DataFrame, runs: DataFrame,
                                  names: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """The free-docks report as it stood right after each run.

    For run ``d``: ``m`` is the greatest station day at or before ``d``, facts dated
    ``m`` are summed per city, and names come from the city dimension as it stood after
    ``d`` (each id's newest snapshot up to ``d``).
    """
    m = as_of(runs, stations.select("created_date"), "m")
    totals = (facts.join(m, F.col("created_date") == F.col("m"))
              .groupBy("run_date", "city_id")
              .agg(F.sum("bicycle_docks_available").alias("sum_bicycle_docks_available")))
    named = versions(cities, "id", ["name"])
    return (totals.join(named, (F.col("city_id") == F.col("id")) & held_on("run_date"))
            .where(lower_name("name").isin(list(names)))
            .select("run_date", "name", "sum_bicycle_docks_available"))


def stale_run_report(runs: DataFrame, stations: DataFrame,
                     statements: DataFrame) -> DataFrame:
    """Runs whose facts reuse older snapshots because nothing fresh loaded that day."""
    t = as_of(runs, stations.select("created_date"), "station_date")
    s = as_of(runs, statements.select("created_date"), "statement_date")
    out = t.join(s, "run_date")
    stale = (F.col("station_date").isNull() | F.col("statement_date").isNull()
             | (F.col("station_date") < F.col("run_date"))
             | (F.col("statement_date") < F.col("run_date")))
    return out.select("run_date", "station_date", "statement_date", stale.alias("stale"))


def reading_outcomes(runs: DataFrame, statements: DataFrame, stations: DataFrame,
                     cities: DataFrame) -> DataFrame:
    """Every reading of every run with the ``reason`` why it reaches no fact, else 'fact'.

    Reasons in order: no station row at T, unusable commune code, commune absent from
    the cities at C.
    """
    cal = snapshot_calendar(runs, statements, stations, cities)
    readings = statements.select("station_id", "bicycle_docks_available", "bicycle_available",
                                 F.col("created_date").alias("_sdate")).join(
        cal, F.col("_sdate") == F.col("s_date"))
    st = stations.select(F.col("id").alias("_sid"), F.col("created_date").alias("_tdate"),
                         "city_code", "longitude", "latitude", F.lit(True).alias("_has_station"))
    r = readings.join(
        st, (F.col("station_id") == F.col("_sid")) & (F.col("t_date") == F.col("_tdate")),
        "left")
    ct = cities.select(F.col("id").alias("_cid"), F.col("created_date").alias("_cdate"),
                       F.lit(True).alias("_has_city"))
    r = r.join(ct, (F.col("city_code") == F.col("_cid")) & (F.col("c_date") == F.col("_cdate")),
               "left")
    reason = (F.when(F.col("_has_station").isNull(), "no_station")
              .when(~is_usable_city_code("city_code"), "bad_city_code")
              .when(F.col("_has_city").isNull(), "unknown_city")
              .otherwise("fact"))
    return r.select("run_date", "c_date", "station_id", "longitude", "latitude",
                    "bicycle_docks_available", "bicycle_available", reason.alias("reason"))


def unmatched_commune_stations(runs: DataFrame, statements: DataFrame, stations: DataFrame,
                               cities: DataFrame) -> DataFrame:
    """Per run, readings that reach no fact, by the first reason that applies.

    ``readings = facts + no_station + bad_city_code + unknown_city``.
    """
    counts = reading_outcomes(runs, statements, stations, cities).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("reason") == "no_station").alias("no_station"),
        F.count_if(F.col("reason") == "bad_city_code").alias("bad_city_code"),
        F.count_if(F.col("reason") == "unknown_city").alias("unknown_city"),
        F.count_if(F.col("reason") == "fact").alias("facts"))
    cols = ["readings", "no_station", "bad_city_code", "unknown_city", "facts"]
    return (runs.join(counts, "run_date", "left")
            .select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in cols]))


def station_empty_full_report(facts: DataFrame) -> DataFrame:
    """Per run date and city: stations read, stations with no bike, with no free dock.

    A partial aggregate over the fact table; unknown (null) counts are neither empty
    nor full.
    """
    return (facts.groupBy(F.col("created_date").alias("run_date"), "city_id")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.count_if(F.col("bicycle_available") == 0).alias("empty"),
                 F.count_if(F.col("bicycle_docks_available") == 0).alias("full")))


def city_fill_rate_daily(facts: DataFrame, dim_city: DataFrame,
                         dim_station: DataFrame) -> DataFrame:
    """Per run date and city, available bikes over capacity, as a ratio of sums.

    Only facts with a known count and a known capacity take part; the capacity is the
    latest known one.
    """
    capacity = dim_station.select(F.col("id").alias("station_id"), F.col("capacity").alias("_capacity"))
    counts = F.col("bicycle_available").isNotNull() & F.col("_capacity").isNotNull()
    sums = (facts.join(capacity, "station_id", "left")
            .groupBy(F.col("created_date").alias("run_date"), "city_id")
            .agg(F.sum(F.when(counts, F.col("bicycle_available"))).alias("bikes"),
                 F.sum(F.when(counts, F.col("_capacity"))).alias("capacity")))
    return (sums.join(dim_city.select(F.col("id").alias("city_id"), "name"), "city_id")
            .select("run_date", "city_id", "name", "bikes", "capacity",
                    F.try_divide("bikes", "capacity").alias("fill_rate")))


def city_equipment_rate(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Docks per 1,000 inhabitants of each city with stations on the latest day."""
    capacity = latest_snapshot(stations).select("id", "capacity")
    sums = (station_city_join(stations, cities).join(capacity, "id").groupBy("city_id")
            .agg(F.count("*").alias("stations"), F.sum("capacity").alias("capacity")))
    people = latest_snapshot(cities).select(F.col("id").alias("city_id"), "name", "nb_inhabitants")
    rate = F.try_divide(F.col("capacity") * 1000, F.col("nb_inhabitants")).cast("double")
    return sums.join(people, "city_id").select(
        "city_id", "name", "nb_inhabitants", "stations", "capacity", rate.alias("docks_per_1000"))


__all__ = [
    "DEFAULT_CITIES", "anchored_snapshot", "avg_bikes_by_station", "avg_by_station",
    "city_aggregate_join", "city_equipment_rate", "city_fill_rate_daily", "docks_available_by_city", "docks_available_by_city_daily",
    "latest_snapshot", "lower_city_names", "max_date", "max_snapshot_dates", "name_in_list",
    "stale_run_report", "station_aggregate_join", "station_empty_full_report", "station_city_join",
    "statement_station_join", "sum_by_city", "unmatched_commune_stations", "valid_city_code",
]

"""Star schema: two dimensions and the daily availability fact.

The fact of a run on day ``d`` joins the latest readings to the latest stations and the
latest cities, "latest" meaning the greatest snapshot day at or before ``d`` in each
table (``S``, ``T`` and ``C``).  Computing these three days for every run date first (a
small calendar) turns the whole history into plain equi-joins on (id, day), so a
backfill of any length is one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import is_usable_city_code, midnight
from velodock.operators.dedup import latest_per_key
from velodock.operators.snapshots import as_of
from velodock.tables import DIM_CITY, DIM_STATION, FACT_STATION_STATEMENT


def dim_city(cities: DataFrame) -> DataFrame:
    """Every commune ever consolidated, with the attributes of its newest snapshot."""
    return DIM_CITY.conform(latest_per_key(cities, ["id"], "created_date",
                                           ["name", "nb_inhabitants"]))


def dim_station(stations: DataFrame) -> DataFrame:
    """Every station ever consolidated, with the attributes of its newest snapshot.

    City columns and the date are not carried; statuses are kept as each feed gives them.
    """
    cols = ["code", "name", "address", "longitude", "latitude", "status", "capacity"]
    return DIM_STATION.conform(latest_per_key(stations, ["id"], "created_date", cols))


def snapshot_calendar(runs: DataFrame, statements: DataFrame, stations: DataFrame,
                      cities: DataFrame) -> DataFrame:
    """(run_date, s_date, t_date, c_date): the snapshot day each run reads per table."""
    s = as_of(runs, statements.select("created_date"), "s_date")
    t = as_of(runs, stations.select("created_date"), "t_date")
    c = as_of(runs, cities.select("created_date"), "c_date")
    return s.join(t, "run_date").join(c, "run_date")


def fact_rows(statements: DataFrame, stations: DataFrame, cities: DataFrame,
              calendar: DataFrame) -> DataFrame:
    """Fact rows of every run date in ``calendar``.

    Readings at S join stations at T on the station id; the station's commune code must
    be usable and join a city at C.  Measures come from the reading, the statement date
    becomes midnight, and ``created_date`` is the run date even when S is older.

    The calendar has one row per day; the joins are equi-joins on (id, day).  Commune
    codes are heavily skewed (a big city holds a large share of stations); the city side
    is reduced to (id, day) pairs so adaptive execution can broadcast it, and otherwise
    its skew-join handling splits the hot key.
    """
    readings = statements.join(
        calendar.select("run_date", "s_date", "t_date", "c_date"),
        F.col("created_date") == F.col("s_date"))
    st = stations.select(F.col("id").alias("_sid"), F.col("created_date").alias("_tdate"),
                         F.col("city_code"))
    joined = readings.join(
        st, (F.col("station_id") == F.col("_sid")) & (F.col("t_date") == F.col("_tdate")))
    joined = joined.where(is_usable_city_code("city_code"))
    ct = cities.select(F.col("id").alias("city_id"), F.col("created_date").alias("_cdate"))
    joined = joined.join(
        ct, (F.col("city_code") == F.col("city_id")) & (F.col("c_date") == F.col("_cdate")))
    return FACT_STATION_STATEMENT.conform(joined.select(
        "station_id", "city_id", "bicycle_docks_available", "bicycle_available",
        midnight("last_statement_date").alias("last_statement_date"),
        F.col("run_date").alias("created_date")))

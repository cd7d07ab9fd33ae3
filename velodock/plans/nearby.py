"""Questions about what lies near a station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import as_double
from velodock.operators.dedup import keep_first
from velodock.operators.nearest import nearest
from velodock.operators.snapshots import latest_snapshot
from velodock.plans.analytics import reading_outcomes
from velodock.sources.polls import REGISTRY_SOURCE
from velodock.sources.records import parsed_elements

OPEN_STATUSES = ("OPEN", "OUI")
_CENTRE_SCHEMA = "struct<code: string, centre: struct<coordinates: array<string>>>"


def nearest_alternative_station(statements: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest other open station with a bike, and the nearest with a free dock.

    One row per station and ``need`` ('bike' or 'dock'), whatever the station itself offers, from
    the latest readings and the latest station rows.  Stations without coordinates take no part.
    """
    place = latest_snapshot(stations).select(F.col("id"), "longitude", "latitude", "status")
    needs = F.explode(F.array(F.struct(F.lit("bike").alias("need"), F.col("bicycle_available").alias("n")),
                              F.struct(F.lit("dock").alias("need"), F.col("bicycle_docks_available").alias("n"))))
    offers = (latest_snapshot(statements).join(place, F.col("station_id") == F.col("id"))
              .select("id", "longitude", "latitude", "status", needs.alias("o"))
              .select("id", "longitude", "latitude", "status", "o.need", "o.n"))
    useful = offers.where(F.col("status").isin(*OPEN_STATUSES) & (F.col("n") >= 1))
    return (nearest(offers, useful, by=["need"], others=True)
            .select(F.col("id").alias("station_id"), "need", F.col("nearest_id").alias("alternative_id"), "distance_m"))


def commune_centres(landed: DataFrame) -> DataFrame:
    """``id``, ``created_date`` and centre of each landed registry's communes.

    A code's first record in the body counts; without two numbers as coordinates it gives nulls.
    """
    records = (landed.where(F.col("source") == REGISTRY_SOURCE)
               .select("created_date", F.posexplode_outer(parsed_elements("body", _CENTRE_SCHEMA)).alias("pos", "r"))
               .select("created_date", "pos", F.col("r.code").alias("id"),
                       as_double(F.get("r.centre.coordinates", F.lit(0))).alias("longitude"),
                       as_double(F.get("r.centre.coordinates", F.lit(1))).alias("latitude"))
               .where("id is not null"))
    return keep_first(records, ["id", "created_date"], ["pos"])


def recovered_facts(runs: DataFrame, statements: DataFrame, stations: DataFrame, cities: DataFrame,
                    landed: DataFrame) -> DataFrame:
    """Readings that reach no fact for want of a known commune, filed under the nearest one.

    Nearest is the commune of the run's registry day whose centre is closest to the station.
    """
    lost = (reading_outcomes(runs, statements, stations, cities)
            .where(F.col("reason").isin("bad_city_code", "unknown_city")))
    centres = cities.select("id", "created_date").join(commune_centres(landed), ["id", "created_date"])
    # Stations seldom move, so a place is looked up once per registry day, not once per run.
    spot = F.concat_ws(" ", "longitude", "latitude")
    spots = lost.select(spot.alias("id"), F.col("c_date").alias("created_date"), "longitude", "latitude").distinct()
    near = nearest(spots, centres, by=["created_date"]).select(
        F.col("id").alias("_spot"), F.col("created_date").alias("_day"), F.col("nearest_id").alias("city_id"), "distance_m")
    return (lost.join(near, (spot == F.col("_spot")) & (F.col("c_date") == F.col("_day")))
            .select("station_id", F.col("run_date").alias("created_date"), "city_id", "distance_m",
                    "bicycle_docks_available", "bicycle_available"))

"""Normalise landed bodies into the three dated snapshot tables.

Every function works on all run dates at once: a run date is a day with a landed
registry body, and each snapshot row carries its day in ``created_date``.  One run per
day in date order therefore equals one pass over all days, with no loop over dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import as_float, statement_date
from velodock.layouts import LAYOUTS
from velodock.operators.dedup import distinct_rows, keep_first
from velodock.operators.snapshots import held_on, versions
from velodock.sources.polls import REGISTRY_SOURCE
from velodock.sources.records import registry_records
from velodock.tables import (
    CONSOLIDATE_CITY,
    CONSOLIDATE_STATION,
    CONSOLIDATE_STATION_STATEMENT,
)

# Layouts whose records do not carry a commune code: the feed's city is looked up by name.
LOOKUP_LAYOUTS = [lay.name for lay in LAYOUTS if lay.city_code is None]

# Within one (station, day) the record first in array order wins; feed_id only breaks
# ties between feeds, which cannot share ids when their prefixes differ.
FIRST_IN_FILE = ("feed_id", "pos")


def run_dates(landed: DataFrame) -> DataFrame:
    """Days that have a run: those with a landed registry body (``run_date``)."""
    return (landed.where(F.col("source") == REGISTRY_SOURCE)
            .select(F.col("created_date").alias("run_date")).distinct())


def only_run_dates(df: DataFrame, runs: DataFrame, column: str = "created_date") -> DataFrame:
    """Rows whose day has a run; a day without a registry body changes nothing."""
    return df.join(runs.select(F.col("run_date").alias(column)), column, "left_semi")


def city_records(landed: DataFrame) -> DataFrame:
    """Registry records that carry a code."""
    return registry_records(landed).where(F.col("id").isNotNull())


def distinct_cities(landed: DataFrame) -> DataFrame:
    """Per registry day, records collapsed when equal in id, name and inhabitants."""
    return distinct_rows(city_records(landed),
                         ["created_date", "id", "name", "nb_inhabitants"])


def consolidate_cities(landed: DataFrame) -> DataFrame:
    """Dated city snapshot rows: one per (code, day), the first record in the array."""
    recs = city_records(landed).select("id", "created_date", "pos", "name", "nb_inhabitants")
    return CONSOLIDATE_CITY.conform(keep_first(recs, ["id", "created_date"], ["pos"]))


def city_name_map(cities: DataFrame) -> DataFrame:
    """One code per exact name: newest snapshot first, then the greatest code."""
    return (cities.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.max_by("id", F.struct("created_date", "id")).alias("city_code")))


def city_code_lookup(cities: DataFrame, bodies: DataFrame) -> DataFrame:
    """Commune code of each fixed-city feed's city on each day it landed a body.

    The name map is evaluated as of each day: only city snapshots dated at or before
    the day count.  Matching is exact (case, accents, spaces).  Without a match the code
    is the feed's id prefix.  Only the names that feeds have are followed through the
    registry, and each one's history is first reduced to the periods in which it meant one code,
    so a day matches one row however long the history is.
    """
    need = (bodies.where(F.col("layout").isin(LOOKUP_LAYOUTS))
            .select("feed_id", F.col("created_date").alias("run_date"),
                    F.col("feed_city_name").alias("city_name"), "id_prefix")
            .distinct())
    names = need.select(F.col("city_name").alias("name")).distinct()
    codes = (cities.join(names, "name", "left_semi").groupBy("name", "created_date")
             .agg(F.max("id").alias("_code")))
    periods = versions(codes, "name", ["_code"])
    return (need.join(periods, (F.col("city_name") == F.col("name")) & held_on("run_date"), "left")
            .select("feed_id", "run_date", "city_name",
                    F.coalesce("_code", "id_prefix").alias("city_code")))


def station_rows(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Canonical station rows before deduplication.

    Only bodies carrying every required station field and records with a code count.
    """
    r = records.where((F.size("missing_station") == 0) & F.col("code").isNotNull())
    lk = lookup.select("feed_id", F.col("run_date").alias("created_date"),
                       F.col("city_code").alias("_lookup_code"))
    r = r.join(lk, ["feed_id", "created_date"], "left")
    city_code = F.when(F.col("layout").isin(LOOKUP_LAYOUTS), F.col("_lookup_code")) \
        .otherwise(F.col("record_city_code"))
    return r.select(
        F.col("station_id").alias("id"), "code", "name", "city_name",
        city_code.alias("city_code"), "address",
        as_float("longitude").alias("longitude"), as_float("latitude").alias("latitude"),
        "status", "created_date", "capacity", "feed_id", "pos")


def first_stations(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicated station rows with the ``feed_id`` and ``pos`` they came from."""
    return keep_first(station_rows(records, lookup), ["id", "created_date"], FIRST_IN_FILE)


def consolidate_stations(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Dated station snapshot rows: one per (station id, day), first record wins."""
    return CONSOLIDATE_STATION.conform(first_stations(records, lookup))


def statement_rows(records: DataFrame) -> DataFrame:
    """Availability readings before deduplication (bodies with every reading field)."""
    r = records.where((F.size("missing_reading") == 0) & F.col("code").isNotNull())
    return r.select(
        "station_id", F.col("docks").alias("bicycle_docks_available"),
        F.col("bikes").alias("bicycle_available"),
        statement_date("time_text").alias("last_statement_date"),
        "created_date", "feed_id", "pos")


def first_statements(records: DataFrame) -> DataFrame:
    """Deduplicated reading rows with the ``feed_id`` and ``pos`` they came from."""
    return keep_first(statement_rows(records), ["station_id", "created_date"], FIRST_IN_FILE)


def consolidate_statements(records: DataFrame) -> DataFrame:
    """Dated reading rows: one per (station id, day), first record wins."""
    return CONSOLIDATE_STATION_STATEMENT.conform(first_statements(records))

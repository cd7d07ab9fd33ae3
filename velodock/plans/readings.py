"""Intraday history of availability readings, and what it tells about stations.

The warehouse keeps one fetch per feed and day; here every good fetch contributes, so each
station has its readings through the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.sources.landing import GOOD, poll_kind
from velodock.sources.polls import FEED_SOURCE, FetchLogs
from velodock.sources.records import station_bodies, station_records

LOCAL_ZONE = "Europe/Paris"
_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
_USUAL_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"


def moment_utc(text: Column) -> Column:
    """The UTC wall-clock time of an ISO time with an offset; null for anything else.

    Times to the second in the usual format are cut at fixed places, which takes less time.
    """
    part = lambda n: F.regexp_extract(text, _TIME, n)
    local = F.concat_ws(" ", part(1), F.replace(part(2), F.lit(","), F.lit("."))).try_cast("timestamp_ntz")
    zone = part(3)
    minutes = F.when(F.upper(zone) == "Z", 0).otherwise(
        F.concat(F.substring(zone, 1, 1), F.lit("1")).try_cast("int")
        * (F.substring(zone, 2, 2).try_cast("int") * 60
           + F.coalesce(F.right(F.substring(zone, 4, 3), F.lit(2)).try_cast("int"), F.lit(0))))
    cut = lambda start, length: F.substring(text, start, length)
    offset = F.concat(cut(20, 1), F.lit("1")).cast("int") * (cut(21, 2).cast("int") * 60 + cut(24, 2).cast("int"))
    return (F.when(text.rlike(_USUAL_TIME), cut(1, 19).try_cast("timestamp_ntz") - F.make_dt_interval(mins=offset))
            .when(text.rlike(_TIME), local - F.make_dt_interval(mins=minutes)))


def good_bodies(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every good fetch of a known feed, parsed, with its missing reading fields."""
    good = (polls.where((F.col("source") == FEED_SOURCE) & (poll_kind() == GOOD))
            .withColumnRenamed("run_date", "created_date"))
    return station_bodies(good, feeds)


def reading_bodies(logs: FetchLogs) -> DataFrame:
    """The good fetches of ``logs``, as :func:`good_bodies` gives them."""
    return good_bodies(logs.polls(), logs.feeds)


def reading_rows(bodies: DataFrame) -> DataFrame:
    """Every record with its moment of reading, ``read_at``, from :func:`reading_bodies`.

    A body that lacks a reading field is skipped: it gives one row, without a record, that lists the
    fields in ``missing_reading``.  The choice is made on the parsed records, since a filter on the
    bodies would parse them a second time.
    """
    usable = bodies.withColumn("recs", F.when(F.size("missing_reading") == 0, F.col("recs")))
    return (station_records(usable, carry=("fetched_at",), keep_empty=True)
            .select("feed_id", "poll_id", "fetched_at", "missing_reading", "pos", "station_id", "name", "status",
                    "bikes", "docks", moment_utc(F.col("time_text")).alias("read_at")))


def skipped_bodies(rows: DataFrame) -> DataFrame:
    """The fetches among :func:`reading_rows` that lack a reading field, with those fields."""
    return rows.where(F.size("missing_reading") > 0).select("feed_id", "poll_id", "missing_reading").distinct()


def timed_records(rows: DataFrame) -> DataFrame:
    """The records among :func:`reading_rows` that have a code and a moment of reading."""
    return rows.where("station_id is not null and read_at is not null")


def reading_history(rows: DataFrame) -> DataFrame:
    """One row per station and moment of reading, from :func:`reading_rows`.

    Among records of one station and moment the latest fetch wins, then the greatest fetch id, then
    the first record in the body; the choice is a partial aggregate, so copies collapse before the
    shuffle.
    """
    newest = F.struct("fetched_at", "poll_id", -F.col("pos"))
    return (timed_records(rows).groupBy("station_id", "read_at")
            .agg(F.max_by(F.struct("bikes", "docks"), newest).alias("r"))
            .select("station_id", "read_at", F.col("r.bikes").alias("bicycle_available"),
                    F.col("r.docks").alias("bicycle_docks_available")))


def station_board(bodies: DataFrame) -> DataFrame:
    """Each station's newest reading, with the name and status its record gives.

    One row per station, from a single aggregate whose result does not depend on the order of
    fetches or on copies.  Over a stream, that row is all the state there is of a station.
    """
    newest = F.struct("read_at", "fetched_at", "poll_id", -F.col("pos"))
    return (timed_records(reading_rows(bodies)).groupBy("station_id")
            .agg(F.max_by(F.struct("name", "status", F.col("bikes").alias("bicycle_available"),
                                   F.col("docks").alias("bicycle_docks_available"), "read_at"), newest).alias("r"))
            .select("station_id", "r.*"))


def station_outages(readings: DataFrame) -> DataFrame:
    """Spells in which a station had no bike, or no free dock, with their length.

    A spell runs from its first reading to the next one with a count above 0; it is open
    while there is none.  Readings without a count are passed over.
    """
    kinds = readings.select("station_id", "read_at", F.explode(F.array(
        F.struct(F.lit("no_bike").alias("kind"), F.col("bicycle_available").alias("n")),
        F.struct(F.lit("no_dock").alias("kind"), F.col("bicycle_docks_available").alias("n"))))
        .alias("k")).select("station_id", "read_at", "k.kind", "k.n").where("n is not null")
    in_order = Window.partitionBy("station_id", "kind").orderBy("read_at")
    spells = (kinds.withColumn("spell", F.count_if(F.col("n") > 0).over(in_order))
              .withColumn("next", F.lead("read_at").over(in_order)).where("n <= 0"))
    ended = F.max_by("next", "read_at")
    return (spells.groupBy("station_id", "kind", "spell")
            .agg(F.min("read_at").alias("started_at"), ended.alias("ended_at"),
                 F.count("*").alias("readings"))
            .select("station_id", "kind", "started_at", "ended_at", "readings",
                    (F.timestamp_diff("MICROSECOND", "started_at", "ended_at") / 60e6).alias("minutes")))


def station_hourly_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per station, weekend or not, and local hour: mean counts and chances of a bike or dock."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("read_at"))
    chance = lambda c: F.avg((F.col(c) >= 1).cast("int"))
    return (readings.withColumn("local", local)
            .groupBy("station_id", F.dayofweek("local").isin(1, 7).alias("weekend"),
                     F.hour("local").alias("hour"))
            .agg(F.count("*").alias("readings"), F.avg("bicycle_available").alias("avg_bikes"),
                 F.avg("bicycle_docks_available").alias("avg_docks"),
                 chance("bicycle_available").alias("bike_chance"),
                 chance("bicycle_docks_available").alias("dock_chance")))


def station_turnover_daily(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Bikes taken from and returned to each station per local day, at the least.

    A change is the difference to the station's reading before, however long ago, and belongs to
    the day of the later one.  Readings without a count are passed over; bikes that came and went
    between two readings stay unseen.
    """
    before = F.lag("bicycle_available").over(Window.partitionBy("station_id").orderBy("read_at"))
    change = F.col("bicycle_available").cast("bigint") - before
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("read_at")))
    return (readings.where("bicycle_available is not null")
            .select("station_id", day.alias("day"), change.alias("change")).where("change is not null")
            .groupBy("station_id", "day")
            .agg(F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
                 F.sum(F.greatest("change", F.lit(0))).alias("returned"), F.count("*").alias("changes")))

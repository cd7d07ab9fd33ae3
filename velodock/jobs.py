"""Ready-to-run jobs over a folder of fetch logs.

Each public function takes ``(spark, source_dir)``, where ``source_dir`` holds the
``feeds``, ``feed_polls`` and ``registry_polls`` Parquet tables, and returns a DataFrame.
Jobs about fetches and about landed bodies compute from the logs directly.  Jobs about the
six tables need a built warehouse: they make one in a new folder under the shared working
folder (``spark.checkpoint.dir``) and use it again as long as the session lasts and the logs
hold the same fetches.  To run them over a warehouse of your own, call the functions of
``velodock.plans`` with its tables.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.catalog import declare_tables, describe_tables, fill_tables
from velodock.functions import date_label, midnight, statement_date
from velodock.operators.checks import duplicate_keys, null_counts, orphans
from velodock.operators.dedup import keep_first
from velodock.operators import snapshots as S
from velodock.plans import analytics as A
from velodock.plans import consolidate as C
from velodock.plans.backfill import backfill
from velodock.plans.daily import daily_refresh as run_daily_refresh
from velodock.plans.rerun import history_before, same_day_rerun as run_same_day_rerun
from velodock.plans import nearby as N
from velodock.plans import readings as R
from velodock.session import new_work_dir, stored
from velodock.sources.http import REGISTRY_URL, fetch_feeds
from velodock.sources.landing import (
    GOOD,
    classify_polls,
    landed_bodies,
    read_landing,
    winning_polls,
    write_landing,
)
from velodock.sources.polls import REGISTRY_SOURCE, FetchLogs, manifest, read_fetch_logs
from velodock.sources.records import station_bodies, station_records
from velodock.tables import ALL_TABLES, CONSOLIDATE_STATION, FACT_STATION_STATEMENT
from velodock.warehouse import Warehouse

_LOCK = threading.Lock()
_BUILT: dict[tuple, Warehouse] = {}


def logs(spark: SparkSession, source_dir: str) -> FetchLogs:
    return read_fetch_logs(spark, source_dir)


def _content(lg: FetchLogs) -> tuple:
    """What the logs hold: a digest of the manifest and of all fetches but their bodies.

    Fetches equal in ``poll_id`` are copies, so their ids and times tell the bodies apart.
    """
    def digest(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"))

    polls = lg.polls().drop("body")
    return tuple(tuple(r) for r in digest(lg.feeds).unionAll(digest(polls)).collect())


def _once(spark: SparkSession, source_dir: str, kind: tuple, build) -> Warehouse:
    """A warehouse built by ``build(logs, warehouse)`` at most once per session and content."""
    lg = logs(spark, source_dir)
    key = (spark.sparkContext.applicationId, id(spark), source_dir, _content(lg), *kind)
    with _LOCK:
        if key not in _BUILT:
            warehouse = Warehouse(spark, new_work_dir(spark, kind[0]))
            build(lg, warehouse)
            _BUILT[key] = warehouse
        return _BUILT[key]


def built_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after a backfill of all logs in ``source_dir``."""
    return _once(spark, source_dir, ("warehouse",), lambda lg, wh: backfill(spark, lg, wh))


def _tables(spark, source_dir) -> dict[str, DataFrame]:
    return built_warehouse(spark, source_dir).tables()


def _landed(spark, source_dir) -> DataFrame:
    return landed_bodies(logs(spark, source_dir).polls())


def _runs(spark, source_dir) -> DataFrame:
    return C.run_dates(winning_polls(logs(spark, source_dir).polls()))


def _bodies(spark, source_dir) -> DataFrame:
    return station_bodies(_landed(spark, source_dir), logs(spark, source_dir).feeds)


def _records(spark, source_dir) -> DataFrame:
    """Records of every landed station body (all days, no cutoff)."""
    return station_records(_bodies(spark, source_dir))


def _run_bodies(spark, source_dir) -> DataFrame:
    """Landed station bodies of run dates."""
    return C.only_run_dates(_bodies(spark, source_dir), _runs(spark, source_dir))


def _run_records(spark, source_dir) -> DataFrame:
    """Records of landed station bodies on run dates."""
    return station_records(_run_bodies(spark, source_dir))


def last_run_date(spark: SparkSession, source_dir: str) -> dt.date:
    """Greatest run date with a good registry fetch (the default date of daily jobs)."""
    return _runs(spark, source_dir).agg(F.max("run_date")).first()[0]


# ----------------------------------------------------------------------------- landing

def feed_source(spark: SparkSession, source_dir: str, registry_url: str | None = REGISTRY_URL,
                timeout: float = 10.0) -> DataFrame:
    """Fetch every manifest feed's export and the commune registry over HTTP."""
    return fetch_feeds(logs(spark, source_dir).feeds, registry_url, timeout)


def raw_landing(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Land one verbatim body per feed and day (registry: null feed_id) and read it back.

    ``cutoff`` ignores fetches landed after it.
    """
    path = new_work_dir(spark, "landing")
    write_landing(landed_bodies(logs(spark, source_dir).polls(), cutoff), path)
    return read_landing(spark, path).select("feed_id", "created_date", "poll_id", "body")


def date_partition_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folder label (yyyy-MM-dd) of each landed body's day."""
    return winning_polls(logs(spark, source_dir).polls()).select(
        "feed_id", "created_date", date_label("created_date").alias("label"))


def invalid_body_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct fetch that cannot be landed, with the reason."""
    polls = classify_polls(logs(spark, source_dir).polls())
    return polls.where(F.col("kind") != "good").select(
        "source", "poll_id", "feed_id", "run_date", "http_status", "kind")


def feed_fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed (null: registry) and run date: attempts, good and failed fetches, and the
    fetch that lands."""
    good = F.col("kind") == GOOD
    return (classify_polls(logs(spark, source_dir).polls())
            .groupBy("source", "feed_id", "run_date")
            .agg(F.count("*").alias("attempts"), F.count_if(good).alias("good"),
                 F.count_if(~good).alias("failed"),
                 F.max(F.when(good, F.struct("fetched_at", "poll_id"))).alias("w"))
            .select("feed_id", "run_date", "attempts", "good", "failed",
                    F.col("w.poll_id").alias("landed_poll_id")))


def missing_feed_skip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run date of the logged span, each feed and the registry with no landed body.

    Each manifest feed generates its expected days with ``sequence`` (no join), and a
    left anti join against the landed bodies keeps the gaps.  Registry rows have a null
    ``feed_id`` and match null-safely.
    """
    lg = logs(spark, source_dir)
    polls = lg.polls()
    first = polls.agg(F.min("run_date")).scalar()
    last = polls.agg(F.max("run_date")).scalar()
    expected = lg.feeds.select(
        F.explode(F.sequence(first, last)).alias("run_date"), "feed_id",
        F.lit("feed").alias("reason"))
    expected = expected.unionByName(
        polls.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).select(
            F.explode(F.sequence("a", "b")).alias("run_date"),
            F.lit(None).cast("bigint").alias("feed_id"), F.lit("registry").alias("reason")))
    landed = winning_polls(polls).select(
        F.col("created_date").alias("_day"), F.col("feed_id").alias("_feed"))
    cond = (F.col("run_date") == F.col("_day")) & F.col("feed_id").eqNullSafe(F.col("_feed"))
    return expected.join(landed, cond, "left_anti").select("run_date", "feed_id", "reason")


def feed_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed (null: registry) and run date, how late the landed body reached landing.

    ``delay_seconds`` is ``landed_at - fetched_at`` of the landed fetch; days whose body
    arrived long after the fetch are the ones a daily run can miss.
    """
    landed = (classify_polls(logs(spark, source_dir).polls()).where(F.col("kind") == GOOD)
              .groupBy("source", "feed_id", "run_date")
              .agg(F.max(F.struct("fetched_at", "poll_id", "landed_at")).alias("w"))
              .select("feed_id", "run_date", "w.poll_id", "w.fetched_at", "w.landed_at"))
    # Difference of wall-clock times without a zone: no session time zone is involved.
    delay = F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at"))
    return landed.withColumn("delay_seconds", delay.cast("bigint"))


# ----------------------------------------------------------------------------- records

def raw_json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every element of every landed station body: position and top-level key count."""
    return _records(spark, source_dir).select("feed_id", "created_date", "pos", "n_fields")


def required_field_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed station body and target, the required fields no record carries."""
    bodies = _bodies(spark, source_dir)
    stations = bodies.select("feed_id", "created_date", F.lit("stations").alias("target"),
                             F.col("missing_station").alias("missing"))
    readings = bodies.select("feed_id", "created_date", F.lit("readings").alias("target"),
                             F.col("missing_reading").alias("missing"))
    return stations.unionByName(readings).where(F.size("missing") > 0)


def null_code_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed station body: records, and records dropped for want of a code."""
    return (_records(spark, source_dir).groupBy("feed_id", "created_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("code").isNull()).alias("dropped")))


def flatten_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of every record lifted into flat longitude and latitude columns."""
    return _records(spark, source_dir).select(
        "feed_id", "created_date", "pos", "longitude", "latitude")


def select_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each layout's source fields mapped to canonical code, name and status."""
    return _records(spark, source_dir).select(
        "feed_id", "created_date", "pos", "code", "name", "status")


def constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-feed literal city name (fixed-city feeds) and null address (commune feeds)."""
    return _records(spark, source_dir).select(
        "feed_id", "created_date", "pos", "city_name", "address")


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and coordinates cast to table types; ``bad`` counts failed conversions."""
    from velodock.functions import failed_conversion
    r = _records(spark, source_dir)
    bad = (failed_conversion("capacity_text", F.col("capacity"))
           + failed_conversion("docks_text", F.col("docks"))
           + failed_conversion("bikes_text", F.col("bikes"))
           + failed_conversion("lon_text", F.col("longitude"))
           + failed_conversion("lat_text", F.col("latitude")))
    return r.select("feed_id", "created_date", "pos", "capacity", "docks", "bikes",
                    F.col("longitude").cast("float").alias("longitude"),
                    F.col("latitude").cast("float").alias("latitude"),
                    bad.cast("int").alias("bad"))


def station_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Namespaced station id of every record (null when the code is null)."""
    return _records(spark, source_dir).select(
        "feed_id", "created_date", "pos", "code", "station_id")


def union_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag union of all feeds' records per day, before deduplication."""
    return _records(spark, source_dir).select(
        "created_date", "feed_id", "pos", "layout", "station_id")


def statement_date_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading time text to the statement date and its midnight timestamp."""
    r = _records(spark, source_dir)
    d = statement_date("time_text")
    return r.select("feed_id", "created_date", "pos", "time_text",
                    d.alias("statement_date"), midnight(d).alias("statement_ts"))


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each (station, run date), the feed and array position of the record kept."""
    r = _run_records(spark, source_dir).where(F.col("station_id").isNotNull())
    return keep_first(r.select("station_id", "created_date", "feed_id", "pos"),
                      ["station_id", "created_date"], C.FIRST_IN_FILE)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys mapped from landed bodies more than once, before keep-first resolves them."""
    landed = _landed(spark, source_dir)
    r = _run_records(spark, source_dir).where(F.col("station_id").isNotNull())
    st = r.where(F.size("missing_station") == 0).select(
        F.lit("consolidate_station").alias("table_name"), F.col("station_id").alias("id"),
        "created_date")
    rd = r.where(F.size("missing_reading") == 0).select(
        F.lit("consolidate_station_statement").alias("table_name"),
        F.col("station_id").alias("id"), "created_date")
    ct = C.city_records(landed).select(F.lit("consolidate_city").alias("table_name"),
                                        "id", "created_date")
    return duplicate_keys(st.unionByName(rd).unionByName(ct),
                          ["table_name", "id", "created_date"])


# ----------------------------------------------------------------------------- snapshots

def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registry day, commune records equal in every projected column collapse."""
    return C.distinct_cities(_landed(spark, source_dir)).select(
        "created_date", "id", "name", "nb_inhabitants")


def consolidate_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["consolidate_city"]


def consolidate_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["consolidate_station"]


def consolidate_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["consolidate_station_statement"]


def run_date_stamp(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """City snapshot rows that the run of ``run_date`` (default: the last) writes.

    They carry that date, whatever the clock or the session time zone says.
    """
    day = run_date or last_run_date(spark, source_dir)
    polls = logs(spark, source_dir).polls().where(
        (F.col("source") == REGISTRY_SOURCE) & (F.col("run_date") == F.lit(str(day)).cast("date")))
    return C.consolidate_cities(landed_bodies(polls))


def station_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every station's past attributes with the days from and to which they held."""
    values = ["code", "name", "city_name", "city_code", "address", "longitude", "latitude",
              "status", "capacity"]
    return S.versions(_tables(spark, source_dir)["consolidate_station"], "id", values).select(
        "id", "valid_from", "valid_to", *values)


def _layout_stations(spark, source_dir, layout: str) -> DataFrame:
    """Station snapshot rows of the feeds of one layout; ids alone don't tell the feed."""
    cities = _tables(spark, source_dir)["consolidate_city"]
    bodies = _run_bodies(spark, source_dir)
    stations = C.first_stations(station_records(bodies), C.city_code_lookup(cities, bodies))
    feeds = logs(spark, source_dir).feeds.where(F.col("layout") == layout)
    return CONSOLIDATE_STATION.conform(stations.join(feeds, "feed_id", "left_semi"))


def stations_commune_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station snapshot rows of feeds whose records name their commune."""
    return _layout_stations(spark, source_dir, "commune_rows")


def stations_city_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station snapshot rows of feeds that serve one configured city."""
    return _layout_stations(spark, source_dir, "city_fixed")


def city_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.city_name_map(_tables(spark, source_dir)["consolidate_city"])


def city_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commune code of each fixed-city feed's city per run date (prefix if unmatched)."""
    cities = _tables(spark, source_dir)["consolidate_city"]
    lg = logs(spark, source_dir)
    landed = winning_polls(lg.polls()).checkpoint()  # a row per feed and day; no body is needed
    days = C.only_run_dates(landed.join(manifest(lg.feeds), "feed_id"), C.run_dates(landed))
    return C.city_code_lookup(cities, days)


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["dim_city"]


def dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir)["dim_station"]


def backfill_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole span at once; returns the final fact table."""
    return _tables(spark, source_dir)["fact_station_statement"]


def fact_station_statement(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Facts written by the run of ``run_date`` (default: the last run date)."""
    day = run_date or last_run_date(spark, source_dir)
    facts = _tables(spark, source_dir)["fact_station_statement"]
    return facts.where(F.col("created_date") == F.lit(day))


def column_default(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Facts of a run written without their date, which the run date then fills."""
    day = run_date or last_run_date(spark, source_dir)
    facts = fact_station_statement(spark, source_dir, day).drop("created_date")
    return FACT_STATION_STATEMENT.conform(facts, defaults={"created_date": F.lit(day)})


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station snapshot rows at the table's single greatest day."""
    return S.latest_snapshot(_tables(spark, source_dir)["consolidate_station"])


def anchored_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts dated on the latest station snapshot day."""
    t = _tables(spark, source_dir)
    return S.anchored_snapshot(t["fact_station_statement"], t["consolidate_station"])


def valid_city_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.valid_city_code(_tables(spark, source_dir)["consolidate_station"])


def statement_station_join(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.statement_station_join(t["consolidate_station_statement"], t["consolidate_station"])


def station_city_join(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.station_city_join(t["consolidate_station"], t["consolidate_city"])


def max_snapshot_date(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.max_snapshot_dates(t["consolidate_city"], t["consolidate_station"],
                                t["consolidate_station_statement"])


# ----------------------------------------------------------------------------- analytics

def sum_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.sum_by_city(S.anchored_snapshot(t["fact_station_statement"], t["consolidate_station"]))


def city_aggregate_join(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.city_aggregate_join(t["fact_station_statement"], t["dim_city"],
                                 t["consolidate_station"])


def docks_available_by_city(spark: SparkSession, source_dir: str,
                            names=A.DEFAULT_CITIES) -> DataFrame:
    """Free docks per listed city on the latest station snapshot day."""
    t = _tables(spark, source_dir)
    return A.docks_available_by_city(t["fact_station_statement"], t["dim_city"],
                                     t["consolidate_station"], names)


def docks_available_by_city_daily(spark: SparkSession, source_dir: str,
                                  names=A.DEFAULT_CITIES) -> DataFrame:
    t = _tables(spark, source_dir)
    runs = _runs(spark, source_dir)
    return A.docks_available_by_city_daily(t["fact_station_statement"], t["consolidate_city"],
                                           t["consolidate_station"], runs, names)


def city_fill_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How full the stations of each city were on each run date."""
    t = _tables(spark, source_dir)
    return A.city_fill_rate_daily(t["fact_station_statement"], t["dim_city"], t["dim_station"])


def city_equipment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bike docks per 1,000 inhabitants of each city."""
    t = _tables(spark, source_dir)
    return A.city_equipment_rate(t["consolidate_station"], t["consolidate_city"])


def reading_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every reading of every good fetch to a table and read it back.

    Beside it, ``skipped_bodies`` lists the fetches that lack a reading field.
    """
    root = new_work_dir(spark, "readings")
    rows = R.reading_rows(R.reading_bodies(logs(spark, source_dir))).drop("name", "status")
    rows = stored(rows, "records")  # the bodies are parsed once for both tables
    R.reading_history(rows).write.parquet(f"{root}/reading_history")
    R.skipped_bodies(rows).write.parquet(f"{root}/skipped_bodies")
    return spark.read.parquet(f"{root}/reading_history")


def station_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spells in which a station had no bike or no free dock."""
    return R.station_outages(reading_history(spark, source_dir))


def station_turnover_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station per day, as far as readings show."""
    return R.station_turnover_daily(reading_history(spark, source_dir))


def station_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each station has a bike or a free dock at a given hour."""
    return R.station_hourly_profile(reading_history(spark, source_dir))


def station_empty_full_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run date and city: stations read, empty (no bike) and full (no free dock)."""
    return A.station_empty_full_report(_tables(spark, source_dir)["fact_station_statement"])


def avg_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.avg_by_station(_tables(spark, source_dir)["fact_station_statement"])


def station_aggregate_join(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return A.station_aggregate_join(t["fact_station_statement"], t["dim_station"])


def avg_bikes_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean available bikes per station over all history, with its name, code, address."""
    t = _tables(spark, source_dir)
    return A.avg_bikes_by_station(t["fact_station_statement"], t["dim_station"])


def name_in_list(spark: SparkSession, source_dir: str, names=A.DEFAULT_CITIES) -> DataFrame:
    return A.name_in_list(_tables(spark, source_dir)["dim_city"], names)


def lower_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.lower_city_names(_tables(spark, source_dir)["dim_city"])


def stale_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    runs = _runs(spark, source_dir)
    return A.stale_run_report(runs, t["consolidate_station"], t["consolidate_station_statement"])


def unmatched_commune_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    runs = _runs(spark, source_dir)
    return A.unmatched_commune_stations(runs, t["consolidate_station_statement"],
                                        t["consolidate_station"], t["consolidate_city"])


def nearest_alternative_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest other station with a bike, and with a free dock, from every station."""
    t = _tables(spark, source_dir)
    return N.nearest_alternative_station(t["consolidate_station_statement"], t["consolidate_station"])


def recovered_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings lost for want of a known commune, filed under the nearest one."""
    wh = built_warehouse(spark, source_dir)
    t = wh.tables()
    return N.recovered_facts(_runs(spark, source_dir), t["consolidate_station_statement"],
                             t["consolidate_station"], t["consolidate_city"],
                             read_landing(spark, wh.landing_path, source=REGISTRY_SOURCE))


# ----------------------------------------------------------------------------- checks

def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in every required column of the six stored tables (all zero when sound)."""
    t = _tables(spark, source_dir)
    out = None
    for spec in ALL_TABLES:
        df = null_counts(t[spec.name], spec.name, spec.required)
        out = df if out is None else out.unionByName(df)
    return out


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose station or city is missing from the dimensions (empty when sound)."""
    t = _tables(spark, source_dir)
    facts = t["fact_station_statement"].select("station_id", "city_id", "created_date")
    st = orphans(facts, t["dim_station"], "station_id", "id").withColumn("missing", F.lit("station"))
    ct = orphans(facts, t["dim_city"], "city_id", "id").withColumn("missing", F.lit("city"))
    return st.unionByName(ct)


def table_scan(spark: SparkSession, source_dir: str,
               sql: str = "SELECT * FROM fact_station_statement") -> DataFrame:
    """Register the stored tables as views and run ad hoc SQL over them."""
    built_warehouse(spark, source_dir).register_views()
    return spark.sql(sql)


def create_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Declare the six tables in the catalog, fill them, and declare them again without loss.

    ``database`` names where to; by default it is a new one with files in the shared folder.
    """
    folder = new_work_dir(spark, "tables")
    database = database or folder.rpartition("/")[2].replace("-", "_")
    declare_tables(spark, database, folder)
    fill_tables(built_warehouse(spark, source_dir), database)
    declare_tables(spark, database, folder)
    return describe_tables(spark, database)


# ----------------------------------------------------------------------------- runs

def daily_refresh(spark: SparkSession, source_dir: str, run_date=None, cutoff=None) -> DataFrame:
    """Backfill the days before ``run_date`` into a new warehouse, then run that day."""
    lg = logs(spark, source_dir)
    day = run_date or last_run_date(spark, source_dir)
    wh = Warehouse(spark, new_work_dir(spark, "daily"))
    backfill(spark, history_before(lg, day), wh)
    return run_daily_refresh(spark, lg, wh, day, cutoff)


def _rerun_date(spark: SparkSession, source_dir: str) -> dt.date:
    """The last run date whose registry had landed by noon, so that both runs load it."""
    noon = F.col("run_date").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    polls = logs(spark, source_dir).polls().where(
        (F.col("source") == REGISTRY_SOURCE) & (F.col("landed_at") <= noon))
    return C.run_dates(winning_polls(polls)).agg(F.max("run_date")).first()[0]


def _rerun(spark, source_dir, run_date, first_cutoff, second_cutoff) -> tuple:
    """Warehouse after a day run twice, built once per session and parameters."""
    day = run_date or _rerun_date(spark, source_dir) or last_run_date(spark, source_dir)
    first = first_cutoff or dt.datetime.combine(day, dt.time(12, 0))
    warehouse = _once(
        spark, source_dir, ("rerun", str(day), str(first), str(second_cutoff)),
        lambda lg, wh: run_same_day_rerun(spark, lg, wh, day, first, second_cutoff))
    return warehouse, day


def same_day_rerun(spark: SparkSession, source_dir: str, run_date=None, first_cutoff=None,
                   second_cutoff=None) -> DataFrame:
    """Facts of a day run twice (default: at noon, and with all that landed later)."""
    wh, day = _rerun(spark, source_dir, run_date, first_cutoff, second_cutoff)
    return wh.read("fact_station_statement").where(F.col("created_date") == F.lit(day))


def upsert_by_key(spark: SparkSession, source_dir: str, run_date=None, first_cutoff=None,
                  second_cutoff=None) -> DataFrame:
    """Reading snapshot rows of a day run twice: the second run's rows win by key."""
    wh, day = _rerun(spark, source_dir, run_date, first_cutoff, second_cutoff)
    return wh.read("consolidate_station_statement").where(F.col("created_date") == F.lit(day))


def scoped_replace(spark: SparkSession, source_dir: str, run_date=None, first_cutoff=None,
                   second_cutoff=None) -> DataFrame:
    """Station snapshot rows of a day run twice, with the scoped delete applied."""
    wh, day = _rerun(spark, source_dir, run_date, first_cutoff, second_cutoff)
    return wh.read("consolidate_station").where(F.col("created_date") == F.lit(day))


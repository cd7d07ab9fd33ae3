"""Parse landed bodies into records.

Each landed body is one row holding one JSON array, read in one pass into structs whose leaves
are all text.  Only bodies that need a closer look are split into the JSON text of their
elements (``from_json`` with ``array<string>`` keeps it) and read element by element: those with
an element that is no object, a code with a point, or a field without a value in any record.
Field presence is computed per body with higher-order functions *before* exploding, so the field
checks cost no shuffle and no join: every record of a body stays on the row that carried it.

Array positions come from ``posexplode`` and are 0-based; they define "first in file".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.functions import as_count, as_double, station_key
from velodock.layouts import LAYOUTS, by_layout, record_schema
from velodock.sources.polls import FEED_SOURCE, REGISTRY_SOURCE, manifest

COMMUNE_SCHEMA = "struct<code: string, nom: string, population: string>"
COORD_SCHEMA = "struct<lon: string, lat: string>"

# Columns of the records that only audits of the source text read; tables are built without them.
AUDIT_COLUMNS = ("n_fields", "lon_text", "lat_text", "capacity_text", "docks_text", "bikes_text")


def parsed_elements(body: str, schema: str):
    """The elements of a JSON array, each parsed once whatever is read of it later."""
    return F.transform(F.from_json(body, "array<string>"), lambda el: F.from_json(el, schema))


def _field_names(text):
    """Distinct top-level field names of a JSON object; null for anything else."""
    return F.array_distinct(F.json_object_keys(text))


def _missing(required):
    """Sorted required field names absent from every record of a body.

    A body without ``texts`` has a value for each top-level field of its layout.
    """
    checks = []
    for f in sorted(required):
        if "." in f:
            obj, key = f.split(".", 1)
            seen = F.exists("recs", lambda r: F.coalesce(
                F.array_contains(F.json_object_keys(r[obj]), key), F.lit(False)))
        else:
            seen = F.col("texts").isNull() | F.array_contains("_names", f)
        checks.append(F.when(~seen, F.lit(f)))
    return F.array_compact(F.array(*checks))


def _plain(lay):
    """Whether one pass tells all about a body of this layout, see the module's description."""
    fields = sorted({f for f in lay.station_fields + lay.reading_fields if "." not in f})
    plain = ~F.exists("_all", lambda r: r.isNull() | F.coalesce(F.contains(r[lay.code], F.lit(".")), F.lit(False)))
    for f in fields:
        plain = plain & F.exists("_all", lambda r: r[f].isNotNull())
    return plain


def _record(text):
    """One element's record; a code that is a JSON number with a zero fraction loses it, text doesn't."""
    record = F.from_json(text, record_schema())
    for lay in LAYOUTS:
        code = F.from_json(text, record_schema())[lay.code]
        number = F.from_json(text, f"struct<{lay.code}: double>")[lay.code]
        record = record.withField(lay.code, F.when(
            code.rlike(r"^-?[0-9]+\.0+$") & number.isNotNull(), F.substring_index(code, ".", 1)).otherwise(code))
    return record


def station_bodies(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landed station-feed bodies with the manifest attached and their records parsed.

    Adds ``recs`` (array of records as text), ``field_counts`` (their numbers of fields),
    ``missing_station`` and ``missing_reading`` (sorted lists of required fields that no record
    carries).  Bodies of feeds absent from the manifest or of unknown layout are dropped.
    """
    bodies = (landed.where(F.col("source") == FEED_SOURCE)
              .join(manifest(feeds), "feed_id", "inner")
              .where(F.col("layout").isin([lay.name for lay in LAYOUTS])))
    layout = F.col("layout")
    plain = F.coalesce(by_layout(layout, _plain), F.lit(False))
    return (bodies.withColumn("_all", F.from_json("body", f"array<{record_schema()}>"))
            .withColumn("texts", F.when(~plain, F.from_json("body", "array<string>")))
            .withColumn("recs", F.when(F.col("texts").isNull(), F.col("_all")).otherwise(F.transform("texts", _record)))
            .withColumn("_names", F.array_distinct(F.flatten(F.transform("texts", lambda el: F.coalesce(
                _field_names(el), F.array().cast("array<string>"))))))
            .withColumn("missing_station", by_layout(layout, lambda lay: _missing(lay.station_fields)))
            .withColumn("missing_reading", by_layout(layout, lambda lay: _missing(lay.reading_fields)))
            .withColumn("field_counts", F.transform(
                F.from_json("body", "array<string>"), lambda el: F.size(_field_names(el))))
            .drop("_all", "texts", "_names", "body"))


def station_records(bodies: DataFrame, carry: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """One row per element of every landed station body, with canonical columns.

    ``carry`` names further columns of ``bodies`` to keep.  With ``keep_empty``, a body without
    records gives one row whose ``pos`` is null.

    Text columns keep the source text exactly.  ``*_text`` columns keep the raw leaves
    so that conversions can be audited; typed columns are converted with the shared
    column functions.
    """
    # A plain posexplode filters on its input first, for which the bodies are parsed once more.
    exploded = bodies.select(
        "feed_id", "created_date", "poll_id", "layout", "id_prefix", "feed_city_name",
        "delete_scope", "missing_station", "missing_reading", "field_counts", *carry,
        F.posexplode_outer("recs").alias("pos", "v"))
    if not keep_empty:
        exploded = exploded.where(F.col("pos").isNotNull())
    lay = F.col("layout")
    v = F.col("v")
    exploded = exploded.withColumn("coords", F.from_json(by_layout(lay, lambda spec: v[spec.coordinates]), COORD_SCHEMA))

    def field(pick):
        return by_layout(lay, lambda spec: None if pick(spec) is None else v[pick(spec)])

    coords = F.col("coords")
    code = field(lambda s: s.code)
    capacity_text = field(lambda s: s.capacity)
    docks_text = field(lambda s: s.docks)
    bikes_text = field(lambda s: s.bikes)
    city_name = by_layout(lay, lambda s: v[s.city_name] if s.city_name else F.col("feed_city_name"))
    return exploded.select(
        "feed_id", "created_date", "poll_id", "layout", "id_prefix", "feed_city_name",
        "delete_scope", "missing_station", "missing_reading", *carry,
        F.col("pos").cast("int").alias("pos"),
        F.when(v.isNotNull(), F.get("field_counts", F.col("pos"))).cast("int").alias("n_fields"),
        code.alias("code"),
        station_key("id_prefix", code).alias("station_id"),
        field(lambda s: s.station_name).alias("name"),
        city_name.alias("city_name"),
        field(lambda s: s.city_code).alias("record_city_code"),
        field(lambda s: s.address).alias("address"),
        coords["lon"].alias("lon_text"),
        coords["lat"].alias("lat_text"),
        as_double(coords["lon"]).alias("longitude"),
        as_double(coords["lat"]).alias("latitude"),
        field(lambda s: s.status).alias("status"),
        capacity_text.alias("capacity_text"),
        docks_text.alias("docks_text"),
        bikes_text.alias("bikes_text"),
        as_count(capacity_text).alias("capacity"),
        as_count(docks_text).alias("docks"),
        as_count(bikes_text).alias("bikes"),
        field(lambda s: s.reading_time).alias("time_text"),
    )


def registry_records(landed: DataFrame) -> DataFrame:
    """One row per element of every landed registry body: code, name, population."""
    bodies = landed.where(F.col("source") == REGISTRY_SOURCE)
    exploded = (bodies.select("created_date", "poll_id", F.posexplode_outer(parsed_elements("body", COMMUNE_SCHEMA))
                              .alias("pos", "rec")).where(F.col("pos").isNotNull()))
    rec = F.col("rec")
    return exploded.select(
        "created_date", "poll_id", F.col("pos").cast("int").alias("pos"),
        rec["code"].alias("id"), rec["nom"].alias("name"),
        rec["population"].alias("population_text"),
        as_count(rec["population"]).alias("nb_inhabitants"))

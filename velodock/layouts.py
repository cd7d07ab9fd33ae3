"""Declarative description of the station feed layouts.

A feed's ``layout`` column names one of these specs.  Every job maps record fields to the
canonical columns through them, so a new city with an existing layout needs only a row in
the feed manifest, and a new layout needs only a new spec here.

* ``commune_rows``: each record names its own commune (name and code).
* ``city_fixed``: the whole feed serves one configured city; its commune code is found in
  the registry by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    name: str
    code: str
    station_name: str
    city_name: str | None  # record field with the commune name; None: feed's city_name
    city_code: str | None  # record field with the commune code; None: registry lookup
    address: str | None  # record field with the address; None: no address
    coordinates: str  # record field holding a {lon, lat} object
    status: str
    capacity: str
    docks: str
    bikes: str
    reading_time: str

    @property
    def station_fields(self) -> tuple[str, ...]:
        """Fields a body must carry (in at least one record) for its stations to load."""
        names = [self.code, self.station_name, self.city_code, self.city_name, self.address,
                 f"{self.coordinates}.lon", f"{self.coordinates}.lat", self.status, self.capacity]
        return tuple(n for n in names if n is not None)

    @property
    def reading_fields(self) -> tuple[str, ...]:
        """Fields a body must carry for its availability readings to load."""
        return (self.code, self.docks, self.bikes, self.reading_time)


COMMUNE_ROWS = Layout(
    name="commune_rows",
    code="stationcode",
    station_name="name",
    city_name="nom_arrondissement_communes",
    city_code="code_insee_commune",
    address=None,
    coordinates="coordonnees_geo",
    status="is_installed",
    capacity="capacity",
    docks="numdocksavailable",
    bikes="numbikesavailable",
    reading_time="duedate",
)

CITY_FIXED = Layout(
    name="city_fixed",
    code="number",
    station_name="name",
    city_name=None,
    city_code=None,
    address="address",
    coordinates="position",
    status="status",
    capacity="bike_stands",
    docks="available_bike_stands",
    bikes="available_bikes",
    reading_time="last_update",
)

LAYOUTS: tuple[Layout, ...] = (COMMUNE_ROWS, CITY_FIXED)


def record_fields() -> list[str]:
    """Every top-level record field any layout reads, in a stable order."""
    seen: list[str] = []
    for lay in LAYOUTS:
        for f in (lay.code, lay.station_name, lay.city_name, lay.city_code, lay.address,
                  lay.coordinates, lay.status, lay.capacity, lay.docks, lay.bikes,
                  lay.reading_time):
            if f is not None and f not in seen:
                seen.append(f)
    return seen


def record_schema() -> str:
    """DDL of the record struct: every leaf is read as text and converted later."""
    return "struct<" + ", ".join(f"`{f}`: string" for f in record_fields()) + ">"


def by_layout(layout: Column, pick) -> Column:
    """``CASE layout WHEN ... END`` over all specs; ``pick(spec)`` gives a Column or None."""
    expr = None
    for lay in LAYOUTS:
        value = pick(lay)
        value = F.lit(None) if value is None else value
        cond = layout == F.lit(lay.name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr

"""The whole history in one lazily built plan.

``History`` derives, from the fetch logs, every intermediate frame and the six tables
as one run per run date in date order would leave them, without looping over days.  The
frames are plain DataFrames; writing them is the job of ``velodock.plans.backfill``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from velodock.plans import consolidate as C
from velodock.plans import star
from velodock.session import stored
from velodock.sources.landing import landed_bodies
from velodock.sources.polls import FetchLogs
from velodock.sources.records import AUDIT_COLUMNS, station_bodies, station_records


class History:
    """Lazily derived frames of a history built from ``logs``.

    ``cutoff`` ignores fetches landed after it.  With ``store=True`` each frame that others
    read is written to the shared folder when it is first asked for.  So the JSON bodies are
    parsed once, and what follows reads a few files instead of carrying the plans, partitions
    and task metrics of all that came before.
    """

    def __init__(self, logs: FetchLogs, cutoff=None, store: bool = False,
                 landed: DataFrame | None = None):
        self.logs = logs
        self.cutoff = cutoff
        self._store = store
        self._given_landed = landed

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return stored(df, label) if self._store else df

    @cached_property
    def landed(self) -> DataFrame:
        """One landed body per (source, feed, day)."""
        if self._given_landed is not None:
            return self._given_landed
        return self._keep(landed_bodies(self.logs.polls(), self.cutoff), "landed")

    @cached_property
    def runs(self) -> DataFrame:
        return C.run_dates(self.landed)

    @cached_property
    def all_station_bodies(self) -> DataFrame:
        """Every landed station body, including days without a run."""
        return station_bodies(self.landed, self.logs.feeds)

    @cached_property
    def bodies(self) -> DataFrame:
        """Landed station bodies of run dates."""
        return C.only_run_dates(self.all_station_bodies, self.runs)

    @cached_property
    def records(self) -> DataFrame:
        return self._keep(station_records(self.bodies).drop(*AUDIT_COLUMNS), "records")

    @cached_property
    def cities(self) -> DataFrame:
        return self._keep(C.consolidate_cities(self.landed), "cities")

    @cached_property
    def lookup(self) -> DataFrame:
        return C.city_code_lookup(self.cities, self.bodies)

    @cached_property
    def stations(self) -> DataFrame:
        return self._keep(C.consolidate_stations(self.records, self.lookup), "stations")

    @cached_property
    def statements(self) -> DataFrame:
        return self._keep(C.consolidate_statements(self.records), "statements")

    @cached_property
    def dim_city(self) -> DataFrame:
        return self._keep(star.dim_city(self.cities), "dim_city")

    @cached_property
    def dim_station(self) -> DataFrame:
        return self._keep(star.dim_station(self.stations), "dim_station")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._keep(star.snapshot_calendar(self.runs, self.statements, self.stations,
                                                 self.cities), "calendar")

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(star.fact_rows(self.statements, self.stations, self.cities,
                                         self.calendar), "facts")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "consolidate_city": self.cities,
            "consolidate_station": self.stations,
            "consolidate_station_statement": self.statements,
            "dim_city": self.dim_city,
            "dim_station": self.dim_station,
            "fact_station_statement": self.facts,
        }


"""Specs of the six warehouse tables: schema, key, partitioning and foreign keys.

Three dated snapshot tables hold the history of every daily run; a star schema of two
dimensions and one fact serves the analytical queries.  Snapshot tables and the fact are
partitioned by ``created_date`` so a run rewrites only the days it touches and queries on
the latest day prune to one partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: str | None = None
    required: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def conform(self, df: DataFrame, defaults: dict | None = None) -> DataFrame:
        """Bind columns by name and cast them to the table's types.

        A column absent from ``df`` takes its value from ``defaults`` (a literal or a
        Column), else null.  Extra columns are dropped.
        """
        defaults = defaults or {}
        present = set(df.columns)
        cols = []
        for f in self.schema.fields:
            if f.name in present:
                c = F.col(f.name)
            elif f.name in defaults:
                v = defaults[f.name]
                c = v if isinstance(v, Column) else F.lit(v)
            else:
                c = F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)


def _s(name, t, nullable=True):
    return StructField(name, t, nullable)


CONSOLIDATE_STATION = TableSpec(
    name="consolidate_station",
    schema=StructType([
        _s("id", StringType(), False),
        _s("code", StringType(), False),
        _s("name", StringType()),
        _s("city_name", StringType()),
        _s("city_code", StringType()),
        _s("address", StringType()),
        _s("longitude", FloatType()),
        _s("latitude", FloatType()),
        _s("status", StringType()),
        _s("created_date", DateType(), False),
        _s("capacity", IntegerType()),
    ]),
    key=("id", "created_date"),
    partition_by="created_date",
    required=("id", "code", "created_date"),
)

CONSOLIDATE_CITY = TableSpec(
    name="consolidate_city",
    schema=StructType([
        _s("id", StringType(), False),
        _s("name", StringType()),
        _s("nb_inhabitants", IntegerType()),
        _s("created_date", DateType(), False),
    ]),
    key=("id", "created_date"),
    partition_by="created_date",
    required=("id", "created_date"),
)

CONSOLIDATE_STATION_STATEMENT = TableSpec(
    name="consolidate_station_statement",
    schema=StructType([
        _s("station_id", StringType(), False),
        _s("bicycle_docks_available", IntegerType()),
        _s("bicycle_available", IntegerType()),
        _s("last_statement_date", DateType()),
        _s("created_date", DateType(), False),
    ]),
    key=("station_id", "created_date"),
    partition_by="created_date",
    required=("station_id", "created_date"),
)

DIM_STATION = TableSpec(
    name="dim_station",
    schema=StructType([
        _s("id", StringType(), False),
        _s("code", StringType()),
        _s("name", StringType()),
        _s("address", StringType()),
        _s("longitude", FloatType()),
        _s("latitude", FloatType()),
        _s("status", StringType()),
        _s("capacity", IntegerType()),
    ]),
    key=("id",),
    required=("id",),
)

DIM_CITY = TableSpec(
    name="dim_city",
    schema=StructType([
        _s("id", StringType(), False),
        _s("name", StringType()),
        _s("nb_inhabitants", IntegerType()),
    ]),
    key=("id",),
    required=("id",),
)

FACT_STATION_STATEMENT = TableSpec(
    name="fact_station_statement",
    schema=StructType([
        _s("station_id", StringType(), False),
        _s("city_id", StringType(), False),
        _s("bicycle_docks_available", IntegerType()),
        _s("bicycle_available", IntegerType()),
        _s("last_statement_date", TimestampNTZType()),
        _s("created_date", DateType(), False),
    ]),
    key=("station_id", "city_id", "created_date"),
    partition_by="created_date",
    required=("station_id", "city_id", "created_date"),
    foreign_keys=(("station_id", "dim_station", "id"), ("city_id", "dim_city", "id")),
)

# Write order matters: cities before stations (name lookup), dimensions before facts.
# What the incremental refresh did so far: the snapshot day of readings, stations and cities that
# each run's facts came from, and the commune code found for each feed of one city.
RUN_READS = TableSpec(
    name="run_reads",
    schema=StructType([_s(c, DateType()) for c in ("run_date", "s_date", "t_date", "c_date")]),
    key=("run_date",),
)
CITY_CODES = TableSpec(
    name="feed_city_codes",
    schema=StructType([_s("feed_id", LongType()), _s("run_date", DateType()), _s("city_name", StringType()),
                       _s("city_code", StringType())]),
    key=("feed_id", "run_date"),
)

# Kept by the live board's stream.
STATION_BOARD = TableSpec(
    name="station_board",
    schema=StructType([
        _s("station_id", StringType(), False),
        _s("name", StringType()),
        _s("status", StringType()),
        _s("bicycle_available", IntegerType()),
        _s("bicycle_docks_available", IntegerType()),
        _s("read_at", TimestampNTZType()),
    ]),
    key=("station_id",),
)

ALL_TABLES: tuple[TableSpec, ...] = (
    CONSOLIDATE_CITY,
    CONSOLIDATE_STATION,
    CONSOLIDATE_STATION_STATEMENT,
    DIM_CITY,
    DIM_STATION,
    FACT_STATION_STATEMENT,
)

BY_NAME = {t.name: t for t in (*ALL_TABLES, RUN_READS, CITY_CODES, STATION_BOARD)}

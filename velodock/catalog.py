"""The six warehouse tables in Spark's catalog, for users who find them by name.

Tables about stations are bucketed by station id with one number of buckets.  So a join of
facts, readings and stations on that id, or a sum per station, reads each bucket in one task
and moves no rows between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.tables import ALL_TABLES, TableSpec
from velodock.warehouse import Warehouse

BUCKETS = 32
BUCKETED_BY = {"consolidate_station": "id", "consolidate_station_statement": "station_id",
               "dim_station": "id", "fact_station_statement": "station_id"}


def declare_tables(spark: SparkSession, database: str, location: str | None = None, buckets: int = BUCKETS) -> None:
    """Create the database and each of the six tables where it is missing; what exists stays as it is.

    A new database keeps its files in ``location``, else in the session's warehouse folder.
    """
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    for spec in ALL_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema)
        days = f" PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
        key = BUCKETED_BY.get(spec.name)
        cut = f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS" if key else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({columns}) USING parquet{days}{cut}")


def _arranged(spec: TableSpec, rows: DataFrame, buckets: int) -> DataFrame:
    """Rows dealt so that each bucket of a day is written as one file."""
    key = BUCKETED_BY.get(spec.name)
    return rows.repartition(buckets, key) if key else rows


def fill_tables(warehouse: Warehouse, database: str, buckets: int = BUCKETS) -> None:
    """Replace what the declared tables hold by the tables of ``warehouse``."""
    spark = warehouse.spark
    for spec in ALL_TABLES:
        table = f"`{database}`.`{spec.name}`"
        order = spark.table(table).columns  # partition columns come last
        _arranged(spec, warehouse.read(spec.name), buckets).select(*order).write.insertInto(table, overwrite=True)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """``table_name``, its ``columns`` with their types, sorted, and how many ``rows`` it holds."""
    out = None
    for spec in ALL_TABLES:
        table = spark.table(f"`{database}`.`{spec.name}`")
        columns = sorted(f"{name} {kind}" for name, kind in table.dtypes)
        row = table.agg(F.count("*").alias("rows")).select(
            F.lit(spec.name).alias("table_name"), F.array(*map(F.lit, columns)).alias("columns"), "rows")
        out = row if out is None else out.unionByName(row)
    return out

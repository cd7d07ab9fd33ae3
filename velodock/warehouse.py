"""Path-based Parquet storage of the landing folder and the six tables.

Dated tables are partitioned by ``created_date``; a run replaces only the day partitions
it touches (dynamic partition overwrite).  Dimensions hold history that no other table
keeps, so they are never overwritten: each write makes a new version beside the old ones, and
readers take the newest complete one.  A write that fails leaves the dimension as it was.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.session import shared_root
from velodock.tables import ALL_TABLES, BY_NAME, TableSpec


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_root(spark)  # checkpoints of merged tables need a checkpoint folder

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def spec(self, table: str) -> TableSpec:
        return BY_NAME[table]

    def _versions(self, table: str) -> tuple[int, int]:
        """Newest complete version of a dimension, and the newest begun (0: none)."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = where.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(where):
            return 0, 0
        begun = {int(f.getPath().getName().partition("=")[2]): f.getPath()
                 for f in fs.listStatus(where) if f.getPath().getName().startswith("version=")}
        done = [n for n, path in begun.items() if fs.exists(path.suffix("/_SUCCESS"))]
        return max(done, default=0), max(begun, default=0)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/version={version}"

    def exists(self, table: str) -> bool:
        if not self.spec(table).partition_by:
            return self._versions(table)[0] > 0
        try:
            self.spark.read.schema(self.spec(table).schema).parquet(self.path(table))
            return True
        except AnalysisException:
            return False

    def declare(self) -> None:
        """Create every table that does not exist yet, empty, with its schema."""
        for spec in ALL_TABLES:
            if not self.exists(spec.name):
                self._write(spec, self.spark.createDataFrame([], spec.schema), "dynamic")

    def read(self, table: str) -> DataFrame:
        spec = self.spec(table)
        path = (self.path(table) if spec.partition_by else
                self._version_path(table, self._versions(table)[0]))
        return self.spark.read.schema(spec.schema).parquet(path).select(*spec.columns)

    def tables(self) -> dict[str, DataFrame]:
        return {spec.name: self.read(spec.name) for spec in ALL_TABLES}

    def register_views(self) -> None:
        """Expose every table as a temporary view named after it, for ad hoc SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @staticmethod
    def _layout(spec: TableSpec, df: DataFrame) -> DataFrame:
        """Rows arranged for a partitioned write.

        The rebalance hint shuffles rows by day so each day is written by few tasks
        (no file per task and day), while adaptive execution still splits a day too
        large for one task and merges small ones.
        """
        df = df.select(*spec.columns)
        return df.hint("rebalance", spec.partition_by) if spec.partition_by else df

    def _write(self, spec: TableSpec, df: DataFrame, overwrite: str) -> None:
        """Write days of a dated table, or a new version of a dimension."""
        if spec.partition_by:
            (self._layout(spec, df).write.mode("overwrite").option("partitionOverwriteMode", overwrite)
             .partitionBy(spec.partition_by).parquet(self.path(spec.name)))
        else:
            df.select(*spec.columns).write.parquet(
                self._version_path(spec.name, self._versions(spec.name)[1] + 1))

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (which must not read this table)."""
        self._write(self.spec(table), df, "static")

    def replace_days(self, table: str, df: DataFrame, days: Iterable) -> None:
        """Replace the listed day partitions with the rows of ``df`` for those days.

        Days of ``days`` without any row in ``df`` are emptied, which a dynamic
        overwrite alone would not do.  ``df`` is checkpointed first so it may be derived
        from the partitions it replaces.
        """
        spec = self.spec(table)
        days = sorted(set(days))
        if not days:
            return
        df = df.select(*spec.columns).checkpoint(eager=True)
        present = {r[0] for r in df.select(spec.partition_by).distinct().collect()}
        if present:
            self._write(spec, df, "dynamic")
        empty = self.spark.createDataFrame([], spec.schema).drop(spec.partition_by)
        for day in days:
            if day not in present:
                empty.write.mode("overwrite").parquet(
                    f"{self.path(table)}/{spec.partition_by}={day.isoformat()}")

    def replace_unpartitioned(self, table: str, df: DataFrame) -> None:
        """Replace a dimension with ``df``, which may read the version it replaces."""
        self._write(self.spec(table), df, "static")

    def days(self, table: str, days: Iterable) -> DataFrame:
        """Stored rows of the listed days (partition-pruned)."""
        spec = self.spec(table)
        return self.read(table).where(F.col(spec.partition_by).isin(list(days)))

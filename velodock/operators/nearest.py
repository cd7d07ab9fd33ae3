"""Nearest neighbours on the globe.

Targets are sorted into cubes of space, each split into 64 at the next level.  From the
largest cubes down, a point keeps those that can hold its nearest target: a cube is out once
its closest corner is farther away than the farthest corner of another cube with a target in
it.  A handful of cubes per point are left at each level wherever the targets lie, so the work
per point grows with the number of levels, not with the number of targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.session import stored

EARTH_RADIUS_M = 6371000
_LEVELS = 9  # the smallest cubes have edges of about 50 m
_AXES = ("x", "y", "z")


def distance_m(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Great-circle distance in metres between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    a = half(latitude, other_latitude) + (F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
                                          * half(longitude, other_longitude))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cube(level: Column | int) -> Column:
    """Number of the cube of ``level`` that holds a place on the unit sphere."""
    steps = [F.least(F.lit(4 ** _LEVELS - 1), F.floor((F.col(c) + 1) / 2 * 4 ** _LEVELS)) for c in _AXES]
    x, y, z = (F.floor(s / F.pow(F.lit(4), _LEVELS - level)).cast("bigint") for s in steps)
    side = 1 << 2 * _LEVELS
    return (x * side + y) * side + z


def _placed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with both coordinates, and where they lie on the unit sphere."""
    longitude, latitude = (F.radians(F.col(c).cast("double")) for c in ("longitude", "latitude"))
    return (df.where(~F.isnan(F.coalesce("longitude", F.lit("NaN").cast("float")))
                     & ~F.isnan(F.coalesce("latitude", F.lit("NaN").cast("float"))))
            .select("id", *by, F.col("longitude").cast("double").alias("longitude"),
                    F.col("latitude").cast("double").alias("latitude"),
                    (F.cos(latitude) * F.cos(longitude)).alias("x"),
                    (F.cos(latitude) * F.sin(longitude)).alias("y"), F.sin(latitude).alias("z")))


def nearest(points: DataFrame, targets: DataFrame, by: Sequence[str] = (), others: bool = False) -> DataFrame:
    """The nearest target of every point, among targets with equal ``by`` columns.

    Both frames have ``id``, ``longitude`` and ``latitude`` in degrees and the ``by`` columns;
    points are unique in ``id`` and ``by``.  With ``others``, a target with the point's own id does
    not count.  Among equally near targets (to a micrometre) the smallest id wins.  Returns ``id``,
    the ``by`` columns, ``nearest_id`` and ``distance_m``.  Rows that lack a coordinate take no
    part, and a point without any target has no row.
    """
    by = list(by)
    # Of the targets in one place only two can be an answer: the smallest id, and the one after it.
    place = Window.partitionBy(*by, "longitude", "latitude").orderBy("id")
    leaves = stored(_placed(targets, by).dropDuplicates(["id", *by, "longitude", "latitude"])
                    .withColumn("n", F.row_number().over(place)).where("n <= 2").drop("n"), "targets")
    bounds = [f(c).alias(f"{name}_{c}") for c in _AXES for name, f in (("low", F.min), ("high", F.max))]
    tree = stored(leaves.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_LEVELS))))
                  .groupBy(*by, "level", _cube(F.col("level")).alias("cube"),
                           _cube(F.col("level") - 1).alias("parent"))
                  .agg(*bounds, F.min("id").alias("first_id"), F.max("id").alias("last_id")), "cubes")

    # Points are few bytes but much work, so they are dealt out by number, not by size.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _placed(points, by).repartition(tasks, "id", *by).withColumn("cube", F.lit(0).cast("bigint"))
    own = found.columns[:-1]
    point = Window.partitionBy("id", *by)
    for level in range(1, _LEVELS + 1):
        cubes = tree.where(F.col("level") == level).withColumnRenamed("cube", "next")
        found = (found.withColumnRenamed("cube", "parent").join(cubes, [*by, "parent"])
                 .where(F.lit(not others) | (F.col("first_id") != F.col("id")) | (F.col("last_id") != F.col("id")))
                 .select(*own, F.col("next").alias("cube"), _squares(_closest).alias("closest"),
                         _squares(_farthest).alias("farthest"))
                 .withColumn("reach", F.min("farthest").over(point))
                 .where("closest <= reach * 1.000001").select(*own, "cube"))

    leaf = leaves.select(*by, _cube(_LEVELS).alias("cube"), F.col("id").alias("nearest_id"),
                         F.col("longitude").alias("_longitude"), F.col("latitude").alias("_latitude"))
    metres = distance_m(F.col("longitude"), F.col("latitude"), F.col("_longitude"), F.col("_latitude"))
    pairs = found.join(leaf, [*by, "cube"]).where(F.lit(not others) | (F.col("nearest_id") != F.col("id")))
    best = F.min(F.struct(F.round(metres, 6).alias("rounded"), "nearest_id", metres.alias("distance_m")))
    return (pairs.groupBy("id", *by).agg(best.alias("best"))
            .select("id", *by, "best.nearest_id", "best.distance_m"))


def _closest(at: Column, low: Column, high: Column) -> Column:
    return F.greatest(low - at, at - high, F.lit(0.0))


def _farthest(at: Column, low: Column, high: Column) -> Column:
    return F.greatest(high - at, at - low)


def _squares(part) -> Column:
    """Squared distance, from its part along each axis."""
    x, y, z = (part(F.col(c), F.col(f"low_{c}"), F.col(f"high_{c}")) for c in _AXES)
    return x * x + y * y + z * z

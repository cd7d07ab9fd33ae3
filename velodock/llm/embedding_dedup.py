"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with cosine >= c are at a squared distance of at most 2 (1 - c).  After a
random rotation, which spreads the difference evenly, the dimensions are cut into equal
blocks; at least one block then holds at most its proportional share of that budget.  Each
block is joined by range on its own, and the union of what the blocks find is checked
exactly on the original vectors.

The range join of a block assigns every vector to its nearest pivot and, as a guest, to
each pivot whose bisecting plane lies within the range; two vectors within the range always
meet at the home pivot of either.  The number of pivots grows with the table.  Crowded
cells are cut into tiles of bounded size, and a tile returns one row per vector (its number
of links and a link into its local group), never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.components import connected_components
from velodock.session import shared_root

BLOCKS = 4
ROWS_PER_PIVOT = 20_000
MAX_PIVOTS = 1024  # beyond it cells grow and are cut into more tiles
TILE = 2048
_SLACK = 1e-5  # covers the rounding of rotated vectors to 32 bits
_STRIP = 256


def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation; columns past ``dims`` pad the vector to whole blocks."""
    width = -(-dims // BLOCKS) * BLOCKS
    q, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))
    return q[:dims]


def _rotate(rows: DataFrame) -> DataFrame:
    """Add ``rot``, the rotated unit vector."""
    def rotated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [None] * len(batch)
            lengths = batch.map(len).to_numpy()
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                v = np.stack(batch.iloc[at].to_list()).astype(np.float64)
                v /= np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                for i, r in zip(at, (v @ _rotation(n)).astype(np.float32)):
                    out[i] = r
            yield pd.Series(out)

    return rows.withColumn("rot", F.pandas_udf(rotated, "array<float>")("vec"))


def _cells(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """One row per vector, block and pivot at which it is at home or a guest."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["rot"].map(len)):
                rot = np.stack(part["rot"].to_list()).astype(np.float64)
                size = width // BLOCKS
                for block in range(BLOCKS):
                    cut = slice(block * size, (block + 1) * size)
                    x, p = rot[:, cut], pivots[width][:, cut]
                    far = (x * x).sum(1)[:, None] + (p * p).sum(1) - 2 * x @ p.T
                    home = far.argmin(axis=1)
                    apart = np.sqrt(np.maximum(
                        (p * p).sum(1)[:, None] + (p * p).sum(1) - 2 * p @ p.T, 0))[home]
                    over = far - far[np.arange(len(x)), home][:, None]
                    row, cell = np.nonzero(over <= 2 * apart * reach + 1e-9)
                    out = part.iloc[row].assign(block=block, cell=cell, home=home[row] == cell)
                    yield out[["label", "width", "block", "cell", "home", "id", "copies",
                               "vec", "rot"]]

    return vectors.withColumn("width", F.size("rot")).mapInPandas(
        assign, "label int, width int, block int, cell int, home boolean, id bigint, "
                "copies bigint, vec array<double>, rot array<float>")


def _local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it reaches by the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare(cosine: float, budget: float):
    """Compare the vectors at home in a tile with its guests."""
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        home = tile[tile["as_home"]]
        guest = tile[~tile["as_home"]]
        empty = pd.DataFrame({"id": [], "links": [], "other": []}).astype("int64")
        if home.empty or guest.empty:
            return empty
        block = int(tile["block"].iloc[0])
        stack = lambda rows, name: np.stack(rows[name].to_list()).astype(np.float64)
        xr, yr, x, y = stack(home, "rot"), stack(guest, "rot"), stack(home, "vec"), stack(guest, "vec")
        size = xr.shape[1] // BLOCKS
        cut = slice(block * size, (block + 1) * size)
        xi, yi = home["id"].to_numpy(), guest["id"].to_numpy()
        weight, links = guest["copies"].to_numpy(), np.zeros(len(home), np.int64)
        xb, yb = xr[:, cut], yr[:, cut]
        yy = (yb * yb).sum(1)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(0, len(xb), _STRIP):
            strip = xb[at:at + _STRIP]
            i, j = np.nonzero((strip * strip).sum(1)[:, None] + yy - 2 * strip @ yb.T
                              <= budget + 1e-9)
            i += at
            for k in range(0, len(i), 1 << 16):
                a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
                parts = ((xr[a] - yr[b]) ** 2).reshape(len(a), BLOCKS, size).sum(axis=2)
                # A pair within the range of several blocks counts in the first of them.
                first = (parts <= budget).argmax(axis=1) == block
                found = first & (parts[:, block] <= budget) & (xi[a] != yi[b])
                a, b = a[found], b[found]
                near = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
                a, b = a[near], b[near]
                np.add.at(links, a, weight[b])
                ends.append((a, b))
        a, b = (np.concatenate(e) for e in zip(*ends)) if ends else (np.zeros(0, int),) * 2
        if not len(a):
            return empty
        ids, at = np.unique(np.concatenate((xi, yi)), return_inverse=True)
        group = _local_groups(at[:len(xi)][a], at[len(xi):][b], len(ids))
        linked = np.unique(np.concatenate((at[:len(xi)][a], at[len(xi):][b])))
        return pd.concat([
            pd.DataFrame({"id": xi, "links": links, "other": xi})[links > 0],
            pd.DataFrame({"id": ids[linked], "links": 0, "other": ids[group[linked]]})])

    return compare


def embedding_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns
    are ignored.  Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (the other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable, itself
    included) and ``kept`` (whether it is that one).  Rows with a null label, and vectors
    that are null, empty, zero or hold null or non-finite numbers, have no links.  Vectors of
    different lengths are never linked; equal vectors always are, repeated rows included.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = vectors.select(
        "vec_id", F.col("label").cast("int").alias("label"),
        F.col("embedding").cast("array<double>").alias("vec"))
    biggest = F.aggregate("vec", F.lit(0.0), lambda m, v: F.when(
        v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), float("inf"))
        .otherwise(F.greatest(m, F.abs(v))))
    usable = F.col("label").isNotNull() & (biggest > 0) & (biggest < float("inf"))
    good = rows.where(usable)
    distinct = _rotate(good.groupBy("label", "vec").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))).checkpoint()

    # Unit vectors in double precision, so that a cosine is a plain product.
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, v: s + v * v))
    unit = distinct.withColumn("vec", F.transform("vec", lambda v: v / norm))
    budget = (2 * (1 - cosine) + _SLACK) / BLOCKS
    pivots = {}
    for width, n in distinct.groupBy(F.size("rot")).count().collect():
        k = min(MAX_PIVOTS, 1 + n // ROWS_PER_PIVOT)
        picked = (distinct.where(F.size("rot") == width)
                  .orderBy(F.xxhash64("id"), "id").limit(k).select("rot").collect())
        pivots[width] = np.array([r.rot for r in picked], np.float64)
    cells = _cells(unit, pivots, budget ** 0.5)

    key = ["label", "width", "block", "cell"]
    tiles = cells.groupBy(*key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = cells.join(tiles, key).withColumn("own", own)
    sides = (placed.where("home").withColumn("guest_part", F.explode(every))
             .withColumn("home_part", F.col("own")).withColumn("as_home", F.lit(True))
             .unionByName(placed.withColumn("home_part", F.explode(every))
                          .withColumn("guest_part", F.col("own"))
                          .withColumn("as_home", F.lit(False)), allowMissingColumns=True))
    found = (sides.select(*key, "home_part", "guest_part", "as_home", "id", "copies", "vec", "rot")
             .groupBy(*key, "home_part", "guest_part")
             .applyInPandas(_compare(cosine, budget), "id bigint, links bigint, other bigint")
             .checkpoint())

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    grouped = (distinct.select("label", "vec", "id", "copies")
               .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = grouped.join(smallest, "root").select(
        "label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id").checkpoint()
    linked = good.join(grouped, ["label", "vec"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"),
        F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))

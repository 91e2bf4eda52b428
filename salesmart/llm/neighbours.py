"""Near-duplicate vectors by PCA-ordered, tiled comparison.

Vectors with the same label are compared in tiles of bounded size. In a tile,
unit vectors are turned into a basis whose leading dimensions carry most of the
variance. Products are summed over the leading dimensions first; what the rest
can still add is at most the product of the two suffix norms. Vectors that can't
reach the threshold with any partner leave the tile, so most products stop early.

Equal vectors are compared once and count for all their copies. A tile returns
a row for each of its linked vectors, never its pairs: how many links it has and
which group of the tile it belongs to. Groups that share vectors then join up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vectors import matrix, usable, vector_sample
from salesmart.operators.graph import connected_components
from salesmart.session import stored

TILE_ROWS = 1536
BASIS_SAMPLE = 4096
ROUNDING = 1e-9


def principal_basis(sample: np.ndarray) -> np.ndarray:
    """Orthogonal directions as columns, by falling variance of the unit vectors."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of unit vectors ``a`` and ``b`` with cosine >= threshold."""
    turned_a, turned_b = a @ basis, b @ basis
    rows, cols = np.arange(len(a)), np.arange(len(b))
    products, at = np.zeros((len(a), len(b))), 0
    for upto in sorted({-(-len(basis) * part // 8) for part in (2, 4, 8)}):
        products = products + turned_a[rows, at:upto] @ turned_b[cols, at:upto].T
        rest = np.outer(np.linalg.norm(turned_a[rows, upto:], axis=1),
                        np.linalg.norm(turned_b[cols, upto:], axis=1))
        can = products + rest >= threshold - ROUNDING
        keep_rows, keep_cols = can.any(axis=1), can.any(axis=0)
        products = products[keep_rows][:, keep_cols]
        rows, cols, at = rows[keep_rows], cols[keep_cols], upto
    close = products >= threshold - ROUNDING
    unsure = close & (products < threshold + ROUNDING)
    for i, j in np.argwhere(unsure):
        close[i, j] = float(np.dot(a[rows[i]], b[cols[j]])) >= threshold
    i, j = np.nonzero(close)
    return rows[i], cols[j]


def groups_of(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` items by the pairs (i, j)."""
    linked = np.zeros((n, n), bool)
    linked[i, j] = linked[j, i] = True
    group = np.full(n, -1)
    for first in range(n):
        reach = np.array([first]) if group[first] < 0 else np.array([], int)
        while len(reach):
            group[reach] = first
            reach = np.flatnonzero(linked[reach].any(axis=0) & (group < 0))
    return group


def link_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between near vectors with the same label, and their connected groups.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. Returned is one row for each
    of them: ``vec_id``, ``n_links`` (other rows with a cosine of ``threshold`` or
    more), ``component_id`` (smallest vec_id reachable) and ``kept`` (the row is that
    one). Vectors that are null, zero or hold null or non-finite components, and
    rows without a label or id, link with nothing. Vectors of different lengths are never
    near. Repeated rows link with each other. An empty table gives an empty result.
    """
    rows = stored(rows.select("vec_id", "label", "embedding").withColumn(
        "_ok", usable(F.col("embedding")) & F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()), "vectors")
    distinct = stored(
        rows.where("_ok").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding")), "vectors")
    bases = {r["length"]: principal_basis(vector_sample(
        distinct.where(F.col("length") == r["length"]), "first_id", "embedding", BASIS_SAMPLE))
        for r in distinct.select("length").distinct().collect()}

    blocks = distinct.groupBy("label", "length").agg(
        F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    tiles = (distinct.join(blocks, ["label", "length"])
             .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("label", "length", "low", "high", "block", "first_id", "copies", "embedding"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("first_id", ignore_index=True)
        low, high = tile["low"].iat[0], tile["high"].iat[0]
        unit = matrix(tile["embedding"])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        a, b = (np.flatnonzero(tile["block"] == side) for side in (low, high))
        i, j = near_pairs(unit[a], unit[b], bases[unit.shape[1]], threshold)
        i, j = a[i], b[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        copies, n = tile["copies"].to_numpy(), len(tile)
        links = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        group = tile["first_id"].to_numpy()[groups_of(n, i, j)]
        name = f"{tile['label'].iat[0]}/{unit.shape[1]}/{low}/{high}/"
        found = pd.DataFrame({"first_id": tile["first_id"], "links": links.astype("i8"),
                              "group": [f"{name}{g}" for g in group]})
        return found[found["links"] > 0]

    found = stored(tiles.groupBy("label", "length", "low", "high").applyInPandas(
        compare, "first_id long, links long, group string"), "vectors")
    components = connected_components(found, "first_id", "group")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    vectors = (distinct.join(links, "first_id", "left").join(components, "first_id", "left")
               .select("label", "embedding", "copies", "links",
                       F.coalesce("component", "first_id").alias("component")))
    alone = rows.where("not _ok").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("_ok").join(vectors, ["label", "embedding"])
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .alias("n_links"), F.col("component").alias("component_id"))
            .unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

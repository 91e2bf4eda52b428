"""Approximate nearest neighbours with an inverted multi-index.

Vectors are split in two halves, each quantised by its own codebook, so a pair of
centroids is a cell of the index. A query walks the cells in order of their
summed distance, with a heap over the two sorted centroid lists, until the cells
hold a given share of all vectors. Everything in them is reranked by the exact
inner product.

Codebooks are fitted on a bounded sample; every vector is indexed. Neighbouring
cells are stored together in blocks of bounded size, a crowded cell in several.
Queries meet only the blocks that hold their cells, in bounded tiles, and each tile
returns its best few.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import literal_table
from salesmart.llm.vectors import matrix, usable, vector_sample
from salesmart.session import stored

SAMPLE = 8192
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
STRIPE = 128


def fit_codebook(points: np.ndarray, size: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """k-means centroids; fewer than ``size`` where there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:size]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        for c in np.unique(nearest):
            centroids[c] = points[nearest == c].mean(axis=0)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray,
                  wanted: float) -> np.ndarray:
    """Cells in order of summed distance until they hold ``wanted`` vectors."""
    rows, cols = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[cols].tolist()
    width, held, cells = len(b), 0, []
    heap = [(a[0] + b[0], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * width + int(cols[j])
        cells.append(cell)
        held += counts[cell]
        if j + 1 < width:
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return np.array(cells)


def block_layout(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """(cell, first block, number of blocks): small cells share one, crowded cells take more."""
    layout, block, filled = [], 0, 0
    for cell, rows in enumerate(counts.tolist()):
        if filled and filled + rows > BLOCK_ROWS:
            block, filled = block + 1, 0
        parts = max(1, -(-rows // BLOCK_ROWS))
        layout.append((cell, block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + rows)
    return layout


def best_of_tile(queries: pd.DataFrame, entries: pd.DataFrame, top: int) -> pd.DataFrame:
    """Each query's best entries among those in cells that it visits."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if len(queries) and len(entries):
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        asked, against = matrix(queries["embedding"]), matrix(entries["embedding"])
        for at in range(0, len(queries), STRIPE):
            own = queries["vec_id"].to_numpy()[at:at + STRIPE]
            bits = np.stack([np.frombuffer(v, "u1") for v in queries["cells"].iloc[at:at + STRIPE]])
            seen = np.unpackbits(bits, axis=1)[:, cells].astype(bool) & (own[:, None] != ids)
            scores = np.where(seen, asked[at:at + STRIPE] @ against.T, -np.inf)
            least = (np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top
                     else np.full(len(own), -np.inf))
            for q in range(len(own)):
                near = np.flatnonzero(seen[q] & (scores[q] >= least[q] - 1e-9))
                exact = (against[near] * asked[at + q]).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:top]
                found.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[near][order],
                                           "score": exact[order]}))
    return pd.concat(found).astype({"query_id": "i8", "vec_id": "i8", "score": "f8"})


def nearest_vectors(rows: DataFrame, is_query, top: int = 20, centroids: int = 64,
                    share: float = 0.55) -> DataFrame:
    """The ``top`` nearest rows of each query by largest inner product.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them.
    Returned: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller
    vec_id. ``share`` of the vectors is reranked for each query, and never fewer than 50
    times ``top``, so small tables are searched exactly. Vectors that are null, zero,
    hold null or non-finite components, have no id or another length than most take
    no part. A repeated id is one query, never its own neighbour. An empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    rows = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    common = (rows.groupBy(F.size("embedding").alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    if common is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == common["length"]).select("vec_id", "embedding")
    half = (common["length"] + 1) // 2
    sample = vector_sample(rows, "vec_id", "embedding", SAMPLE)
    books = [fit_codebook(part, centroids) if part.shape[1] else np.zeros((1, 0))
             for part in (sample[:, :half], sample[:, half:])]
    width = len(books[1])

    def quantised(batches):
        for batch in batches:
            vectors = matrix(batch["embedding"]) if len(batch) else np.zeros((0, common["length"]))
            yield batch.assign(cell=nearest_centroid(vectors[:, :half], books[0]) * width
                               + nearest_centroid(vectors[:, half:], books[1]))

    indexed = stored(rows.mapInPandas(
        quantised, "vec_id long, embedding array<float>, cell int"), "index")
    counts = np.zeros(len(books[0]) * width, "i8")
    for r in indexed.groupBy("cell").count().collect():  # at most a row for each centroid pair
        counts[r["cell"]] = r["count"]
    wanted = max(share * common["count"], 50 * top)
    layout = block_layout(counts)
    first_block, parts = (np.array([cell[k] for cell in layout]) for k in (1, 2))

    def routed(batches):
        for batch in batches:
            bits, blocks = [], []
            for vector in batch["embedding"]:
                vector = np.asarray(vector, "f8")
                cells = visited_cells(-books[0] @ vector[:half], -books[1] @ vector[half:],
                                      counts, wanted)
                mask = np.zeros(len(counts), bool)
                mask[cells] = True
                bits.append(np.packbits(mask).tobytes())
                held = cells[counts[cells] > 0]
                blocks.append(sorted({int(b) + k for b, n in zip(first_block[held], parts[held])
                                      for k in range(n)}))
            yield batch[["vec_id", "embedding"]].assign(cells=bits, block=blocks)

    queries = stored(indexed.where(is_query).dropDuplicates(["vec_id"]).mapInPandas(
        routed, "vec_id long, embedding array<float>, cells binary, block array<int>"), "index")
    chunks = -(-queries.count() // QUERY_ROWS) or 1
    asked = queries.withColumns({"block": F.explode("block"),
                                 "chunk": F.pmod(F.xxhash64("vec_id"), F.lit(chunks))})
    places = literal_table(spark, layout, "cell int,_first int,_parts int")
    entries = (indexed.join(F.broadcast(places), "cell")
               .withColumns({"block": F.col("_first") + F.pmod(F.xxhash64("vec_id"), "_parts")
                             .cast("int"),
                             "chunk": F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.lit(chunks - 1).cast("long")))})
               .select("block", "chunk", "vec_id", "embedding", "cell"))
    best = (asked.groupBy("block", "chunk").cogroup(entries.groupBy("block", "chunk"))
            .applyInPandas(lambda q, e: best_of_tile(q, e, top),
                           "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))

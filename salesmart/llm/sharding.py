"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many virtual nodes on a ring of numbered points. A row's key
hashes to a point and belongs to the next virtual node clockwise. A shard takes
rows only up to its capacity; what a full shard can't take continues clockwise
to the next node whose shard has room. Capacities differ by one row at most, so
the balance is exact, and only overflowing rows leave their place on the ring.

Only the number of rows at each ring point reaches the driver (``ring_points``
integers, whatever the data), where the walk around the ring is worked out as
ranges of ranks. Rows get their rank at a point in two steps, within the stored
partition and across partitions, so a key that holds a third of all rows is
never gathered in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import literal_table
from salesmart.session import stored


def ring_nodes(n_shards: int, virtual_nodes: int, ring_points: int) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node, clockwise."""
    def point(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % ring_points
    return sorted((point(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))


def walk_ring(counts: dict[int, int], nodes: list[tuple[int, int]],
              n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Fill the shards clockwise: (point, first rank, end rank, shard, first slot)."""
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    filled = [0] * n_shards
    arrivals: list[list[tuple[int, int, int]]] = [[] for _ in nodes]
    places = [p for p, _ in nodes]
    for point, rows in sorted(counts.items()):
        arrivals[bisect_left(places, point) % len(nodes)].append((point, 0, rows))
    ranges = []
    waiting: deque[tuple[int, int, int]] = deque()
    for lap in (arrivals, [[] for _ in nodes]):
        for (_, shard), own in zip(nodes, lap):
            queue = deque(own) + waiting
            while queue and room[shard]:
                point, first, end = queue.popleft()
                taken = min(end - first, room[shard])
                ranges.append((point, first, first + taken, shard, filled[shard]))
                room[shard] -= taken
                filled[shard] += taken
                if first + taken < end:
                    queue.appendleft((point, first + taken, end))
            waiting = queue
    return ranges


def assign_shards(rows: DataFrame, key: str, n_shards: int = 16, virtual_nodes: int = 128,
                  ring_points: int = 1 << 14) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Every row gets one place, repeated rows and null keys too (null hashes like
    any value). Shards hold equally many rows, or one more. An empty table gives
    an empty result. Columns called ``shard`` or ``slot`` are replaced.
    Give it the columns you need, not whole texts: the rows are stored once.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    placed = stored(rows.withColumns({
        "_point": F.pmod(F.xxhash64(key), F.lit(ring_points)).cast("int"),
        "_tie": F.xxhash64(*rows.columns),
        "_part": F.spark_partition_id()}), "shards")
    counts = placed.groupBy("_point", "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_point").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_point", "_part",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    at_point = {r["_point"]: r["_rows"]
                for r in placed.groupBy("_point").agg(F.count("*").alias("_rows")).collect()}
    ranges = walk_ring(at_point, ring_nodes(n_shards, virtual_nodes, ring_points), n_shards)
    plan = literal_table(spark, ranges,
                         "_at int,_first bigint,_end bigint,shard int,_slot bigint")
    inside = Window.partitionBy("_point", "_part").orderBy("_tie")
    ranked = (placed.withColumn("_row", F.row_number().over(inside) - 1)
              .join(offsets, ["_point", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_row")))
    # The plan has a row for each ring point and at most one more for each virtual node and lap.
    return (ranked.join(F.broadcast(plan), (F.col("_point") == F.col("_at"))
                        & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
            .select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first"))
                    .alias("slot")))

"""Dense generated keys without a single-partition sort.

A global ``row_number()`` pulls every row into one task. Instead the rows are
range-partitioned on the (unique) ordering columns and sorted within each
partition; ``monotonically_increasing_id`` then encodes the partition number
and the position inside it. These rows are stored once, because range bounds are
sampled and a second computation could cut the partitions elsewhere. The
per-partition row counts (one small row per partition) give each partition its
starting offset, and the offsets table is broadcast back. Numbering is 1, 2, 3 ... in the ordering columns' order,
whatever the partitioning, because the ordering columns are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stored

_POSITION_BITS = 33


def with_dense_keys(df: DataFrame, order_cols: Sequence[str], key_col: str,
                    start=1) -> DataFrame:
    """Add ``key_col`` numbering rows ``start, start+1, ...`` by ``order_cols``.

    ``order_cols`` must identify a row. ``start`` may be a number or a
    one-value Column (for example the next key above a stored table).
    """
    order_cols = list(order_cols)
    ranged = stored(df.repartitionByRange(*order_cols)
                    .sortWithinPartitions(*order_cols)
                    .withColumn("_mid", F.monotonically_increasing_id()), "dense_keys")
    ranged = (ranged
              .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if not isinstance(start, (int,)) else F.lit(start)
    keyed = ranged.join(F.broadcast(offsets), "_part")
    return (keyed
            .withColumn(key_col, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))

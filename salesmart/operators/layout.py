"""A stored order of rows that serves searches on several columns.

Sorting by one column helps only searches on that one. Here each column is cut into slices of
about equal numbers of rows, and rows are sorted along a Z-shaped curve through the grid of
slices. Rows near each other on the curve are near in every column, so each small
row group of the files covers a narrow range of each, and a search on any one column skips
most groups by their stored bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import stored

SLICE_BITS = 8
GROUP_BYTES = 256 * 1024


def curve_place(slices: Sequence[Column], bits: int = SLICE_BITS) -> Column:
    """Place on the curve: the bits of all slice numbers, taken in turn from the highest on."""
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for number in slices:
            place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(number, bit).bitwiseAND(F.lit(1)))
    return place


def write_search_layout(rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write ``rows`` so that searches on each of the numeric ``columns`` skip most of them."""
    rows = stored(rows, "search_layout")  # read three times: for the slices, the ranges and the copy
    shares = [i / (1 << SLICE_BITS) for i in range(1, 1 << SLICE_BITS)]
    cuts = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c)
                      for c in columns)).first()
    placed = rows
    for i, column in enumerate(columns):
        splits = [float("-inf"), *sorted(set(cuts[i] or [0.0])), float("inf")]
        cutter = Bucketizer(splits=splits, inputCol=f"_value{i}", outputCol=f"_slice{i}", handleInvalid="keep")
        placed = cutter.transform(placed.withColumn(f"_value{i}", F.col(column).cast("double")))
    slices = [F.coalesce(F.col(f"_slice{i}").cast("long"), F.lit(0)) for i in range(len(columns))]
    (placed.select(*rows.columns, curve_place(slices).alias("_place"))
     .repartitionByRange("_place", *columns).sortWithinPartitions("_place").drop("_place")
     .write.option("parquet.block.size", GROUP_BYTES).parquet(path))

"""Searches on either column of the two-way layout skip most of the stored rows."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.operators.layout import write_search_layout


def share_read(path, column, low, high):
    """Share of rows in row groups whose bounds don't rule out low <= column <= high."""
    read = total = 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        at = meta.schema.names.index(column)
        for group in map(meta.row_group, range(meta.num_row_groups)):
            bounds = group.column(at).statistics
            total += group.num_rows
            read += group.num_rows * (bounds.min <= high and bounds.max >= low)
    return read / total


def test_searches_on_either_column_skip_most_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    n = 1_000_000
    hot = F.when(F.xxhash64("id") % 6 == 0, 707).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4000)))
    rows = spark.range(0, n, 1, 8).select(
        (F.col("id") / 4).cast("long").alias("order_id"), hot.alias("product_id"), "id", F.rand(1).alias("price"))
    write_search_layout(rows, ["product_id", "order_id"], path)
    assert all(share_read(path, "product_id", p, p) <= 0.5 for p in [707, *range(0, 4000, 97)])
    assert all(share_read(path, "order_id", o, o + n // 4000) <= 0.5 for o in range(0, n // 4, 9973))
    back = spark.read.parquet(path)
    assert back.dtypes == rows.dtypes
    assert back.agg(F.count("*"), F.sum("id"), F.sum(F.xxhash64("id", "order_id", "product_id") % 1000)).first() == \
        rows.agg(F.count("*"), F.sum("id"), F.sum(F.xxhash64("id", "order_id", "product_id") % 1000)).first()


def test_nulls_and_empty_tables_are_written(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (None, 2), (1, None)], "a long, b int")
    for name, part in (("some", rows), ("none", rows.limit(0))):
        path = os.path.join(scratch_dir, name)
        write_search_layout(part, ["a", "b"], path)
        assert spark.read.schema(rows.schema).parquet(path).count() == part.count()

"""The history of orders: every version of an order with the time it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.buckets import BucketedTable
from salesmart.plans.tables import ORDERS_PER_BUCKET
from salesmart.sources.schemas import SOURCE_SCHEMAS

HISTORY = T.StructType([*SOURCE_SCHEMAS["order_headers"].fields,
                        T.StructField("valid_to", T.TimestampNTZType())])


def _by_time():
    return Window.partitionBy("order_id").orderBy("modified_at")


def order_history_table(spark, root: str, width: int = ORDERS_PER_BUCKET) -> BucketedTable:
    """The stored history: order-id ranges of ``width`` orders per bucket."""
    return BucketedTable(spark, root, "order_id", width, HISTORY)


def merge_order_history(table: BucketedTable, feed: DataFrame, version: int | None = None,
                        touched: Sequence[int] | None = None) -> None:
    """Fit the rows of a feed into the stored history.

    A version that arrives late takes its place between those stored before, which
    changes how long its predecessor was valid. Re-sent rows change nothing.
    Only the buckets of orders in the feed are rewritten.
    """
    touched = table.touched(feed) if touched is None else touched
    if not touched:
        return
    if version is None:
        latest = table.latest_version()
        version = 0 if latest is None else latest + 1
    versions = table.read(touched).drop("valid_to").unionByName(feed).distinct()
    table.replace_buckets(versions.withColumn("valid_to", F.lead("modified_at").over(_by_time())),
                          touched, version)


def status_entries(history: DataFrame) -> DataFrame:
    """(order_id, change_day, status) of versions that brought an order into a status."""
    before = F.lag(F.struct("status")).over(_by_time())
    return (history.select("order_id", "modified_at", "status", before.alias("before"))
            .where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
            .select("order_id", F.to_date("modified_at").alias("change_day"), "status").distinct())

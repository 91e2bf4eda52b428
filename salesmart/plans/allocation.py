"""Handing out stock to the lines of orders that wait to be shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_open_orders(current_orders: DataFrame, lines: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Give each product's stock to its open lines, oldest order first.

    What earlier lines ask for is summed in two steps, over the days before and then within
    the day, so the lines of a popular product are spread over many tasks. Orders
    without a date come last. Products that are unknown or have negative stock have none.
    """
    waiting = current_orders.where(F.col("ship_date").isNull()).select("order_id", "order_date")
    opened = (lines.where(F.col("order_qty") > 0).join(waiting, "order_id")
              .withColumn("day", F.coalesce(F.to_date("order_date"), F.lit("9999-12-31").cast("date"))))
    earlier_days = (Window.partitionBy("product_id").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    within_day = (Window.partitionBy("product_id", "day")
                  .orderBy(F.asc_nulls_last("order_date"), "order_id", "line_id")
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = (opened.groupBy("product_id", "day").agg(F.sum("order_qty").alias("asked"))
            .select("product_id", "day", F.coalesce(F.sum("asked").over(earlier_days), F.lit(0))
                    .alias("days_before")))
    stock = products.select("product_id", F.greatest("units_in_stock", F.lit(0)).alias("stock"))
    left = (F.coalesce("stock", F.lit(0)) - F.col("days_before")
            - F.coalesce(F.sum("order_qty").over(within_day), F.lit(0)))
    return (opened.join(days, ["product_id", "day"]).join(stock, "product_id", "left")
            .withColumn("allocated_qty", F.greatest(F.least(left, F.col("order_qty")), F.lit(0))
                        .cast("long"))
            .select("line_id", "order_id", "product_id", "order_qty", "allocated_qty",
                    F.min(F.col("allocated_qty") == F.col("order_qty"))
                    .over(Window.partitionBy("order_id")).alias("order_ready")))

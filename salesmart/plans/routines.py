"""Routines of the marts: order summaries, product search and a keyed title patch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import TOTAL_TYPE, line_value
from salesmart.functions.text import full_name, starts_with_pattern
from salesmart.operators.patches import apply_overrides

PAID_BY_CARD = "Placeno karticom"  # card label when the order has a credit card id
NOT_PAID_BY_CARD = "Nije placeno karticom"  # card label when it has none

TITLE_FIELDS = ("title", "type", "price", "pub_name", "pub_city", "pub_country")


def _summaries(orders_shipping: DataFrame, mart_lines: DataFrame) -> DataFrame:
    totals = mart_lines.groupBy("order_id").agg(
        F.sum(line_value()).cast(TOTAL_TYPE).alias("discounted_total"))
    return orders_shipping.join(totals, "order_id").select(
        "order_id",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "ship_city", "discounted_total",
        F.when(F.col("credit_card_id").isNotNull(), F.lit(PAID_BY_CARD))
        .otherwise(F.lit(NOT_PAID_BY_CARD)).alias("card_label"))


def order_summaries(orders_shipping: DataFrame, mart_lines: DataFrame) -> DataFrame:
    """Buyer, ship city, discounted value and card label of every seller-mart order with
    at least one mart line. Lines with no discount value add nothing to the total."""
    return _summaries(orders_shipping, mart_lines)


def order_summary(orders_shipping: DataFrame, mart_lines: DataFrame, order_id: int) -> DataFrame:
    """The summary of one order; no row for an unknown order or one without mart lines.

    The order id filter reaches both scans, so only that order's rows are read.
    """
    one = F.col("order_id") == F.lit(order_id)
    return _summaries(orders_shipping.where(one), mart_lines.where(one)).drop("order_id")


def search_products(products_category: DataFrame, category: str | None = None,
                    weight=None) -> DataFrame:
    """Loaded products whose category starts with ``category`` (case ignored, ``%`` and
    ``_`` act as wildcards) or whose weight is strictly above ``weight``. A missing
    parameter matches nothing, so a call without parameters returns no rows."""
    by_category = starts_with_pattern("category_name", category)
    by_weight = F.lit(False) if weight is None else (F.col("weight") > F.lit(weight))
    return products_category.where(by_category | by_weight)


def patch_title(loaded_titles: DataFrame, title_id: str, title: str | None = None,
                type: str | None = None, price=None, pub_name: str | None = None,
                pub_city: str | None = None, pub_country: str | None = None) -> DataFrame:
    """The titles table after one keyed partial update; a missing value keeps the field.

    An unknown id changes nothing and a repeated call changes nothing more.
    """
    spark = loaded_titles.sparkSession
    schema = loaded_titles.schema
    values = {"title": title, "type": type, "price": price, "pub_name": pub_name,
              "pub_city": pub_city, "pub_country": pub_country}
    override = spark.range(1).select(
        F.lit(title_id).alias("_key"),
        *[F.lit(v).cast(schema[f].dataType).alias(f) for f, v in values.items()])
    return apply_overrides(loaded_titles, F.col("title_id"), override, list(TITLE_FIELDS))

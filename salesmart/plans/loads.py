"""Mart loads: raw sources in, one staged mart table out.

Every join is an inner join, so a row whose lookup key is null or unknown is
left out, as the marts require. Lookups against the fixed-size catalogue
tables are small enough for Spark to broadcast on its own size estimate; the
growing tables (orders, people) are joined by a shuffle on the key, with
adaptive execution splitting a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import with_dense_keys

UNKNOWN_PUBLISHER = "nepoznat izdavac"  # label for a publisher with no name


def load_products_category(products: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Territory-mart products with their category name; missing weight becomes 0."""
    classes = product_classes.select("subcategory_id", "category_name")
    return (products.join(classes, "subcategory_id")
            .select("product_id", "name", "product_number", "color", "category_name",
                    F.coalesce(F.col("weight"), F.lit(0)).cast("decimal(18,2)").alias("weight")))


def load_products_subcategory(products: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Seller-mart products with their subcategory name."""
    classes = product_classes.select("subcategory_id", "subcategory_name")
    return (products.join(classes, "subcategory_id")
            .select("product_id", "name", "product_number", "color", "subcategory_name"))


def _buyers(people: DataFrame) -> DataFrame:
    return people.select(F.col("person_id").alias("customer_id"),
                         F.col("first_name").alias("customer_first_name"),
                         F.col("last_name").alias("customer_last_name"))


def load_orders_territory(current_orders: DataFrame, people: DataFrame) -> DataFrame:
    """Territory-mart orders: current orders with buyer names, territory and carrier."""
    return (current_orders.where(F.col("territory_id").isNotNull())
            .join(_buyers(people), "customer_id")
            .select("order_id", "order_date", "ship_date", "customer_first_name",
                    "customer_last_name", "territory_name", "territory_group", "ship_method"))


def load_orders_shipping(current_orders: DataFrame, people: DataFrame) -> DataFrame:
    """Seller-mart orders: current orders with buyer names, ship city, card and salesperson."""
    return (current_orders.join(_buyers(people), "customer_id")
            .select("order_id", "order_date", "ship_date", "credit_card_id",
                    "customer_first_name", "customer_last_name", "ship_city",
                    "salesperson_id", "ship_method"))


def load_order_lines(distinct_lines: DataFrame) -> DataFrame:
    """Territory-mart lines numbered 1, 2, 3 ... by (order_id, line_id)."""
    lines = distinct_lines.select("order_id", "line_id", "product_id", "unit_price",
                                  "order_qty", "unit_discount")
    keyed = with_dense_keys(lines, ["order_id", "line_id"], "line_key")
    return keyed.select("line_key", "order_id", "product_id", "unit_price", "order_qty",
                        "unit_discount")


def with_offer_text(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines whose (offer, product) pair is an offer row, with the offer's text."""
    offer_text = offers.select(F.col("offer_id").alias("special_offer_id"), "product_id",
                               F.col("description").alias("offer_description"))
    return lines.join(offer_text, ["special_offer_id", "product_id"])


def seller_lines(distinct_lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Seller-mart lines before numbering: lines whose (offer, product) pair is an offer row."""
    return (with_offer_text(distinct_lines, offers)
            .select("order_id", "line_id", "product_id", "unit_price", "order_qty",
                    "unit_discount", "offer_description"))


def load_order_lines_offer(distinct_lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Seller-mart lines with the offer text, numbered by (order_id, line_id)."""
    keyed = with_dense_keys(seller_lines(distinct_lines, offers), ["order_id", "line_id"],
                            "line_key")
    return keyed.select("order_id", "product_id", "unit_price", "order_qty", "unit_discount",
                        "offer_description", "line_key")


def load_salespeople(people: DataFrame) -> DataFrame:
    """Seller-mart salespeople: one row per salesperson and e-mail address."""
    return (people.where((F.col("person_type") == "SP") & F.col("job_title").isNotNull())
            .select(F.col("person_id").alias("salesperson_id"), "first_name", "last_name",
                    "job_title", F.explode("emails").alias("email")))


def load_employees(people: DataFrame) -> DataFrame:
    """Books-mart employees: people with a job title."""
    return (people.where(F.col("job_title").isNotNull())
            .select(F.col("person_id").cast("string").alias("employee_id"), "first_name",
                    "last_name", "hire_date", "job_title"))


def load_titles(titles: DataFrame, unknown_publisher: str = UNKNOWN_PUBLISHER) -> DataFrame:
    """Books-mart titles with publisher data; titles without a publisher are left out."""
    return (titles.where(F.col("pub_id").isNotNull())
            .select("title_id", "title", "type", "price",
                    F.coalesce(F.col("pub_name"), F.lit(unknown_publisher)).alias("pub_name"),
                    "pub_city", "pub_country"))


def load_store_sales(book_sales: DataFrame) -> DataFrame:
    """Books-mart sales: one row per distinct (store, order, title, date, quantity)."""
    return book_sales.select("store_id", "ord_num", "title_id", "ord_date", "qty").distinct()


def load_stores(stores: DataFrame) -> DataFrame:
    """Books-mart stores with name and city."""
    return stores.select("store_id", "store_name", "city")

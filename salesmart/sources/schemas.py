"""Declared schemas of the raw source tables.

Reading with a declared schema keeps jobs independent of schema inference and
lets Spark read only the columns a plan needs.
"""

from pyspark.sql import types as T

_ts = T.TimestampNTZType()
_money = T.DecimalType(19, 4)


def _fields(*specs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


DEPARTMENT = T.StructType([
    T.StructField("department", T.StringType(), True),
    T.StructField("start_date", _ts, True),
    T.StructField("end_date", _ts, True),
])

SOURCE_SCHEMAS = {
    "product_classes": _fields(
        ("subcategory_id", T.IntegerType()), ("subcategory_name", T.StringType()),
        ("category_id", T.IntegerType()), ("category_name", T.StringType())),
    "products": _fields(
        ("product_id", T.LongType()), ("name", T.StringType()),
        ("product_number", T.StringType()), ("color", T.StringType()),
        ("weight", T.DecimalType(8, 2)), ("list_price", _money),
        ("subcategory_id", T.IntegerType()), ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()), ("units_in_stock", T.ShortType()),
        ("sell_start_date", _ts), ("sell_end_date", _ts)),
    "offers": _fields(
        ("offer_id", T.IntegerType()), ("product_id", T.LongType()),
        ("description", T.StringType()), ("discount_pct", T.DecimalType(10, 4)),
        ("start_date", _ts), ("end_date", _ts)),
    "people": _fields(
        ("person_id", T.LongType()), ("person_type", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("emails", T.ArrayType(T.StringType(), True)), ("address", T.StringType()),
        ("city", T.StringType()), ("hire_date", _ts), ("job_title", T.StringType()),
        ("departments", T.ArrayType(DEPARTMENT, True)), ("modified_at", _ts)),
    "order_headers": _fields(
        ("order_id", T.LongType()), ("order_date", _ts), ("due_date", _ts),
        ("ship_date", _ts), ("status", T.ByteType()), ("customer_id", T.LongType()),
        ("salesperson_id", T.LongType()), ("territory_id", T.IntegerType()),
        ("territory_name", T.StringType()), ("territory_group", T.StringType()),
        ("ship_method_id", T.IntegerType()), ("ship_method", T.StringType()),
        ("ship_city", T.StringType()), ("credit_card_id", T.LongType()),
        ("subtotal", _money), ("tax_amount", _money), ("freight", _money),
        ("total_due", _money), ("modified_at", _ts)),
    "order_lines": _fields(
        ("order_id", T.LongType()), ("line_id", T.LongType()), ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()), ("order_qty", T.ShortType()),
        ("unit_price", _money), ("unit_discount", _money),
        ("carrier_tracking", T.StringType()), ("modified_at", _ts)),
    "purchase_lines": _fields(
        ("purchase_order_id", T.LongType()), ("line_no", T.IntegerType()),
        ("order_date", _ts), ("ship_method_id", T.IntegerType()),
        ("ship_method", T.StringType()), ("freight", _money), ("product_id", T.LongType()),
        ("order_qty", T.IntegerType()), ("unit_price", _money), ("line_total", _money),
        ("received_qty", T.DecimalType(8, 2)), ("rejected_qty", T.DecimalType(8, 2)),
        ("modified_at", _ts)),
    "titles": _fields(
        ("title_id", T.StringType()), ("title", T.StringType()), ("type", T.StringType()),
        ("price", _money), ("pub_id", T.StringType()), ("pub_name", T.StringType()),
        ("pub_city", T.StringType()), ("pub_country", T.StringType()),
        ("author_ids", T.ArrayType(T.StringType(), True)), ("pubdate", _ts)),
    "title_patches": _fields(
        ("patch_id", T.LongType()), ("title_id", T.StringType()), ("title", T.StringType()),
        ("type", T.StringType()), ("price", _money), ("pub_name", T.StringType()),
        ("pub_city", T.StringType()), ("pub_country", T.StringType()),
        ("requested_at", _ts)),
    "stores": _fields(
        ("store_id", T.StringType()), ("store_name", T.StringType()),
        ("address", T.StringType()), ("city", T.StringType())),
    "book_sales": _fields(
        ("store_id", T.StringType()), ("ord_num", T.StringType()),
        ("title_id", T.StringType()), ("ord_date", _ts), ("qty", T.ShortType()),
        ("payterms", T.StringType())),
    "store_stock": _fields(
        ("count_id", T.LongType()), ("store_id", T.StringType()), ("title_id", T.StringType()),
        ("stock_date", _ts), ("shelf", T.StringType()), ("copies", T.IntegerType())),
    "incomes": _fields(
        ("income_id", T.LongType()), ("person_id", T.LongType()), ("pay_month", _ts),
        ("employer", T.StringType()), ("gross", _money), ("net", _money)),
}

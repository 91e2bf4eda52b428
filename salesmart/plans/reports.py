"""Parameterised reports over the raw sources.

Each report takes DataFrames and returns a lazy DataFrame. Parameters default
to the values the marts' standard reports use. Plans aggregate the large line
tables before joining them where the join keys allow it, and apply row-level
filters on line and purchase columns before re-sent copies are removed, since
copies are identical.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    day_month_year, days_crossed, in_month_of_years, in_years, timestamp_literal,
)
from salesmart.functions.money import TOTAL_TYPE, gross_value, line_value, round_percent
from salesmart.functions.text import (
    blank_count, contains_text, full_name, matches_any, starts_with_text, text_key,
)
from salesmart.plans.inputs import (
    current_orders, distinct_lines, distinct_purchase_lines, distinct_sales,
)

SAME_CARRIER = "Jedna kompanija"   # verdict when one carrier leads both rankings
DIFFERENT_CARRIERS = "Vise kompanija"  # verdict when two carriers lead
PIECES = "kom"  # unit word ending a discontinued-sales label


def report_tenured_headcount(people: DataFrame, years: int = 10,
                             as_of=dt.datetime(2015, 1, 1)) -> DataFrame:
    """Open department assignments of employees hired more than ``years`` calendar years
    before ``as_of``, counted per department, largest first."""
    as_of_year = F.year(timestamp_literal(as_of))
    staff = people.where(F.col("hire_date").isNotNull()
                         & ((as_of_year - F.year("hire_date")) > years))
    assignments = staff.select(F.explode("departments").alias("d"))
    return (assignments.where(F.col("d.end_date").isNull())
            .groupBy(F.col("d.department").alias("department"))
            .agg(F.count(F.lit(1)).alias("employees"))
            .orderBy(F.desc("employees")))


def report_monthly_purchases(purchase_lines: DataFrame, year: int = 2012,
                             freight_from=500, freight_to=2500, carrier: str = "CARGO",
                             rejected_over=100) -> DataFrame:
    """Per month of one year: line value, received quantity and heavily rejected lines,
    for purchases with freight in range shipped by a carrier whose name holds ``carrier``."""
    qualifying = purchase_lines.where(
        in_years("order_date", [year])
        & F.col("freight").between(F.lit(freight_from), F.lit(freight_to))
        & contains_text("ship_method", carrier))
    lines = distinct_purchase_lines(qualifying)
    return (lines.groupBy(F.month("order_date").alias("month"))
            .agg(F.sum("line_total").cast(TOTAL_TYPE).alias("line_value"),
                 F.sum("received_qty").cast("decimal(38,2)").alias("received"),
                 F.count_if(F.col("rejected_qty") > rejected_over).cast("bigint")
                 .alias("rejected_lines")))


def report_seller_discounted_orders(order_headers: DataFrame, order_lines: DataFrame,
                                    people: DataFrame, years: Sequence[int] = (2011, 2012),
                                    territories: Sequence[str] = ("United Kingdom", "France",
                                                                  "Canada"),
                                    min_lines: int = 2) -> DataFrame:
    """Per salesperson, orders in the years and territories with at least ``min_lines``
    discounted lines."""
    orders = current_orders(order_headers.where(in_years("order_date", years)))
    orders = orders.where(matches_any("territory_name", territories))
    sellers = people.where((F.col("person_type") == "SP") & F.col("hire_date").isNotNull()) \
        .select(F.col("person_id").alias("salesperson_id"))
    discounted = (distinct_lines(order_lines.where(F.col("unit_discount") > 0), ["order_id"])
                  .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_lines).select("order_id"))
    return (orders.join(sellers, "salesperson_id", "left_semi")
            .join(discounted, "order_id", "left_semi")
            .groupBy("salesperson_id").agg(F.count(F.lit(1)).alias("orders"))
            .select("orders", "salesperson_id"))


def product_code(name, supplier_name, product_id) -> F.Column:
    """First two letters of the name, '/', the two letters after the supplier name's first
    blank, then a one-digit id followed by 'a' or a longer id reversed."""
    id_text = F.col(product_id).cast("string")
    after_blank = F.substr(F.col(supplier_name), F.instr(F.col(supplier_name), " ") + 1,
                           F.lit(2))
    tail = F.when(F.char_length(id_text) == 1, F.concat(id_text, F.lit("a"))) \
        .otherwise(F.reverse(id_text))
    return F.concat(F.left(F.col(name), F.lit(2)), F.lit("/"), after_blank, tail)


def report_product_codes(products: DataFrame, blanks: Sequence[int] = (1, 2)) -> DataFrame:
    """Short product codes for products whose supplier name has 1 or 2 blanks."""
    kept = products.where(F.col("supplier_name").isNotNull()
                          & blank_count("supplier_name").isin(list(blanks)))
    return kept.select("product_id", F.col("name").alias("product_name"), "supplier_name",
                       "units_in_stock",
                       product_code("name", "supplier_name", "product_id").alias("code"))


def report_prefix_search(products_category: DataFrame, code_prefix: str = "A",
                         name_prefix: str = "B") -> DataFrame:
    """Loaded products whose code or name starts with the given prefix, case ignored."""
    return products_category.where(starts_with_text("product_number", code_prefix)
                                   | starts_with_text("name", name_prefix))


def report_category_name_shape(products: DataFrame, product_classes: DataFrame,
                               blanks: int = 2, over: int = 50) -> DataFrame:
    """Categories with more than ``over`` products on sale whose names have exactly
    ``blanks`` blanks and a digit."""
    on_sale = products.where(F.col("sell_end_date").isNull()
                             & F.col("name").rlike("[0-9]")
                             & (blank_count("name") == blanks))
    return (on_sale.join(product_classes.select("subcategory_id", "category_name"),
                         "subcategory_id")
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("products"))
            .where(F.col("products") > over))


def report_discontinued_sales(products: DataFrame, product_classes: DataFrame,
                              order_lines: DataFrame, exclude: str = "Bikes",
                              over: int = 200) -> DataFrame:
    """'<name> <units> kom' for discontinued products outside ``exclude`` subcategories
    that sold more than ``over`` units, grouped by product name."""
    classes = product_classes.where(~contains_text("subcategory_name", exclude)) \
        .select("subcategory_id")
    ended = (products.where(F.col("sell_end_date").isNotNull())
             .join(classes, "subcategory_id", "left_semi").select("product_id", "name"))
    units = (distinct_lines(order_lines.join(ended, "product_id", "left_semi"),
                            ["product_id", "order_qty"])
             .groupBy("product_id").agg(F.sum("order_qty").alias("units")))
    by_name = (units.join(ended, "product_id").groupBy("name")
               .agg(F.sum("units").alias("units")).where(F.col("units") > over))
    return by_name.select(
        F.concat(F.col("name"), F.lit(" "), F.col("units").cast("string"), F.lit(" " + PIECES))
        .alias("label"))


def report_fast_shipments(order_headers: DataFrame, people: DataFrame) -> DataFrame:
    """Orders shipped in fewer days than the truncated mean over all shipped orders."""
    orders = current_orders(order_headers).withColumn(
        "ship_days", days_crossed("order_date", "ship_date"))
    mean = orders.agg(F.expr(
        "if(count(ship_days) = 0, null, sum(ship_days) div count(ship_days))")).scalar()
    fast = orders.where(F.col("ship_days") < mean)
    buyers = people.select(F.col("person_id").alias("customer_id"),
                           full_name("first_name", "last_name").alias("customer_name"))
    return fast.join(buyers, "customer_id").select("order_id", "customer_name", "total_due")


def report_territory_share(order_headers: DataFrame) -> DataFrame:
    """Each territory's share of all current orders, in percent to 2 places.

    Orders are counted once per territory (null included); the denominator is
    the sum of those few counts, so the feed is scanned and shuffled once.
    """
    orders = current_orders(order_headers.select("order_id", "modified_at", "territory_name"))
    per_territory = orders.groupBy("territory_name").agg(F.count(F.lit(1)).alias("n"))
    total = per_territory.agg(F.sum("n")).scalar()
    return (per_territory.where(F.col("territory_name").isNotNull())
            .select("territory_name", round_percent("n", total).alias("percent")))


def report_category_sales(order_lines: DataFrame, products: DataFrame,
                          product_classes: DataFrame, exclude: Sequence[str] = ("Bikes",),
                          colors: Sequence[str] = ("White", "Black"),
                          under: int = 20000) -> DataFrame:
    """Units and undiscounted value per category for products of the given colours
    outside the excluded categories; categories under ``under`` units; largest value first."""
    classes = product_classes.where(~matches_any("category_name", exclude)) \
        .select("subcategory_id", "category_name")
    chosen = (products.where(matches_any("color", colors))
              .join(classes, "subcategory_id").select("product_id", "category_name"))
    lines = distinct_lines(order_lines.join(chosen.select("product_id"), "product_id",
                                            "left_semi"), ["product_id", "order_qty", "unit_price"])
    per_product = lines.groupBy("product_id").agg(
        F.sum("order_qty").alias("units"), F.sum(gross_value()).alias("value"))
    return (per_product.join(chosen, "product_id").groupBy("category_name")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("value").cast(TOTAL_TYPE).alias("value"))
            .where(F.col("units") < under)
            .orderBy(F.desc("value")))


def report_net_income(people: DataFrame, incomes: DataFrame) -> DataFrame:
    """Regular net income per full name, city and address, to 2 places."""
    per_person = incomes.groupBy("person_id").agg(F.sum("net").alias("net"))
    persons = people.where(F.col("city").isNotNull()).select(
        "person_id", full_name("first_name", "last_name").alias("full_name"), "city", "address")
    return (per_person.join(persons, "person_id")
            .groupBy("full_name", "city", "address")
            .agg(F.sum("net").cast("decimal(18,2)").alias("total_net")))


def report_product_buyers(order_headers: DataFrame, order_lines: DataFrame,
                          products: DataFrame, people: DataFrame,
                          product: str = "Front Brakes", month: int = 5,
                          years: Sequence[int] = (2013, 2014), over: int = 5) -> DataFrame:
    """Lines of more than ``over`` units of the named product ordered in ``month`` of the
    years, one row per line and buyer e-mail address; smallest quantity first."""
    wanted = products.where(matches_any("name", [product])).select("product_id")
    lines = distinct_lines(order_lines.where(F.col("order_qty") > over)
                           .join(wanted, "product_id", "left_semi"), ["order_id", "order_qty"])
    orders = current_orders(order_headers.where(in_month_of_years("order_date", month, years)))
    buyers = people.select(F.col("person_id").alias("customer_id"),
                           full_name("first_name", "last_name").alias("customer_name"),
                           "emails")
    return (lines.join(orders.select("order_id", "customer_id", "order_date"), "order_id")
            .join(buyers, "customer_id")
            .select("line_id", "customer_name", F.explode("emails").alias("email"),
                    "order_qty", day_month_year("order_date").alias("order_date_text"))
            .orderBy("order_qty"))


def report_top_supplier(order_lines: DataFrame, products: DataFrame,
                        product_classes: DataFrame, order_headers: DataFrame,
                        category: str = "Seafood") -> DataFrame:
    """The supplier with most units on discounted lines of shipped orders in a category;
    a tie goes to the smallest name."""
    classes = product_classes.where(matches_any("category_name", [category])) \
        .select("subcategory_id")
    supplied = (products.where(F.col("supplier_name").isNotNull())
                .join(classes, "subcategory_id", "left_semi")
                .select("product_id", "supplier_name"))
    lines = distinct_lines(order_lines.where(F.col("unit_discount") > 0)
                           .join(supplied.select("product_id"), "product_id", "left_semi"),
                           ["order_id", "product_id", "order_qty"])
    shipped = current_orders(order_headers).where(F.col("ship_date").isNotNull()) \
        .select("order_id")
    per_product = (lines.join(shipped, "order_id", "left_semi")
                   .groupBy("product_id").agg(F.sum("order_qty").alias("units")))
    return (per_product.join(supplied, "product_id")
            .groupBy("supplier_name").agg(F.sum("units").cast("bigint").alias("units"))
            .orderBy(F.desc("units"), F.asc("supplier_name")).limit(1))


def report_large_discounts(order_lines: DataFrame, order_headers: DataFrame,
                           people: DataFrame, margin=2000) -> DataFrame:
    """Orders whose undiscounted line value exceeds the stored subtotal by more than
    ``margin``; largest subtotal first."""
    gross = distinct_lines(order_lines, ["order_id", "unit_price", "order_qty"]) \
        .groupBy("order_id").agg(F.sum(gross_value()).alias("gross"))
    orders = current_orders(order_headers).select("order_id", "customer_id", "subtotal")
    buyers = people.select(F.col("person_id").alias("customer_id"),
                           full_name("first_name", "last_name").alias("customer_name"))
    return (orders.join(gross, "order_id")
            .where((F.col("subtotal") + F.lit(margin)) < F.col("gross"))
            .join(buyers, "customer_id")
            .select("order_id", "customer_name", "subtotal")
            .orderBy(F.desc("subtotal")))


def report_carrier_leaders(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The carrier with most current orders beside the one with most units, and whether
    they are the same company. Ties go to the smaller carrier id.

    Orders and units are counted per carrier (a handful of rows), and both
    leaders are picked from that small table in one aggregation.
    """
    orders = current_orders(order_headers).select("order_id", "ship_method_id", "ship_method")
    units_per_order = distinct_lines(order_lines, ["order_id", "order_qty"]) \
        .groupBy("order_id").agg(F.sum("order_qty").alias("units"))
    per_carrier = (orders.join(units_per_order, "order_id", "left")
                   .groupBy("ship_method_id")
                   .agg(F.min("ship_method").alias("name"), F.count(F.lit(1)).alias("orders"),
                        F.sum("units").alias("units")))
    carrier = F.struct("ship_method_id", "name", "orders", "units")
    leaders = per_carrier.agg(
        F.max_by(carrier, F.struct(F.col("orders"), -F.col("ship_method_id"))).alias("o"),
        F.max_by(carrier, F.when(F.col("units").isNotNull(),
                                 F.struct(F.col("units"), -F.col("ship_method_id")))).alias("u"))
    return leaders.where(F.col("u").isNotNull()).select(
        F.col("o.name").alias("orders_carrier"), F.col("o.orders").cast("bigint").alias("orders"),
        F.col("u.name").alias("units_carrier"), F.col("u.units").cast("bigint").alias("units"),
        F.when(F.col("o.ship_method_id") == F.col("u.ship_method_id"), F.lit(SAME_CARRIER))
        .otherwise(F.lit(DIFFERENT_CARRIERS)).alias("verdict"))


def report_title_search(loaded_titles: DataFrame, text: str = "a") -> DataFrame:
    """Loaded titles whose text contains ``text``, case ignored."""
    return loaded_titles.where(contains_text("title", text)).select("title_id", "title")


def authorships(titles: DataFrame) -> DataFrame:
    """One row per title and author id in its list."""
    return titles.select("title_id", "title", F.explode("author_ids").alias("author_id"))


def report_title_authors(titles: DataFrame) -> DataFrame:
    """One row per authorship: title, title id, author id."""
    return authorships(titles).select("title", "title_id", "author_id")


def report_title_quantities(book_sales: DataFrame) -> DataFrame:
    """Units sold per title id (upper-cased, trailing blanks removed)."""
    return (distinct_sales(book_sales)
            .groupBy(F.upper(F.rtrim("title_id")).alias("title_id"))
            .agg(F.sum("qty").cast("bigint").alias("quantity")))


def report_store_title_mix(book_sales: DataFrame, titles: DataFrame) -> DataFrame:
    """Copies sold per store and title type, with each type's share of the store's copies.

    Sales of unknown titles form a row with a null type. A title id that several titles
    share counts once, under the smallest type.
    """
    kinds = (titles.groupBy(text_key("title_id").alias("title_key"))
             .agg(F.min(F.lower(F.rtrim("type"))).alias("type")))
    per_title = (distinct_sales(book_sales)
                 .groupBy(F.upper(F.rtrim("store_id")).alias("store_id"),
                          text_key("title_id").alias("title_key"))
                 .agg(F.sum("qty").cast("bigint").alias("copies")))
    sold = (per_title.join(kinds, "title_key", "left").groupBy("store_id", "type")
            .agg(F.sum("copies").alias("copies")))
    totals = sold.groupBy("store_id").agg(F.sum("copies").alias("total"))
    return (sold.join(totals, "store_id")
            .select("store_id", "type", "copies",
                    F.when(F.col("total") != 0, round_percent("copies", "total")).alias("percent")))


def report_prolific_author_titles(titles: DataFrame, book_sales: DataFrame,
                                  min_titles: int = 2, over: int = 30) -> DataFrame:
    """Copies sold per title text for titles having an author of at least ``min_titles``
    titles, where more than ``over`` copies sold."""
    pairs = authorships(titles).select("title_id", "author_id").distinct()
    prolific = (pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_titles).select("author_id"))
    qualifying = (pairs.join(prolific, "author_id", "left_semi").select("title_id").distinct())
    chosen = (titles.join(qualifying, "title_id", "left_semi")
              .select(text_key("title_id").alias("tkey"), "title"))
    sold = (distinct_sales(book_sales)
            .groupBy(text_key("title_id").alias("tkey"))
            .agg(F.sum("qty").alias("qty")))
    return (sold.join(chosen, "tkey").groupBy("title")
            .agg(F.sum("qty").cast("bigint").alias("quantity"))
            .where(F.col("quantity") > over))


def report_monthly_territory_sales(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per territory (null kept as its own row) and order month: current orders with at
    least one line and their discounted value.

    Lines are summed per order before the join, so the shuffle carries one row
    per order rather than every line.
    """
    per_order = distinct_lines(
        order_lines, ["order_id", "unit_price", "order_qty", "unit_discount"]
    ).groupBy("order_id").agg(F.sum(line_value()).alias("value"))
    orders = current_orders(order_headers.select("order_id", "modified_at", "order_date",
                                                 "territory_name"))
    return (orders.join(per_order, "order_id")
            .groupBy("territory_name",
                     F.trunc("order_date", "month").cast("date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("value").cast(TOTAL_TYPE).alias("discounted_value")))


def report_salesperson_performance(order_headers: DataFrame, order_lines: DataFrame,
                                   people: DataFrame) -> DataFrame:
    """Per salesperson and order year: current orders with lines, their discounted value
    and the mean unit discount over those lines (null discounts ignored)."""
    per_order = distinct_lines(
        order_lines, ["order_id", "unit_price", "order_qty", "unit_discount"]
    ).groupBy("order_id").agg(
        F.sum(line_value()).alias("value"), F.sum("unit_discount").alias("discount_sum"),
        F.count("unit_discount").alias("discount_n"))
    orders = current_orders(order_headers.select("order_id", "modified_at", "order_date",
                                                 "salesperson_id"))
    sellers = people.where(F.col("person_type") == "SP").select(
        F.col("person_id").alias("salesperson_id"),
        full_name("first_name", "last_name").alias("salesperson_name"))
    return (orders.join(per_order, "order_id").join(sellers, "salesperson_id")
            .groupBy("salesperson_id", "salesperson_name",
                     F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("value").cast(TOTAL_TYPE).alias("discounted_value"),
                 (F.sum("discount_sum") / F.sum("discount_n")).cast("decimal(10,4)")
                 .alias("mean_discount")))


def build_customer_profiles(people: DataFrame, order_headers: DataFrame, order_lines: DataFrame,
                            products: DataFrame, product_classes: DataFrame) -> DataFrame:
    """One row per person with a current order: number of orders, first and last order date,
    units, discounted value and the category with the most units (ties to the smallest name).

    Lines without a category count in all but ``top_category``; lines without a discount
    add units but no value.
    """
    orders = current_orders(order_headers.select(
        "order_id", "modified_at", "customer_id", "order_date")).where("customer_id is not null")
    bought = distinct_lines(
        order_lines, ["order_id", "product_id", "unit_price", "order_qty", "unit_discount"]
    ).groupBy("order_id", "product_id").agg(
        F.sum("order_qty").alias("units"), F.sum(line_value()).alias("value"))
    categories = products.join(product_classes, "subcategory_id").select(
        "product_id", "category_name")
    per_category = (bought.join(orders.select("order_id", "customer_id"), "order_id")
                    .join(categories, "product_id", "left")
                    .groupBy("customer_id", "category_name")
                    .agg(F.sum("units").alias("units"), F.sum("value").alias("value")))
    most = F.when(F.col("category_name").isNotNull(), F.struct(-F.col("units"), "category_name"))
    spent = per_category.groupBy("customer_id").agg(
        F.sum("units").alias("units"), F.sum("value").alias("value"),
        F.min(most)["category_name"].alias("top_category"))
    placed = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    names = people.select(F.col("person_id").alias("customer_id"),
                          full_name("first_name", "last_name").alias("customer_name"))
    return (placed.join(names, "customer_id").join(spent, "customer_id", "left")
            .select("customer_id", "customer_name", "orders", "first_order", "last_order",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("value", F.lit(0)).cast(TOTAL_TYPE).alias("order_value"),
                    "top_category"))


def report_gross_margins(order_lines: DataFrame, order_headers: DataFrame,
                         purchase_lines: DataFrame) -> DataFrame:
    """Per product and order year: units, discounted sales value, cost and margin.

    A unit costs what the latest purchase of its product up to the order date did. Units
    sold before any purchase are counted apart. Lines without a discount are left out.

    Sales are summed per product and order date before they meet the purchases, so the
    ordered pass over a product's history sees its dates, not its lines.
    """
    dates = current_orders(order_headers.select("order_id", "modified_at", "order_date"))
    sold = (distinct_lines(order_lines.where(F.col("unit_discount").isNotNull()),
                           ["order_id", "product_id", "unit_price", "order_qty", "unit_discount"])
            .join(dates.select("order_id", "order_date"), "order_id")
            .groupBy("product_id", "order_date")
            .agg(F.sum("order_qty").alias("units"), F.sum(line_value()).alias("value")))
    costs = purchase_lines.groupBy("product_id", "order_date").agg(
        F.max_by("unit_price", F.struct("purchase_order_id", "line_no")).alias("cost"))
    so_far = Window.partitionBy("product_id").orderBy(
        "order_date", F.col("cost").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    history = (costs.unionByName(sold, allowMissingColumns=True)
               .withColumn("unit_cost", F.last("cost", ignorenulls=True).over(so_far))
               .where(F.col("units").isNotNull()))
    known = F.col("unit_cost").isNotNull()

    def total(value, when, kind: str):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(kind)
    return (history.groupBy("product_id", F.year("order_date").alias("order_year"))
            .agg(total(F.col("units"), known, "bigint").alias("units"),
                 total(F.col("value"), known, TOTAL_TYPE).alias("sales_value"),
                 total(F.col("units") * F.col("unit_cost"), known, TOTAL_TYPE).alias("cost_value"),
                 total(F.col("units"), ~known, "bigint").alias("uncosted_units"))
            .select("product_id", "order_year", "units", "sales_value", "cost_value",
                    (F.col("sales_value") - F.col("cost_value")).cast(TOTAL_TYPE).alias("margin"),
                    "uncosted_units"))

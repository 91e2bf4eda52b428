"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding one Parquet file per raw table
(``<source_dir>/<table>.parquet``). Jobs that write tables put them in a fresh
folder below the session's shared checkpoint folder and return what they
wrote, read back. Use the plan functions in ``salesmart.plans`` directly to
pass other DataFrames, parameters or output folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import layout
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import allocation, analytics, catalogue, history, identity, inputs, loads, marts, quality, references, reports, routines, stock, tables, trends
from salesmart.session import new_work_dir
from salesmart.sources import SOURCE_SCHEMAS, read_source


def _reader(spark: SparkSession, source_dir: str):
    return lambda name: read_source(spark, source_dir, name)


# line columns each kind of job needs; de-duplicating only these lets scans prune
MART_LINE_COLUMNS = ["order_id", "product_id", "unit_price", "order_qty", "unit_discount"]
OFFER_LINE_COLUMNS = MART_LINE_COLUMNS + ["special_offer_id"]
VALUE_LINE_COLUMNS = ["order_id", "unit_price", "order_qty", "unit_discount"]


def _lines(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return inputs.distinct_lines(read_source(spark, source_dir, "order_lines"), columns)


# ---- loads ---------------------------------------------------------------

def load_products_category(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_products_category(r("products"), r("product_classes"))


def load_products_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_products_subcategory(r("products"), r("product_classes"))


def load_orders_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_orders_territory(inputs.current_orders(r("order_headers")), r("people"))


def load_orders_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_orders_shipping(inputs.current_orders(r("order_headers")), r("people"))


def load_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_order_lines(inputs.distinct_lines(r("order_lines"), MART_LINE_COLUMNS))


def load_order_lines_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return loads.load_order_lines_offer(
        inputs.distinct_lines(r("order_lines"), OFFER_LINE_COLUMNS), r("offers"))


def load_salespeople(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_salespeople(read_source(spark, source_dir, "people"))


def load_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_employees(read_source(spark, source_dir, "people"))


def load_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_titles(read_source(spark, source_dir, "titles"))


def load_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_store_sales(read_source(spark, source_dir, "book_sales"))


def load_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_stores(read_source(spark, source_dir, "stores"))


# ---- shared inputs -------------------------------------------------------

def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.current_orders(read_source(spark, source_dir, "order_headers"))


def distinct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.distinct_lines(read_source(spark, source_dir, "order_lines"))


# ---- reports -------------------------------------------------------------

def report_tenured_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_tenured_headcount(read_source(spark, source_dir, "people"))


def report_monthly_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_monthly_purchases(read_source(spark, source_dir, "purchase_lines"))


def report_seller_discounted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_seller_discounted_orders(r("order_headers"), r("order_lines"),
                                                   r("people"))


def report_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_product_codes(read_source(spark, source_dir, "products"))


def report_prefix_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_prefix_search(load_products_category(spark, source_dir))


def report_category_name_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_category_name_shape(r("products"), r("product_classes"))


def report_discontinued_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_discontinued_sales(r("products"), r("product_classes"),
                                             r("order_lines"))


def report_fast_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_fast_shipments(r("order_headers"), r("people"))


def report_territory_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_territory_share(read_source(spark, source_dir, "order_headers"))


def report_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_category_sales(r("order_lines"), r("products"), r("product_classes"))


def report_net_income(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_net_income(r("people"), r("incomes"))


def report_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_product_buyers(r("order_headers"), r("order_lines"), r("products"),
                                         r("people"))


def report_top_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_top_supplier(r("order_lines"), r("products"), r("product_classes"),
                                       r("order_headers"))


def report_large_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_large_discounts(r("order_lines"), r("order_headers"), r("people"))


def report_carrier_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_carrier_leaders(r("order_headers"), r("order_lines"))


def report_title_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_title_search(load_titles(spark, source_dir))


def report_prolific_author_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_prolific_author_titles(r("titles"), r("book_sales"))


def report_title_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_title_quantities(read_source(spark, source_dir, "book_sales"))


def report_store_title_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_store_title_mix(read_source(spark, source_dir, "book_sales"),
                                          read_source(spark, source_dir, "titles"))


def report_title_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_title_authors(read_source(spark, source_dir, "titles"))


# ---- routines ------------------------------------------------------------

def _seller_mart(spark: SparkSession, source_dir: str, order_id: int | None = None):
    """Seller-mart orders and (unnumbered) lines, optionally of one order only.

    Copies of a line are identical, so the order filter is applied to the raw
    lines before re-sent copies are removed and reaches the line scan.
    """
    from pyspark.sql import functions as F
    r = _reader(spark, source_dir)
    raw_lines = r("order_lines")
    if order_id is not None:
        raw_lines = raw_lines.where(F.col("order_id") == F.lit(order_id))
    orders = loads.load_orders_shipping(inputs.current_orders(r("order_headers")), r("people"))
    lines = loads.seller_lines(inputs.distinct_lines(raw_lines, OFFER_LINE_COLUMNS), r("offers"))
    return orders, lines


def order_summary(spark: SparkSession, source_dir: str, order_id: int = 50003) -> DataFrame:
    orders, lines = _seller_mart(spark, source_dir, order_id)
    return routines.order_summary(orders, lines, order_id)


def order_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, lines = _seller_mart(spark, source_dir)
    return routines.order_summaries(orders, lines)


def search_products(spark: SparkSession, source_dir: str, category: str | None = "C",
                    weight=None) -> DataFrame:
    return routines.search_products(load_products_category(spark, source_dir), category, weight)


def patch_title(spark: SparkSession, source_dir: str, title_id: str | None = None,
                type: str | None = "business", price="3.0000", **fields) -> DataFrame:
    """Patch one loaded title (by default the smallest id) and write the result as a new
    snapshot; returns the snapshot read back."""
    from decimal import Decimal

    from pyspark.sql import functions as F

    from salesmart.operators.snapshots import SnapshotStore
    from salesmart.session import new_work_dir
    titles = load_titles(spark, source_dir)
    if title_id is None:
        title_id = titles.agg(F.min("title_id")).first()[0]
    patched = routines.patch_title(titles, title_id, type=type,
                                   price=None if price is None else Decimal(str(price)), **fields)
    store = SnapshotStore(spark, new_work_dir(spark, "patch_title"))
    version = store.next_version()
    store.write({"titles": patched}, version, note=f"patch {title_id}")
    return store.read("titles", version)


# ---- quality -------------------------------------------------------------

def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_primary_keys(_tables(spark, source_dir, quality.PRIMARY_KEYS))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["order_lines", "order_headers", "products", "product_classes", "offers", "people",
             "book_sales", "stores", "titles", "incomes", "purchase_lines"]
    return quality.audit_foreign_keys(_tables(spark, source_dir, names))


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_not_null(_tables(spark, source_dir, quality.REQUIRED_COLUMNS))


def audit_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    names = {t for t, _, _ in quality.TEXT_WIDTHS}
    return quality.audit_type_bounds(_tables(spark, source_dir, names))


def _checked_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return quality.line_checks(inputs.distinct_lines(r("order_lines")), r("order_headers"),
                               r("products"), r("offers"))


def quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split distinct lines into a clean table and a quarantine table with reasons (both
    written under one snapshot version); returns the quarantine read back."""
    from salesmart.operators.snapshots import SnapshotStore
    from salesmart.session import new_work_dir
    checked = _checked_lines(spark, source_dir).checkpoint()
    store = SnapshotStore(spark, new_work_dir(spark, "quarantine_order_lines"))
    version = store.next_version()
    store.write({"clean_lines": quality.clean_order_lines(checked),
                 "quarantined_lines": quality.quarantine_order_lines(checked)}, version)
    return store.read("quarantined_lines", version)


def validate_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check current orders; failing orders and reasons are written to a quarantine table
    and returned read back."""
    from salesmart.operators.snapshots import SnapshotStore
    from salesmart.session import new_work_dir
    r = _reader(spark, source_dir)
    checked = quality.order_checks(inputs.current_orders(r("order_headers")), r("people"))
    store = SnapshotStore(spark, new_work_dir(spark, "validate_order_headers"))
    version = store.next_version()
    store.write({"quarantined_orders": quality.validate_order_headers(checked)}, version)
    return store.read("quarantined_orders", version)


def reconcile_order_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return quality.reconcile_order_subtotals(inputs.current_orders(r("order_headers")),
                                             inputs.distinct_lines(r("order_lines"),
                                                                   VALUE_LINE_COLUMNS))


# ---- stored tables ---------------------------------------------------------

def _store(spark: SparkSession, job: str):
    from salesmart.operators.snapshots import SnapshotStore
    from salesmart.session import new_work_dir
    return SnapshotStore(spark, new_work_dir(spark, job))


def current_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole order feed into a stored current-orders table; returns it."""
    from salesmart.session import new_work_dir
    table = tables.current_orders_table(spark, new_work_dir(spark, "current_order_headers"))
    tables.merge_current_orders(table, read_source(spark, source_dir, "order_headers"))
    return table.read()


def apply_title_patches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all title patches to the loaded titles; returns the published snapshot."""
    store = _store(spark, "apply_title_patches")
    tables.apply_title_patches(store, load_titles(spark, source_dir),
                               read_source(spark, source_dir, "title_patches"))
    return store.read("titles")


def append_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "append_order_lines")
    return tables.append_order_lines(store, distinct_order_lines(spark, source_dir))


def write_product_search_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the loaded products, then a copy sorted by code and name beside them."""
    store = _store(spark, "write_product_search_layout")
    products = load_products_category(spark, source_dir)
    store.write({"products": products}, store.next_version())
    return tables.write_sorted_copy(store.read("products"),
                                    f"{store.root}/products_by_code",
                                    ["product_number", "name"])


def write_title_search_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the loaded titles, then a copy sorted by title text beside them."""
    store = _store(spark, "write_title_search_layout")
    titles = load_titles(spark, source_dir)
    store.write({"titles": titles}, store.next_version())
    return tables.write_sorted_copy(store.read("titles"), f"{store.root}/titles_by_title",
                                    ["title"])


def write_order_lines_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "write_order_lines_by_month")
    return tables.write_order_lines_by_month(load_order_lines(spark, source_dir),
                                             current_orders(spark, source_dir),
                                             f"{store.root}/order_lines_by_month")


# ---- marts -----------------------------------------------------------------

def build_territory_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    current = inputs.current_orders(r("order_headers"))
    rules = marts.territory_rules(
        loads.load_products_category(r("products"), r("product_classes")),
        loads.load_orders_territory(current, r("people")),
        loads.load_order_lines(inputs.distinct_lines(r("order_lines"), MART_LINE_COLUMNS)))
    return marts.build_mart(_store(spark, "build_territory_mart"), rules)


def build_seller_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    current = inputs.current_orders(r("order_headers"))
    rules = marts.seller_rules(
        loads.load_salespeople(r("people")),
        loads.load_products_subcategory(r("products"), r("product_classes")),
        loads.load_orders_shipping(current, r("people")),
        loads.load_order_lines_offer(inputs.distinct_lines(r("order_lines"), OFFER_LINE_COLUMNS),
                                     r("offers")))
    return marts.build_mart(_store(spark, "build_seller_mart"), rules)


def build_books_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    rules = marts.books_rules(loads.load_employees(r("people")), loads.load_titles(r("titles")),
                              loads.load_stores(r("stores")), loads.load_store_sales(r("book_sales")))
    return marts.build_mart(_store(spark, "build_books_mart"), rules)


# ---- streams ---------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str):
    from salesmart.operators.snapshots import SnapshotStore
    from salesmart.session import new_work_dir
    root = new_work_dir(spark, job)
    return SnapshotStore(spark, f"{root}/store"), f"{root}/checkpoint", root


def _feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    from salesmart.streaming.feeds import feed_glob, read_feed
    return read_feed(spark, feed_glob(source_dir, table), table)


def stream_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_current_orders")
    table = tables.current_orders_table(spark, f"{root}/current_orders")
    return streams.stream_current_orders(_feed(spark, source_dir, "order_headers"), table,
                                         checkpoint)


def stream_distinct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_distinct_order_lines")
    return streams.stream_distinct_order_lines(_feed(spark, source_dir, "order_lines"),
                                               f"{root}/order_lines", checkpoint)


def stream_store_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    store, checkpoint, _ = _stream_dirs(spark, "stream_store_sales_totals")
    return streams.stream_store_sales_totals(_feed(spark, source_dir, "book_sales"), store,
                                             checkpoint)


def stream_title_patches(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    store, checkpoint, _ = _stream_dirs(spark, "stream_title_patches")
    return streams.stream_title_patches(_feed(spark, source_dir, "title_patches"),
                                        load_titles(spark, source_dir), store, checkpoint)


def stream_daily_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_daily_order_value")
    return streams.stream_daily_order_value(_feed(spark, source_dir, "order_headers"),
                                            _feed(spark, source_dir, "order_lines"), root,
                                            checkpoint)


def stream_quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_quarantine_order_lines")
    r = _reader(spark, source_dir)
    return streams.stream_quarantine_order_lines(_feed(spark, source_dir, "order_headers"),
                                                 _feed(spark, source_dir, "order_lines"),
                                                 r("products"), r("offers"), root, checkpoint)


# ---- analytics -------------------------------------------------------------

def approx_distinct_customers_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_territory(current_orders(spark, source_dir))


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_percentiles(current_orders(spark, source_dir))


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products_by_units(
        _lines(spark, source_dir, ["product_id", "order_qty"]))


def author_collaboration_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.author_collaboration_groups(read_source(spark, source_dir, "titles"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    rfm = analytics.customer_rfm(current_orders(spark, source_dir),
                                 _lines(spark, source_dir, VALUE_LINE_COLUMNS),
                                 read_source(spark, source_dir, "people"))
    return analytics.customer_segments(rfm)


def forecast_monthly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    history = analytics.monthly_category_units(current_orders(spark, source_dir),
                                               _lines(spark, source_dir,
                                                      ["order_id", "product_id", "order_qty"]),
                                               r("products"), r("product_classes"))
    return analytics.forecast_monthly_units(history)


def predict_ship_days(spark: SparkSession, source_dir: str) -> DataFrame:
    examples = analytics.ship_day_examples(current_orders(spark, source_dir),
                                           _lines(spark, source_dir, ["order_id", "order_qty"]))
    return analytics.predict_ship_days(examples)


def refresh_marts_incremental(spark: SparkSession, source_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Bring all marts up to date with what arrived since the last run on ``state_dir``.

    Without a state folder a new one is used, so everything is loaded.
    """
    from salesmart.plans.refresh import refresh_marts
    from salesmart.session import new_work_dir
    return refresh_marts(spark, source_dir,
                         state_dir or new_work_dir(spark, "refresh_marts_incremental"))


def report_monthly_territory_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_monthly_territory_sales(r("order_headers"), r("order_lines"))


def report_salesperson_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_salesperson_performance(r("order_headers"), r("order_lines"),
                                                  r("people"))


def build_customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.build_customer_profiles(r("people"), r("order_headers"), r("order_lines"),
                                           r("products"), r("product_classes"))


def report_gross_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return reports.report_gross_margins(r("order_lines"), r("order_headers"), r("purchase_lines"))


def order_header_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of every order with the time it was valid; returns the history."""
    from salesmart.session import new_work_dir
    table = history.order_history_table(spark, new_work_dir(spark, "order_header_history"))
    history.merge_order_history(table, read_source(spark, source_dir, "order_headers"))
    return table.read()


def stream_order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_order_status_changes")
    return streams.stream_order_status_changes(_feed(spark, source_dir, "order_headers"),
                                               root, checkpoint)


def allocate_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.allocate_open_orders(
        current_orders(spark, source_dir),
        _lines(spark, source_dir, ["order_id", "product_id", "order_qty"]),
        read_source(spark, source_dir, "products"))


def product_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_association_rules(read_source(spark, source_dir, "order_lines"))


def link_person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.link_person_records(read_source(spark, source_dir, "people"))


def search_catalogue(spark: SparkSession, source_dir: str,
                     texts: Sequence[str] = ("Frnt Brakes", "silent harbuor"),
                     index_dir: str | None = None) -> DataFrame:
    """Products and titles for search texts. An index found below ``index_dir`` is reused."""
    index = SnapshotStore(spark, index_dir or new_work_dir(spark, "search_catalogue"))
    if index.latest_version() is None:
        r = _reader(spark, source_dir)
        catalogue.write_search_index(catalogue.catalogue_entries(r("products"), r("titles")), index)
    return catalogue.search_index(index, texts)


def stream_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_order_backlog")
    return streams.stream_order_backlog(_feed(spark, source_dir, "order_headers"), root, checkpoint)


def estimate_shipping_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.estimate_shipping_times(current_orders(spark, source_dir))


def report_department_headcount_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.report_department_headcount_history(read_source(spark, source_dir, "people"))


def report_sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return trends.report_sales_subtotals(
        current_orders(spark, source_dir),
        _lines(spark, source_dir, ["order_id", "product_id", "order_qty", "unit_price", "unit_discount"]),
        r("products"), r("product_classes"))


def write_order_lines_search_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct lines so that searches by product and by order are both fast."""
    lines = distinct_order_lines(spark, source_dir)
    path = new_work_dir(spark, "write_order_lines_search_layout")
    layout.write_search_layout(lines, ["product_id", "order_id"], path)
    return spark.read.schema(lines.schema).parquet(path)


def report_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.report_customer_retention(current_orders(spark, source_dir))


def detect_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.detect_price_changes(read_source(spark, source_dir, "purchase_lines"))


def report_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return stock.report_stock_value(r("products"), r("purchase_lines"))


def report_store_inventory_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _reader(spark, source_dir)
    return stock.report_store_inventory_turns(r("book_sales"), r("store_stock"))


def discover_table_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the columns of all raw tables, declared or not."""
    return references.discover_table_references(
        {name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def stream_overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from salesmart.streaming import jobs as streams
    _, checkpoint, root = _stream_dirs(spark, "stream_overdue_orders")
    return streams.stream_overdue_orders(_feed(spark, source_dir, "order_headers"), root, checkpoint)

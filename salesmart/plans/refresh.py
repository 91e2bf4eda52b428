"""Incremental refresh of all three marts.

Each run picks up only source files that arrived since the last run: the
order, line, sales and patch feeds are read as streams with an
``availableNow`` trigger, whose checkpoints remember which files were
processed. Their state is kept in snapshot stores below one state folder:

* current orders (latest row per order), merged per micro-batch
* distinct lines with their keys, and distinct store sales: each micro-batch is compared
  with the stored rows, and only new ones are appended
* title patches, as the latest value of each field, with the applied patch ids

Mart line keys are appended for new lines only and continue above the
largest stored key, so keys stay stable across runs. The marts are then
rebuilt from the state with their audits and published as new versions. A
run stopped anywhere is resumed by running again: streams replay from their
checkpoints, stores skip committed micro-batches, and a mart version is only
visible once committed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.patches import apply_overrides
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import loads, marts, tables
from salesmart.plans.routines import TITLE_FIELDS
from salesmart.sources import read_source
from salesmart.streaming import jobs as streams
from salesmart.streaming.feeds import feed_glob, read_feed, run_available

KEYED_LINE_COLUMNS = [*tables.LINE_COLUMNS, "special_offer_id"]
SALE_COLUMNS = ["store_id", "ord_num", "title_id", "ord_date", "qty"]


class MartState:
    """Folders of the refresh state below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def store_new_lines(store: SnapshotStore, feed: DataFrame, checkpoint: str) -> DataFrame:
    """Key and store the lines of a feed that are not stored yet; return all stored lines.

    The stored lines themselves tell which ones are known, so the stream keeps no state of its own.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*KEYED_LINE_COLUMNS[1:]).dropDuplicates(["line_id"])
        tables.append_lines_batch(store, lines, f"batch {batch_id}", KEYED_LINE_COLUMNS)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return _appended(store, "order_lines", feed.withColumn("line_key", F.lit(0).cast("long"))
                     .select(*KEYED_LINE_COLUMNS).schema)


def store_new_sales(store: SnapshotStore, feed: DataFrame, checkpoint: str) -> DataFrame:
    """Store the sales of a feed that are not stored yet; return all stored sales."""
    def step(batch: DataFrame, batch_id: int) -> None:
        sales, known = batch.select(*SALE_COLUMNS), store.read_appended("book_sales")
        store.append("book_sales", sales.distinct() if known is None else sales.subtract(known),
                     store.next_version(), note=f"batch {batch_id}")

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return _appended(store, "book_sales", feed.select(*SALE_COLUMNS).schema)


def _appended(store: SnapshotStore, table: str, schema: StructType) -> DataFrame:
    rows = store.read_appended(table)
    return store.spark.createDataFrame([], schema) if rows is None else rows


def refresh_marts(spark: SparkSession, source_dir: str, state_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the three marts up to date; returns mart, table_name, rows_written,
    rows_quarantined for the published versions."""
    state = MartState(spark, state_root)

    def feed(table: str) -> DataFrame:
        return read_feed(spark, feed_glob(source_dir, table), table, max_files_per_trigger)

    def src(table: str) -> DataFrame:
        return read_source(spark, source_dir, table)

    titles = loads.load_titles(src("titles"))
    # the four feeds are independent; their streams run side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        orders_run = pool.submit(
            streams.stream_current_orders, feed("order_headers"),
            tables.current_orders_table(spark, state.path("current_orders")),
            state.checkpoint("order_headers"))
        lines_run = pool.submit(store_new_lines, state.store("keyed_lines"), feed("order_lines"),
                                state.checkpoint("keyed_lines"))
        sales_run = pool.submit(store_new_sales, state.store("sales"), feed("book_sales"),
                                state.checkpoint("sales"))
        patches_run = pool.submit(streams.stream_title_patches, feed("title_patches"), titles,
                                  state.store("titles"), state.checkpoint("patches"))
        orders, lines = orders_run.result(), lines_run.result()
        sales = sales_run.result()
        patches_run.result()
    # patches go on top of the titles as they are now, which may have changed since
    overrides = state.store("titles").read("overrides")
    patched = titles if overrides is None else apply_overrides(
        titles, tables.title_key(), overrides, TITLE_FIELDS)

    run = state.store("runs")
    run_no = run.next_version()
    run_name = f"refresh {run_no}"
    people, products, classes, offers = src("people"), src("products"), \
        src("product_classes"), src("offers")

    territory = marts.territory_rules(
        loads.load_products_category(products, classes),
        loads.load_orders_territory(orders, people),
        lines.select("line_key", "order_id", "product_id", "unit_price", "order_qty",
                     "unit_discount"))
    # offers may come after their lines, so all lines are matched again; the stored lines keep
    # the offer's id, and its text is looked up as it is now
    seller_store = state.store("keyed_offer_lines")
    with_id = lines.where(F.col("line_id").isNotNull()).drop("line_key")
    tables.append_lines_batch(seller_store, loads.with_offer_text(with_id, offers), run_name,
                              KEYED_LINE_COLUMNS)
    seller_lines = loads.with_offer_text(seller_store.read_appended("order_lines"), offers).select(
        "order_id", "product_id", "unit_price", "order_qty", "unit_discount",
        "offer_description", "line_key")
    seller = marts.seller_rules(
        loads.load_salespeople(people), loads.load_products_subcategory(products, classes),
        loads.load_orders_shipping(orders, people), seller_lines)
    books = marts.books_rules(loads.load_employees(people), patched,
                              loads.load_stores(src("stores")), loads.load_store_sales(sales))

    # the three marts share no tables, so they are built side by side
    builds = (("territory", territory), ("seller", seller), ("books", books))
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        running = [(name, pool.submit(marts.build_mart, state.store(f"mart_{name}"), rules))
                   for name, rules in builds]
        results = [done.result().select(F.lit(name).alias("mart"), "*")
                   for name, done in running]
    summary = reduce(lambda a, b: a.unionByName(b), results)
    run.write({"summary": summary}, run_no, note=run_name)
    return run.read("summary", run_no)

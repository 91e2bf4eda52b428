"""Streaming jobs over the order, line, sales and patch feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import timestamp_literal
from salesmart.functions.money import TOTAL_TYPE, line_value
from salesmart.operators.buckets import BucketedTable
from salesmart.operators.changefeed import signed_changes
from salesmart.operators.snapshots import SnapshotStore
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.plans import history, quality, tables
from salesmart.plans.tables import ORDERS_PER_BUCKET
from salesmart.streaming.feeds import run_available, use_disk_state


def _once_per_batch(store: SnapshotStore, step):
    """Wrap a foreachBatch step so that a replayed micro-batch changes nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        step(batch, batch_id)
    return run


def stream_current_orders(feed: DataFrame, table: BucketedTable, checkpoint: str) -> DataFrame:
    """Upsert every micro-batch of the order feed into the stored current-orders table.

    Each batch rewrites only the order-id buckets it touches, keeping the
    latest row per order, so late older rows and re-sent rows change nothing.
    The micro-batch id is the table version; a replayed batch is skipped.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if not table.is_committed(batch_id):
            table.upsert_latest(batch, "modified_at", batch_id)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return table.read()


def stream_distinct_order_lines(feed: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append lines not stored before to a Parquet table; re-sent lines are dropped however
    late they come, since the de-duplication state remembers every line id."""
    use_disk_state(feed.sparkSession)
    deduped = feed.dropDuplicates(["line_id"])
    run_available(deduped.writeStream.format("parquet").outputMode("append"), checkpoint, path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path)


def stream_store_sales_totals(feed: DataFrame, store: SnapshotStore,
                              checkpoint: str) -> DataFrame:
    """Running order lines and copies per store; whole-row repeats count once.

    The de-duplication and the running totals live in streaming state; each
    micro-batch emits the totals of the stores it touched, which replace those
    stores' rows in the stored table.
    """
    use_disk_state(feed.sparkSession)
    totals = (feed.dropDuplicates(["store_id", "ord_num", "title_id", "ord_date", "qty"])
              .groupBy(F.upper(F.rtrim("store_id")).alias("store_id"))
              .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("qty").alias("copies")))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # computing it again would run the streaming state again
        stored = store.read("store_totals")
        fresh = batch.select("store_id", F.col("order_lines").cast("bigint"),
                             F.col("copies").cast("bigint"))
        kept = None if stored is None else stored.join(fresh.select("store_id"), "store_id",
                                                       "left_anti")
        store.write({"store_totals": fresh if kept is None else kept.unionByName(fresh)},
                    batch_id)
        batch.unpersist()

    run_available(totals.writeStream.outputMode("update")
                  .foreachBatch(_once_per_batch(store, step)), checkpoint)
    return store.read("store_totals")


def stream_title_patches(feed: DataFrame, loaded_titles: DataFrame, store: SnapshotStore,
                         checkpoint: str) -> DataFrame:
    """Fold patches into the titles as they arrive.

    Each field keeps the value of the latest-stamped patch that set it, so a
    patch arriving after a later-stamped one leaves the later values in place;
    applied patch ids are recorded and skipped when they come again.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        tables.apply_title_patches(store, loaded_titles, batch)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return store.read("titles")


def _orders_and_lines(order_feed: DataFrame, line_feed: DataFrame) -> DataFrame:
    """Both feeds as one stream of a common shape, tagged by kind."""
    orders = order_feed.select(
        F.lit("order").alias("kind"), "order_id", F.to_date("order_date").alias("order_day"),
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("int").alias("special_offer_id"),
        F.lit(None).cast("smallint").alias("order_qty"),
        F.lit(None).cast("decimal(19,4)").alias("unit_price"),
        F.lit(None).cast("decimal(19,4)").alias("unit_discount"), "modified_at")
    lines = line_feed.select(
        F.lit("line").alias("kind"), "order_id", F.lit(None).cast("date").alias("order_day"),
        "line_id", "product_id", "special_offer_id", "order_qty", "unit_price", "unit_discount",
        "modified_at")
    return orders.unionByName(lines)


ORDER_STATE = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("order_day", T.DateType()),
    T.StructField("modified_at", T.TimestampNTZType())])
LINE_STATE = T.StructType([
    T.StructField(n, SOURCE_SCHEMAS["order_lines"][n].dataType)
    for n in ("line_id", "order_id", "product_id", "special_offer_id", "order_qty",
              "unit_price", "unit_discount", "modified_at")])
BUCKET_DAY_TOTALS = T.StructType([
    T.StructField("bucket_id", T.LongType()), T.StructField("order_day", T.DateType()),
    T.StructField("orders", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("discounted_value", T.DecimalType(38, 4))])
REASONS = T.StructType([T.StructField("line_id", T.LongType()),
                        T.StructField("order_id", T.LongType()),
                        T.StructField("reason", T.StringType())])


class OrderLineState:
    """Known orders and distinct lines, both bucketed by order-id range.

    A line is stored in the bucket of its order, so everything needed to judge
    an order and its lines sits in one bucket, whichever arrived first.
    """

    def __init__(self, spark, root: str, width: int = ORDERS_PER_BUCKET):
        root = root.rstrip("/")
        self.width = width
        self.orders = BucketedTable(spark, f"{root}/orders", "order_id", width, ORDER_STATE)
        self.lines = BucketedTable(spark, f"{root}/lines", "line_id", width, LINE_STATE,
                                   bucket_key="order_id")

    def fold(self, batch: DataFrame, version: int) -> list[int]:
        """Store a micro-batch; returns the order buckets it touched.

        A table that holds this version already, from a run that stopped later in the
        batch, is left as it is: its files may be what the version refers to.
        """
        new_orders = batch.where(F.col("kind") == "order").select(*ORDER_STATE.names)
        new_lines = batch.where(F.col("kind") == "line").select(*LINE_STATE.names)
        order_buckets = self.orders.touched(new_orders)
        line_buckets = self.lines.touched(new_lines)
        if not self.orders.is_committed(version):
            self.orders.upsert_latest(new_orders, "modified_at", version, order_buckets)
        if not self.lines.is_committed(version):
            self.lines.upsert_copies(new_lines, version, line_buckets)
        return sorted(set(order_buckets) | set(line_buckets))

    def bucket_id(self):
        return F.floor(F.col("order_id") / F.lit(self.width)).cast("long")


def daily_order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order day: orders with a line, units and discounted value of their lines."""
    per_order = lines.groupBy("order_id").agg(
        F.sum("order_qty").alias("units"), F.sum(line_value()).alias("value"))
    return (per_order.join(orders, "order_id").groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("value").cast(TOTAL_TYPE).alias("discounted_value")))


def stream_daily_order_value(order_feed: DataFrame, line_feed: DataFrame, root: str,
                             checkpoint: str, width: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Daily units and discounted value kept current while orders and lines stream in,
    in either order.

    Per micro-batch only the order buckets it touches are re-totalled: their
    orders and lines give partial totals per (bucket, day), which replace the
    stored partial totals of those buckets. The daily result sums the partial
    totals over buckets. Every step is idempotent, so a replayed batch or a
    restart after a stop counts nothing twice.
    """
    spark = order_feed.sparkSession
    state = OrderLineState(spark, f"{root}/state", width)
    partial = BucketedTable(spark, f"{root}/bucket_day_totals", "bucket_id", 1,
                            BUCKET_DAY_TOTALS)

    def step(batch: DataFrame, batch_id: int) -> None:
        if partial.is_committed(batch_id):
            return
        batch = batch.persist()
        touched = state.fold(batch, batch_id)
        batch.unpersist()
        if not touched:
            return
        orders = state.orders.read(touched)
        lines = state.lines.read(touched)
        per_order = lines.groupBy("order_id").agg(
            F.sum("order_qty").alias("units"), F.sum(line_value()).alias("value"))
        totals = (per_order.join(orders, "order_id")
                  .groupBy(state.bucket_id().alias("bucket_id"), "order_day")
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                       F.sum("value").cast(TOTAL_TYPE).alias("discounted_value")))
        partial.replace_buckets(totals, touched, batch_id)

    run_available(_orders_and_lines(order_feed, line_feed).writeStream.foreachBatch(step),
                  checkpoint)
    return (partial.read().groupBy("order_day")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("discounted_value").cast(TOTAL_TYPE).alias("discounted_value")))


def stream_quarantine_order_lines(order_feed: DataFrame, line_feed: DataFrame,
                                  products: DataFrame, offers: DataFrame, root: str,
                                  checkpoint: str, width: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Validate lines as they stream in. Clean and quarantined lines are kept as separate
    tables, bucketed like the state; per micro-batch only the touched order buckets are
    checked again, so a line held for an unknown order is released once its order
    arrives."""
    spark = order_feed.sparkSession
    state = OrderLineState(spark, f"{root}/state", width)
    clean = BucketedTable(spark, f"{root}/clean_lines", "line_id", width, LINE_STATE,
                          bucket_key="order_id")
    held = BucketedTable(spark, f"{root}/quarantined_lines", "line_id", width, REASONS,
                         bucket_key="order_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        if held.is_committed(batch_id):
            return
        batch = batch.persist()
        touched = state.fold(batch, batch_id)
        batch.unpersist()
        if not touched:
            return
        checked = quality.line_checks(state.lines.read(touched), state.orders.read(touched),
                                      products, offers).checkpoint()
        clean.replace_buckets(quality.clean_order_lines(checked), touched, batch_id)
        held.replace_buckets(quality.quarantine_order_lines(checked), touched, batch_id)

    run_available(_orders_and_lines(order_feed, line_feed).writeStream.foreachBatch(step),
                  checkpoint)
    return held.read()


STATUS_CHANGES = T.StructType([
    T.StructField("bucket_id", T.LongType()), T.StructField("change_day", T.DateType()),
    T.StructField("status", T.ByteType()), T.StructField("orders", T.LongType())])


def stream_order_status_changes(feed: DataFrame, root: str, checkpoint: str,
                                width: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Orders that enter each status per day, kept current while versions stream in.

    Every micro-batch is fitted into a stored order history, and the buckets of orders that
    it touches are counted anew, so a late version corrects what was counted before. A
    replayed batch counts nothing twice.
    """
    versions = history.order_history_table(feed.sparkSession, f"{root}/history", width)
    counts = BucketedTable(feed.sparkSession, f"{root}/counts", "bucket_id", 1, STATUS_CHANGES)

    def step(batch: DataFrame, batch_id: int) -> None:
        if counts.is_committed(batch_id):
            return
        touched = versions.touched(batch)
        if not touched:
            return
        if not versions.is_committed(batch_id):
            history.merge_order_history(versions, batch, batch_id, touched)
        entered = (history.status_entries(versions.read(touched))
                   .groupBy(versions.bucket_of().alias("bucket_id"), "change_day", "status")
                   .agg(F.count("*").alias("orders")))
        counts.replace_buckets(entered, touched, batch_id)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return counts.read().groupBy("change_day", "status").agg(F.sum("orders").alias("orders"))


BACKLOG_ORDERS = T.StructType([SOURCE_SCHEMAS["order_headers"][n] for n in (
    "order_id", "modified_at", "territory_id", "order_date", "ship_date", "total_due")])


def stream_order_backlog(feed: DataFrame, root: str, checkpoint: str,
                         width: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Unshipped orders per territory, their value and the oldest of them, kept while versions arrive.

    A newer version takes back what the stored one added and adds its own. Totals are kept per
    territory and order date, so the oldest order is known again once an older one has left.

    Each micro-batch is written in three steps under its number: its changes, the orders they
    were found against, the new totals. A replayed batch goes on after the last step
    that was finished, so it neither loses a change nor counts one twice.
    """
    spark = feed.sparkSession
    orders = BucketedTable(spark, f"{root}/orders", "order_id", width, BACKLOG_ORDERS)
    changes, totals = SnapshotStore(spark, f"{root}/changes"), SnapshotStore(spark, f"{root}/totals")
    place = ["territory_id", "order_date"]

    def summed(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*place).agg(F.sum("orders").alias("orders"),
                                         F.sum("value").cast(TOTAL_TYPE).alias("value"))
                .where((F.col("orders") != 0) | (F.col("value") != 0)))

    def step(batch: DataFrame, batch_id: int) -> None:
        if totals.is_committed(batch_id):
            return
        batch = batch.select(*BACKLOG_ORDERS.names)
        touched = orders.touched(batch)
        if not changes.is_committed(batch_id):
            stored = orders.read(touched).join(batch.select("order_id").distinct(), "order_id", "left_semi")
            signed = signed_changes(batch, stored, "order_id", "modified_at").where("ship_date is null")
            changes.write({"backlog": summed(signed.select(
                *place, F.col("sign").cast("long").alias("orders"),
                (F.col("sign") * F.col("total_due")).alias("value")))}, batch_id)
        if not orders.is_committed(batch_id):
            orders.upsert_latest(batch, "modified_at", batch_id, touched)
        fresh, before = changes.read("backlog", batch_id), totals.read("backlog")
        totals.write({"backlog": fresh if before is None else summed(before.unionByName(fresh))}, batch_id)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    backlog = totals.read("backlog")
    if backlog is None:
        return spark.createDataFrame([], "territory_id int, orders bigint, backlog_value decimal(38,4), "
                                         "oldest_order timestamp_ntz")
    return backlog.groupBy("territory_id").agg(
        F.sum("orders").alias("orders"), F.sum("value").cast(TOTAL_TYPE).alias("backlog_value"),
        F.min("order_date").alias("oldest_order"))


DUE_ORDERS = T.StructType([SOURCE_SCHEMAS["order_headers"][n] for n in (
    "order_id", "customer_id", "due_date", "ship_date", "modified_at")])
ALERTS = T.StructType(DUE_ORDERS.fields[:4])


def stream_overdue_orders(feed: DataFrame, root: str, checkpoint: str,
                          width: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Alerts for orders not shipped by their due date, kept while versions arrive.

    The feed's clock is the largest ``modified_at`` read so far. An order of which nothing more
    arrives must still raise its alert once the clock passes its due date, so every bucket of
    orders notes when its next order falls due. A micro-batch judges anew only the buckets it
    touches and those whose time has come, which also withdraws alerts that a late version
    disproves. Each step is stored under the number of its micro-batch; after a stop, the steps that
    were finished are not done again.
    """
    spark = feed.sparkSession
    orders = BucketedTable(spark, f"{root}/orders", "order_id", width, DUE_ORDERS)
    alerts = BucketedTable(spark, f"{root}/alerts", "order_id", width, ALERTS)
    watch = SnapshotStore(spark, f"{root}/watch")
    unshipped = F.col("ship_date").isNull() | (F.col("ship_date") > F.col("due_date"))

    def step(batch: DataFrame, batch_id: int) -> None:
        if watch.is_committed(batch_id):
            return
        batch = batch.select(*DUE_ORDERS.names)
        touched = orders.touched(batch)
        if not touched:
            return
        if not orders.is_committed(batch_id):
            orders.upsert_latest(batch, "modified_at", batch_id, touched)
        clock, due = batch.agg(F.max("modified_at")).first()[0], watch.read("next_due")
        if due is not None:
            clock = max(clock, watch.read("clock").first()[0])
            passed = due.where(F.col("next_due") < timestamp_literal(clock)).select("bucket").collect()
            touched = sorted({*touched, *(row[0] for row in passed)})
        now = timestamp_literal(clock)
        waiting = orders.read(touched).where(unshipped)
        if not alerts.is_committed(batch_id):
            alerts.replace_buckets(waiting.where(F.col("due_date") < now), touched, batch_id)
        fresh = (waiting.where(F.col("due_date") >= now).groupBy(orders.bucket_of().alias("bucket"))
                 .agg(F.min("due_date").alias("next_due")))
        if due is not None:
            fresh = fresh.unionByName(due.where(~F.col("bucket").isin(touched)))
        watch.write({"clock": spark.range(1).select(now.alias("clock")), "next_due": fresh}, batch_id)

    run_available(feed.writeStream.foreachBatch(step), checkpoint)
    return alerts.read()

"""An incremental refresh fed in two steps ends with the counts of full builds."""

import os
import shutil

import pyarrow.parquet as pq

from salesmart import jobs
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans.refresh import refresh_marts, store_new_lines, store_new_sales
from salesmart.streaming.feeds import read_feed
from tests.test_streaming import split_feed

FEEDS = ["order_headers", "order_lines", "book_sales", "title_patches"]
FIXED = ["people", "products", "product_classes", "offers", "titles", "stores"]


def test_refresh_in_two_steps_matches_full_builds(spark, small_dir, scratch_dir):
    sources = os.path.join(scratch_dir, "sources")
    os.makedirs(sources)
    for name in FIXED:
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"),
                os.path.join(sources, f"{name}.parquet"))
    all_titles, titles = (os.path.join(folder, "titles.parquet") for folder in (small_dir, sources))
    pq.write_table(pq.read_table(all_titles).slice(500), titles)
    held = {"titles": (all_titles, titles)}
    for name in FEEDS:
        parts = split_feed(small_dir, name, os.path.join(scratch_dir, f"{name}-all"), 2)
        folder = os.path.join(sources, f"{name}.parquet")
        os.makedirs(folder)
        shutil.copyfile(parts[0], os.path.join(folder, os.path.basename(parts[0])))
        held[name] = (parts[1], os.path.join(folder, os.path.basename(parts[1])))
    # all patches come first: titles that change later must show without a further patch
    shutil.copyfile(*held.pop("title_patches"))
    state = os.path.join(scratch_dir, "state")
    first = {(r.mart, r.table_name): r.rows_written
             for r in refresh_marts(spark, sources, state).collect()}
    for src, dst in held.values():
        shutil.copyfile(src, dst)
    final = {(r.mart, r.table_name): (r.rows_written, r.rows_quarantined)
             for r in refresh_marts(spark, sources, state).collect()}
    expected = {}
    for mart, job in (("territory", jobs.build_territory_mart), ("seller", jobs.build_seller_mart),
                      ("books", jobs.build_books_mart)):
        for r in job(spark, small_dir).collect():
            expected[(mart, r.table_name)] = (r.rows_written, r.rows_quarantined)
    assert final == expected
    assert first[("territory", "order_lines")] < final[("territory", "order_lines")][0]


def test_lines_sent_again_later_are_keyed_once_without_streaming_state(spark, scratch_dir):
    # ids and amounts are made up for the test
    folder, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "checkpoint")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))

    def send(*line_ids):
        rows = spark.createDataFrame([(i // 2, i) for i in line_ids], "order_id long, line_id long")
        rows.selectExpr("*", "1L as product_id", "1 as special_offer_id", "cast(2 as smallint) as order_qty",
                        "cast(3 as decimal(19,4)) as unit_price", "cast(0 as decimal(19,4)) as unit_discount",
                        "cast(null as string) as carrier_tracking", "timestamp_ntz'2013-01-01' as modified_at"
                        ).coalesce(1).write.mode("append").parquet(folder)
        lines = store_new_lines(store, read_feed(spark, folder, "order_lines"), checkpoint)
        return {r.line_id: r.line_key for r in lines.collect()}, lines.count()

    assert send(4, 2, 2, 7) == ({2: 1, 4: 2, 7: 3}, 3)
    assert send(7, 1, 4) == ({2: 1, 4: 2, 7: 3, 1: 4}, 4)
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_sales_sent_again_later_are_stored_once(spark, scratch_dir):
    # stores, orders and titles are made up for the test
    folder, checkpoint = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "checkpoint")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))

    def send(*orders):
        rows = spark.createDataFrame([("7066", o, "BU1111") for o in orders], "store_id string, ord_num string, title_id string")
        rows.selectExpr("*", "timestamp_ntz'2013-01-01' as ord_date", "cast(2 as smallint) as qty",
                        "cast(null as string) as payterms").coalesce(1).write.mode("append").parquet(folder)
        return sorted(str(r.ord_num) for r in store_new_sales(store, read_feed(spark, folder, "book_sales"), checkpoint).collect())

    assert send("a", None, "a") == ["None", "a"]
    assert send(None, "b", "a") == ["None", "a", "b"]

"""Streams fed in several files and restarted midway end where the batch jobs end."""

import os

import pyarrow.parquet as pq
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import inputs, loads, reports, tables
from salesmart.sources import read_source
from salesmart.streaming import jobs as streams
from salesmart.streaming.feeds import read_feed


def split_feed(source_dir, name, folder, parts):
    """Write the table in stored row order as ``parts`` files; return their paths."""
    data = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(source_dir, name, root, parts):
    """Split a feed into a hidden folder; ``release(k)`` moves the first k files in view."""
    hidden = os.path.join(root, f"{name}-all")
    visible = os.path.join(root, name)
    os.makedirs(visible, exist_ok=True)
    paths = split_feed(source_dir, name, hidden, parts)

    def release(k):
        for p in paths[:k]:
            target = os.path.join(visible, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
    return visible, release


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_orders_stream(spark, small_dir, scratch_dir):
    feed_dir, release = staged(small_dir, "order_headers", scratch_dir, 5)
    table = tables.current_orders_table(spark, os.path.join(scratch_dir, "table"), width=100)
    checkpoint = os.path.join(scratch_dir, "cp")
    for k in (2, 5):
        release(k)
        feed = read_feed(spark, feed_dir, "order_headers", max_files_per_trigger=1)
        got = streams.stream_current_orders(feed, table, checkpoint)
    expected = inputs.current_orders(read_source(spark, small_dir, "order_headers"))
    assert rows(got) == rows(expected)
    assert table.latest_version() == 4
    assert len(table.manifest()) > 5  # several buckets, each rewritten only when touched


def test_distinct_lines_stream(spark, small_dir, scratch_dir):
    feed_dir, release = staged(small_dir, "order_lines", scratch_dir, 4)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for k in (1, 4):
        release(k)
        got = streams.stream_distinct_order_lines(
            read_feed(spark, feed_dir, "order_lines", 1), out, checkpoint)
    expected = inputs.distinct_lines(read_source(spark, small_dir, "order_lines"))
    assert rows(got) == rows(expected)


def test_store_sales_totals_stream(spark, small_dir, scratch_dir):
    feed_dir, release = staged(small_dir, "book_sales", scratch_dir, 4)
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    checkpoint = os.path.join(scratch_dir, "cp")
    for k in (3, 4):
        release(k)
        got = streams.stream_store_sales_totals(read_feed(spark, feed_dir, "book_sales", 1),
                                                store, checkpoint)
    sales = loads.load_store_sales(read_source(spark, small_dir, "book_sales"))
    from pyspark.sql import functions as F
    expected = sales.groupBy(F.upper(F.rtrim("store_id")).alias("store_id")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("qty").cast("bigint").alias("copies"))
    assert rows(got) == rows(expected)


def test_title_patches_stream(spark, small_dir, scratch_dir):
    feed_dir, release = staged(small_dir, "title_patches", scratch_dir, 3)
    titles = loads.load_titles(read_source(spark, small_dir, "titles"))
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    checkpoint = os.path.join(scratch_dir, "cp")
    for k in (1, 3):
        release(k)
        got = streams.stream_title_patches(read_feed(spark, feed_dir, "title_patches", 1),
                                           titles, store, checkpoint)
    batch = SnapshotStore(spark, os.path.join(scratch_dir, "batch"))
    tables.apply_title_patches(batch, titles, read_source(spark, small_dir, "title_patches"))
    assert rows(got) == rows(batch.read("titles"))


def test_daily_value_with_lines_before_orders(spark, small_dir, scratch_dir):
    order_dir, release_orders = staged(small_dir, "order_headers", scratch_dir, 3)
    line_dir, release_lines = staged(small_dir, "order_lines", scratch_dir, 3)
    root = os.path.join(scratch_dir, "daily")
    checkpoint = os.path.join(scratch_dir, "cp")
    release_lines(3)
    for k in (0, 3):
        release_orders(k)
        got = streams.stream_daily_order_value(
            read_feed(spark, order_dir, "order_headers", 1),
            read_feed(spark, line_dir, "order_lines", 1), root, checkpoint, width=100)
    from pyspark.sql import functions as F
    orders = inputs.current_orders(read_source(spark, small_dir, "order_headers")).select(
        "order_id", F.to_date("order_date").alias("order_day"))
    lines = inputs.distinct_lines(read_source(spark, small_dir, "order_lines"))
    assert rows(got) == rows(streams.daily_order_value(orders, lines))


def test_report_of_streamed_orders_matches_batch(spark, small_dir, scratch_dir):
    feed_dir, release = staged(small_dir, "order_headers", scratch_dir, 2)
    release(2)
    table = tables.current_orders_table(spark, os.path.join(scratch_dir, "table"))
    current = streams.stream_current_orders(read_feed(spark, feed_dir, "order_headers"),
                                            table, os.path.join(scratch_dir, "cp"))
    streamed = reports.report_territory_share(current)
    batch = reports.report_territory_share(read_source(spark, small_dir, "order_headers"))
    assert rows(streamed) == rows(batch)

"""Properties of the reusable operators."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart.operators.changefeed import latest_per_key
from salesmart.operators.graph import connected_components
from salesmart.operators.keys import with_dense_keys
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import inputs, loads, tables
from salesmart.sources import read_source
from tests.builders import table, ts


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_keys_follow_order_whatever_the_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randrange(50), i) for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a long, b long").repartition(partitions)
    keyed = with_dense_keys(df, ["a", "b"], "k", start=5).collect()
    expected = {(a, b): i + 5 for i, (a, b) in enumerate(sorted(rows))}
    assert {(r.a, r.b): r.k for r in keyed} == expected


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a long, b long")
    assert with_dense_keys(df, ["a", "b"], "k").count() == 0


def test_latest_row_does_not_depend_on_arrival(spark):
    rows = [(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 1, "only"), (2, 1, "only")]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "k long, v long, s string").repartition(3)
        got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "v").collect())
        assert got == [(1, 3, "new"), (2, 1, "only")]


def union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in groups:
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {}
    for m in parent:
        roots.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in roots.values() for m in ms}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    groups = [[f"a{rng.randrange(300):03d}" for _ in range(rng.randrange(1, 4))]
              for _ in range(250)]
    groups.append([f"c{i:03d}" for i in range(40)])  # one long chain-free big group
    groups += [[f"p{i:03d}", f"p{i + 1:03d}"] for i in range(60)]  # a long path
    edges = spark.createDataFrame([(m, f"g{i}") for i, g in enumerate(groups) for m in g],
                                  "m string, g string")
    got = {r.m: r.component for r in connected_components(edges, "m", "g").collect()}
    assert got == union_find(groups)


def test_uncommitted_versions_stay_invisible(spark, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    assert store.latest_version() is None and store.read("t") is None
    store.write({"t": spark.range(3)}, 0)
    spark.range(10).write.mode("overwrite").parquet(store.table_path("t", 1))  # stopped run
    assert store.latest_version() == 0
    assert store.read("t").count() == 3
    store.write({"t": spark.range(5)}, store.next_version())
    assert store.latest_version() == 1 and store.read("t").count() == 5


def test_title_patches_fold_incrementally(spark, scratch_dir, small_dir):
    titles = loads.load_titles(read_source(spark, small_dir, "titles"))
    patches = read_source(spark, small_dir, "title_patches")
    once = SnapshotStore(spark, os.path.join(scratch_dir, "once"))
    tables.apply_title_patches(once, titles, patches)
    stepwise = SnapshotStore(spark, os.path.join(scratch_dir, "steps"))
    late_first = patches.orderBy(F.desc("requested_at")).collect()
    for half in (late_first[: len(late_first) // 2], late_first[len(late_first) // 2:]):
        tables.apply_title_patches(stepwise, titles, spark.createDataFrame(half, patches.schema))
    tables.apply_title_patches(stepwise, titles, patches)  # a rerun applies nothing twice
    assert sorted(once.read("titles").collect()) == sorted(stepwise.read("titles").collect())
    assert once.read("titles").count() == titles.count()


def test_double_match_is_rejected(spark, scratch_dir):
    rows = [dict(title_id=t, title="x", type="t", pub_id="1", author_ids=[], pubdate=ts(2000, 1, 1))
            for t in ("AB1234", "ab1234")]
    titles = loads.load_titles(table(spark, "titles", rows))
    patch = table(spark, "title_patches", [dict(patch_id=1, title_id="AB1234", title="new",
                                                requested_at=ts(2015, 1, 1))])
    store = SnapshotStore(spark, os.path.join(scratch_dir, "s"))
    with pytest.raises(tables.DoubleMatchError):
        tables.apply_title_patches(store, titles, patch)
    assert store.latest_version() is None


def test_append_batches_continue_keys_and_rerun_adds_nothing(spark, scratch_dir, small_dir):
    lines = inputs.distinct_lines(read_source(spark, small_dir, "order_lines"))
    store = SnapshotStore(spark, os.path.join(scratch_dir, "lines"))
    first = tables.append_order_lines(store, lines)
    again = tables.append_order_lines(store, lines)
    assert first.count() == again.count() == lines.count()
    keys = sorted(r.line_key for r in again.collect())
    assert keys == list(range(1, len(keys) + 1))
    early = lines.where(F.col("modified_at") < F.lit("2013-01-01").cast("timestamp_ntz")).count()
    batch1 = again.join(lines.where(F.col("modified_at") < F.lit("2013-01-01")
                                    .cast("timestamp_ntz")).select("line_id"), "line_id")
    assert batch1.agg(F.max("line_key")).first()[0] == early


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, scratch_dir, small_dir):
    feed = read_source(spark, small_dir, "order_headers")
    table = tables.current_orders_table(spark, os.path.join(scratch_dir, "t"), width=200)
    first = feed.where(F.col("order_id") < 50400)
    tables.merge_current_orders(table, first)
    before = table.manifest()
    late = feed.where(F.col("order_id").between(50400, 50599))
    tables.merge_current_orders(table, late)
    tables.merge_current_orders(table, late)  # replaying a batch changes nothing
    after = table.manifest()
    assert {b: v for b, v in after.items() if b in before and b != 50400 // 200} == {
        b: v for b, v in before.items() if b != 50400 // 200}
    expected = inputs.current_orders(feed.where(F.col("order_id") < 50600))
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, expected.collect()))


def test_hot_order_is_split_across_range_partitions(spark):
    hot = [(7, i) for i in range(3000)]  # one order holding a third of all lines
    rest = [(i % 2000 + 100, 10_000 + i) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, "order_id long, line_id long")
    sizes = [r[1] for r in df.repartitionByRange(8, "order_id", "line_id")
             .groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * (len(hot) + len(rest)) / 8
    keyed = with_dense_keys(df, ["order_id", "line_id"], "k").collect()
    ordered = sorted(hot + rest)
    assert {(r.order_id, r.line_id): r.k for r in keyed} == {
        pair: i + 1 for i, pair in enumerate(ordered)}


@pytest.mark.parametrize("partitions,adaptive", [(8, True), (64, True), (64, False)])
def test_written_line_keys_are_dense_whatever_the_partitioning(spark, scratch_dir, partitions,
                                                               adaptive):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        lines = inputs.distinct_lines(read_source(spark, source, "order_lines"))
        out = os.path.join(scratch_dir, "lines")
        with_dense_keys(lines, ["order_id", "line_id"], "line_key").write.parquet(out)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    written = spark.read.parquet(out)
    rows, distinct, largest, misplaced = duckdb.sql(f"""
        SELECT count(*), count(DISTINCT line_key), max(line_key),
               count(*) FILTER (WHERE line_key != place)
        FROM (SELECT line_key, row_number() OVER (ORDER BY order_id, line_id) AS place
              FROM '{out}/*.parquet')""").fetchall()[0]
    assert rows == distinct == largest == lines.count()
    assert misplaced == 0
    assert set(written.columns) == {*lines.columns, "line_key"}

"""Overdue alerts are raised by the clock alone, withdrawn by late versions and kept over a stop."""

# All orders are made up for the tests.

import itertools
import os
import random

import pytest

from salesmart.operators.buckets import BucketedTable
from salesmart.operators.snapshots import SnapshotStore
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.streaming import jobs as streams
from tests.builders import table, ts


def version(order_id, day, due, shipped=None):
    return dict(order_id=order_id, customer_id=order_id * 10, modified_at=ts(2012, 2, day), due_date=ts(2012, 2, due),
                ship_date=shipped and ts(2012, 2, shipped))


def alerts(spark, scratch_dir, rows):
    """Read ``rows`` as the next file of the feed; returns the orders with an alert after it."""
    source = os.path.join(scratch_dir, "feed")
    table(spark, "order_headers", rows).coalesce(1).write.mode("append").parquet(source)
    feed = spark.readStream.schema(SOURCE_SCHEMAS["order_headers"]).parquet(source)
    found = streams.stream_overdue_orders(feed, os.path.join(scratch_dir, "state"),
                                          os.path.join(scratch_dir, "progress"), width=3).collect()
    assert len({r.order_id for r in found}) == len(found)
    return {r.order_id for r in found}


def expected(rows):
    clock = max(r["modified_at"] for r in rows)
    newest = {r["order_id"]: r for r in sorted(rows, key=lambda r: r["modified_at"])}
    return {i for i, r in newest.items() if r["due_date"] < clock
            and (r["ship_date"] is None or r["ship_date"] > r["due_date"])}


def test_the_clock_raises_and_late_versions_withdraw(spark, scratch_dir):
    assert alerts(spark, scratch_dir, [version(1, 1, 5), version(9, 1, 8)]) == set()
    assert alerts(spark, scratch_dir, [version(20, 5, 28)]) == set()  # due at the very moment of the clock
    assert alerts(spark, scratch_dir, [version(30, 6, 28)]) == {1}  # nothing more of order 1 arrived
    assert alerts(spark, scratch_dir, [version(1, 4, 5, shipped=3), version(30, 9, 28)]) == {9}
    assert alerts(spark, scratch_dir, [version(9, 3, 27), version(1, 2, 5)]) == set()
    assert alerts(spark, scratch_dir, [version(1, 10, 5, shipped=7)]) == {1}  # shipped, but too late


@pytest.mark.parametrize("stop", [(BucketedTable, "orders"), (BucketedTable, "alerts"), (SnapshotStore, "watch")])
def test_a_stop_at_any_step_changes_nothing(spark, scratch_dir, monkeypatch, stop):
    rng = random.Random(2)
    rows = [version(rng.randrange(1, 25), day, rng.randrange(3, 28), rng.choice([None, None, 4, 20]))
            for day in range(1, 28) for _ in range(3)]
    rows = list({(r["order_id"], r["modified_at"]): r for r in rows}.values())
    rng.shuffle(rows)
    parts = [list(p) for p in itertools.batched(rows, 30)]
    assert alerts(spark, scratch_dir, parts[0]) == expected(parts[0])
    kind, name = stop
    write = "replace_buckets" if kind is BucketedTable else "commit"
    original = getattr(kind, write)

    def stopped(self, *args, **kwargs):
        if self.root.endswith(name):
            raise RuntimeError("stopped")
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(kind, write, stopped)
        alerts(spark, scratch_dir, parts[1])
    for part in parts[2:]:
        found = alerts(spark, scratch_dir, part)
    assert found == expected(rows)

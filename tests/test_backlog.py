"""The order backlog follows late, re-sent and shipped versions, and survives a stop anywhere."""

# All orders are made up for the tests.

import itertools
import os
import random

import pytest

from salesmart.operators.buckets import BucketedTable
from salesmart.operators.snapshots import SnapshotStore
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.streaming import jobs as streams
from tests.builders import dec, table, ts


def version(order_id, day, territory=1, shipped=False, due="10"):
    return dict(order_id=order_id, modified_at=ts(2012, 2, day), territory_id=territory,
                order_date=ts(2012, 1, order_id), ship_date=ts(2012, 2, day) if shipped else None, total_due=dec(due))


def backlog(spark, scratch_dir, rows):
    """Read ``rows`` as the next file of the feed; returns the backlog after it."""
    source = os.path.join(scratch_dir, "feed")
    table(spark, "order_headers", rows).coalesce(1).write.mode("append").parquet(source)
    feed = spark.readStream.schema(SOURCE_SCHEMAS["order_headers"]).parquet(source)
    found = streams.stream_order_backlog(feed, os.path.join(scratch_dir, "state"),
                                         os.path.join(scratch_dir, "progress"), width=3)
    return {r.territory_id: (r.orders, int(r.backlog_value), r.oldest_order.day) for r in found.collect()}


def expected(rows):
    newest = {}
    for r in sorted(rows, key=lambda r: r["modified_at"]):
        newest[r["order_id"]] = r
    waiting = [r for r in newest.values() if r["ship_date"] is None]
    return {t: (sum(r["territory_id"] == t for r in waiting),
                sum(int(r["total_due"]) for r in waiting if r["territory_id"] == t),
                min(r["order_date"].day for r in waiting if r["territory_id"] == t))
            for t in {r["territory_id"] for r in waiting}}


def test_orders_leave_move_and_come_back(spark, scratch_dir):
    assert backlog(spark, scratch_dir, [version(1, 1), version(2, 1), version(3, 1, None)]) == {
        1: (2, 20, 1), None: (1, 10, 3)}
    assert backlog(spark, scratch_dir, [version(1, 3, shipped=True), version(2, 1), version(3, 2, 4)]) == {
        1: (1, 10, 2), 4: (1, 10, 3)}
    assert backlog(spark, scratch_dir, [version(1, 2, due="99")]) == {1: (1, 10, 2), 4: (1, 10, 3)}
    assert backlog(spark, scratch_dir, [version(1, 5, due="7"), version(1, 4, 9)]) == {1: (2, 17, 1), 4: (1, 10, 3)}


@pytest.mark.parametrize("stop", [(SnapshotStore, "changes"), (BucketedTable, "orders"), (SnapshotStore, "totals")])
def test_a_stop_at_any_step_neither_loses_nor_repeats_changes(spark, scratch_dir, monkeypatch, stop):
    rng = random.Random(1)
    rows = [version(rng.randrange(1, 20), day, rng.choice([1, 2, None]), rng.random() < 0.4, str(rng.randrange(50)))
            for day in range(1, 28) for _ in range(3)]
    rows = list({(r["order_id"], r["modified_at"]): r for r in rows}.values())
    rng.shuffle(rows)
    parts = [list(p) for p in itertools.batched(rows, 30)]
    backlog(spark, scratch_dir, parts[0])
    kind, name = stop
    write = "replace_buckets" if kind is BucketedTable else "commit"
    original = getattr(kind, write)

    def stopped(self, *args, **kwargs):
        if self.root.endswith(name):
            raise RuntimeError("stopped")
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(kind, write, stopped)
        backlog(spark, scratch_dir, parts[1])
    for part in parts[2:]:
        found = backlog(spark, scratch_dir, part)
    assert found == expected(rows)

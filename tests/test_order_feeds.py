"""Order history, status changes and products bought together, on rows made up for the tests."""

import os
from itertools import combinations

from salesmart.plans import analytics, history
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.streaming import jobs as streams
from tests.builders import table, ts


def order(order_id, day, status):
    return {"order_id": order_id, "modified_at": ts(2012, 1, day), "status": status}


def test_late_versions_take_their_place_in_the_history(spark, scratch_dir):
    stored = history.order_history_table(spark, os.path.join(scratch_dir, "history"), width=2)
    for rows in ([order(1, 1, 3), order(1, 9, 5), order(7, 2, 3)], [order(1, 4, 3), order(1, 9, 5)]):
        history.merge_order_history(stored, table(spark, "order_headers", rows))
    assert sorted((r.order_id, r.modified_at.day, r.valid_to and r.valid_to.day)
                  for r in stored.read().collect()) == [(1, 1, 4), (1, 4, 9), (1, 9, None), (7, 2, None)]


def test_late_versions_correct_counted_status_changes(spark, scratch_dir):
    source, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")

    def counted(rows):
        table(spark, "order_headers", rows).coalesce(1).write.mode("append").parquet(source)
        feed = spark.readStream.schema(SOURCE_SCHEMAS["order_headers"]).parquet(source)
        result = streams.stream_order_status_changes(feed, root, os.path.join(scratch_dir, "progress"))
        return sorted((r.change_day.day, r.status, r.orders) for r in result.collect())

    assert counted([order(1, 1, 3), order(1, 9, 5), order(2, 1, 3)]) == [(1, 3, 2), (9, 5, 1)]
    assert counted([order(1, 5, 5), order(2, 1, 3)]) == [(1, 3, 2), (5, 5, 1)]


def test_association_rules_match_counting_every_set(spark):
    baskets = [{1, 2, 3}] * 3 + [{1, 2}] * 2 + [{3}] * 4 + [{4, 1}]
    rows = [{"line_id": 10 * o + p, "order_id": o, "product_id": p, "order_qty": 1}
            for o, items in enumerate(baskets) for p in items]
    rows += rows[:3] + [{"line_id": 999, "order_id": 0, "product_id": 9, "order_qty": 0}]

    def holding(items):
        return sum(set(items) <= b for b in baskets)

    expected = set()
    for size in (2, 3):
        for items in combinations((1, 2, 3, 4), size):
            for c in items:
                rest = tuple(i for i in items if i != c)
                if holding(items) >= 3 and holding(items) / holding(rest) >= 0.5:
                    share = holding(items) / holding(rest)
                    expected.add((rest, c, holding(items), round(share, 9),
                                  round(share / (holding([c]) / len(baskets)), 9)))
    got = analytics.product_association_rules(table(spark, "order_lines", rows), 300, 0.5).collect()
    assert {(tuple(r.antecedent), r.consequent, r.orders, round(r.confidence, 9), round(r.lift, 9))
            for r in got} == expected and len(got) == len(expected)
    assert analytics.product_association_rules(table(spark, "order_lines", [])).collect() == []

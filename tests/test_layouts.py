"""Sorted search copies and month partitions: same rows, and searches that prune."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from salesmart.plans import inputs, loads, reports, tables
from salesmart.sources import read_source


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sorted_copy_keeps_rows_and_prefix_search_is_pushed(spark, small_dir, scratch_dir):
    r = lambda n: read_source(spark, small_dir, n)
    products = loads.load_products_category(r("products"), r("product_classes"))
    path = os.path.join(scratch_dir, "by_code")
    copy = tables.write_sorted_copy(products, path, ["product_number", "name"],
                                    search_cols=["product_number", "name"])
    assert copy.columns == products.columns
    assert sorted(copy.collect()) == sorted(products.collect())
    prefix = products.orderBy("product_id").first().product_number[:2].swapcase()
    hits = tables.prefix_search(spark, path, "product_number", prefix)
    expected = products.where(F.lower("product_number").startswith(prefix.lower()))
    assert sorted(hits.collect()) == sorted(expected.collect()) and hits.count() > 0
    assert f"StringStartsWith(_search_product_number,{prefix.lower()})" in plan_text(hits)
    both = tables.prefix_search(spark, path, "product_number", "A").unionByName(
        tables.prefix_search(spark, path, "name", "B")).distinct()
    assert sorted(both.collect()) == sorted(reports.report_prefix_search(products).collect())


def test_month_reads_prune_partitions(spark, small_dir, scratch_dir):
    lines = loads.load_order_lines(inputs.distinct_lines(read_source(spark, small_dir,
                                                                     "order_lines")))
    current = inputs.current_orders(read_source(spark, small_dir, "order_headers"))
    path = os.path.join(scratch_dir, "by_month")
    written = tables.write_order_lines_by_month(lines, current, path)
    may = tables.read_months(spark, path, "2013-05-01", "2013-05-31")
    text = plan_text(may)
    assert "PartitionFilters" in text and "order_month" in text
    assert sorted(may.collect()) == sorted(
        written.where(F.col("order_month") == F.lit("2013-05-01").cast("date")).collect())
    rewritten = tables.write_order_lines_by_month(
        lines.where(F.col("order_id") < 0), current, path)  # an empty rewrite keeps all months
    assert rewritten.count() == written.count()

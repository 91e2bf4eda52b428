"""Physical plan checks: no Python in the hot path, filters and columns pushed to scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from salesmart import jobs

LAZY_JOBS = [
    "load_products_category", "load_orders_territory", "load_order_lines",
    "load_order_lines_offer", "load_salespeople", "load_employees", "load_titles",
    "report_tenured_headcount", "report_monthly_purchases", "report_seller_discounted_orders",
    "report_product_codes", "report_category_name_shape", "report_discontinued_sales",
    "report_fast_shipments", "report_territory_share", "report_category_sales",
    "report_net_income", "report_product_buyers", "report_top_supplier",
    "report_large_discounts", "report_carrier_leaders", "report_prolific_author_titles",
    "order_summary", "order_summaries", "audit_primary_keys", "audit_foreign_keys",
    "audit_not_null", "audit_type_bounds", "reconcile_order_subtotals",
    "approx_distinct_customers_by_territory", "approx_top_products_by_units",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "WholeStageCodegen" in text or "Scan" in text


def test_year_and_freight_filters_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.report_monthly_purchases(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("order_date" in p and "freight" in p for p in pushed)


def test_month_filter_reaches_the_order_scan(spark, small_dir):
    text = plan_text(jobs.report_product_buyers(spark, small_dir))
    assert any(line.startswith("PushedFilters") and "order_date" in line
               for line in text.splitlines())


def test_order_summary_reads_one_order(spark, small_dir):
    text = plan_text(jobs.order_summary(spark, small_dir, 50003))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert sum("EqualTo(order_id,50003)" in p for p in pushed) >= 2


def test_share_scans_three_order_columns_once(spark, small_dir):
    df = jobs.report_territory_share(spark, small_dir)
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text and "ReusedExchange" in text
    schemas = {line for line in text.splitlines() if line.startswith("ReadSchema")}
    assert schemas == {
        "ReadSchema: struct<order_id:bigint,territory_name:string,modified_at:timestamp_ntz>"}


def test_dense_keys_avoid_a_single_partition_sort(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a small table is one otherwise
    lines = jobs.load_order_lines(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert "row_number" not in plan_text(lines)
    place = F.struct("order_id", "line_id")
    stored = spark.read.parquet(*lines.inputFiles()).groupBy(F.input_file_name())
    ranges = sorted((r[1], r[2]) for r in stored.agg(F.min(place), F.max(place)).collect())
    assert len(ranges) > 1 and all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))


def test_line_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.report_large_discounts(spark, small_dir))
    line_schemas = [line for line in text.splitlines()
                    if line.startswith("ReadSchema") and "line_id" in line]
    assert line_schemas == [
        "ReadSchema: struct<order_id:bigint,line_id:bigint,order_qty:smallint,"
        "unit_price:decimal(19,4)>"]

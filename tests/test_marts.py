"""Mart audits on staged rows with planted faults."""

# Names, ids, amounts and dates in these rows are made up for the tests.

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import marts


def counts(df):
    return {r.table_name: (r.rows_written, r.rows_quarantined) for r in df.collect()}


def test_books_rules_quarantine_keys_widths_and_orphans(spark, scratch_dir):
    when = dt.datetime(2013, 1, 1)
    employees = spark.createDataFrame([
        ("1", "Ana", "Kos", when, "Editor"),
        ("2", "A" * 21, "Kos", when, "Editor"),        # first name too long
        ("3", "Iva", None, when, "Editor"),            # missing last name
        ("4 ", "Ema", "Bor", when, "Editor"),          # repeats key 4 after trimming
        ("4", "Eva", "Bor", when, "Editor"),
    ], "employee_id string, first_name string, last_name string, hire_date timestamp_ntz, "
       "job_title string")
    titles = spark.createDataFrame([
        ("BU1111", "Fine", "business    ", None, "P", None, None),
        ("bu2222", "T" * 81, "business", None, "P", None, None),  # title too long
    ], "title_id string, title string, type string, price decimal(19,4), pub_name string, "
       "pub_city string, pub_country string")
    stores = spark.createDataFrame([("7066", "Shop", "Split"), ("7067", None, None)],
                                   "store_id string, store_name string, city string")
    sales = spark.createDataFrame([
        ("7066", "o1", "bu1111", when, 5),     # title id in other case still matches
        ("7066", "o2", "BU2222", when, 5),     # title was quarantined
        ("0000", "o3", "BU1111", when, 5),     # unknown store
        ("7067", "o4", "BU1111", when, 5),
        ("7067", "o4", "BU1111 ", when, 6),    # repeated sale key
    ], "store_id string, ord_num string, title_id string, ord_date timestamp_ntz, qty smallint")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "books"))
    got = counts(marts.build_mart(store, marts.books_rules(employees, titles, stores, sales)))
    assert got == {"employees": (1, 4), "titles": (1, 1), "stores": (2, 0),
                   "store_sales": (1, 4)}
    quarantined = marts.read_mart_table(store, "store_sales", marts.QUARANTINED)
    reasons = {r.ord_num: r.reason for r in quarantined.collect()}
    assert reasons["o2"] == "unknown titles" and reasons["o3"] == "unknown stores"
    assert "repeated key" in reasons["o4"]


def test_territory_lines_need_published_parents(spark, scratch_dir):
    products = spark.createDataFrame([(1, "P", "C1", None, "Cat", None),
                                      (2, "Q", "C2", "x" * 16, "Cat", None)],
                                     "product_id long, name string, product_number string, "
                                     "color string, category_name string, weight decimal(18,2)")
    when, one, none = dt.datetime(2013, 1, 1), Decimal(1), Decimal(0)
    orders = spark.createDataFrame([(10, when, None, "A", "B", "T", "G", "S")],
                                   "order_id long, order_date timestamp_ntz, "
                                   "ship_date timestamp_ntz, customer_first_name string, "
                                   "customer_last_name string, territory_name string, "
                                   "territory_group string, ship_method string")
    lines = spark.createDataFrame([(1, 10, 1, one, 1, none), (2, 10, 2, one, 1, none),
                                   (3, 11, 1, one, 1, none), (4, 10, 1, one, 1, None)],
                                  "line_key long, order_id long, product_id long, "
                                  "unit_price decimal(19,4), order_qty smallint, "
                                  "unit_discount decimal(19,4)")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "territory"))
    got = counts(marts.build_mart(store, marts.territory_rules(products, orders, lines)))
    assert got == {"products": (1, 1), "orders": (1, 0), "order_lines": (1, 3)}


@pytest.mark.parametrize("column, value", [("price", "double(price)"), ("title_id", "binary(title_id)"), ("extra", "1")])
def test_a_load_of_another_type_is_rejected_before_anything_is_written(spark, small_dir, scratch_dir, column, value):
    r = {name: getattr(jobs, f"load_{name}")(spark, small_dir) for name in
         ("employees", "titles", "stores", "store_sales")}
    store = SnapshotStore(spark, os.path.join(scratch_dir, "books"))
    rules = marts.books_rules(r["employees"], r["titles"].withColumn(column, F.expr(value)), r["stores"], r["store_sales"])
    with pytest.raises(marts.ColumnTypeError, match="titles"):
        marts.build_mart(store, rules)
    assert store.latest_version() is None and not os.path.exists(store.table_path("employees", 0))


def test_tasks_do_not_sort_rows_to_part_published_from_quarantined(spark, scratch_dir):
    rows = spark.range(20).selectExpr("id as product_id", "if(id % 2 = 0, 'P', null) as name")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "parted"))
    got = counts(marts.build_mart(store, [marts.TableRules("products", rows, "product_id long, name string",
                                                           required=["name"])]))
    assert got == {"products": (10, 10)}
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [plan for plan in plans if store.table_path("products", 0) in plan and "InsertInto" in plan]
    assert writes and not any(re.search(r"\[status#\d+ ASC", plan) for plan in writes)


def test_rules_are_checked_in_compiled_code_and_all_named(spark):
    rows = spark.createDataFrame([(1, "P", "C"), (2, None, "x" * 6), (3, "", None)], "id long, name string, code string")
    checked = marts.check_rows(marts.TableRules("t", rows, "id long, name string, code string",
                                                required=["name", "code"], widths={"code": 5}), {})
    assert [r.reason for r in checked.orderBy("id").collect()] == [None, "missing name; code longer than 5", "missing code"]
    assert "lambda" not in checked._jdf.queryExecution().executedPlan().toString()

"""Mart builds: stage the loads, check every rule, quarantine failures, publish.

Each table declares its columns with their types; a load that yields others is
rejected before anything is written. It also has a rule set: required columns, text widths (counted after
trailing blanks are removed), an optional key that must not repeat, and
references to parent tables. Parents are checked before children, and a
child's reference must point to a *published* parent row, so a quarantined
parent also quarantines its children. Every staged row ends up either
published or quarantined with the rules it breaks.

All tables of a mart are written under one snapshot version, parents first,
each partitioned into published and quarantined rows, and published by a
single commit record: readers see all of them or none of them, and a rerun
after a stop rewrites the same version without duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import text_key, trimmed_length
from salesmart.operators.snapshots import SnapshotStore


@dataclass
class Reference:
    """Columns of a child table that must match a published row of ``parent``."""
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]


@dataclass
class TableRules:
    name: str
    staged: DataFrame
    columns: str  # declared names and types, as in "id long, name string"
    required: Sequence[str] = ()
    widths: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    references: Sequence[Reference] = ()
    text_keys: bool = False


class ColumnTypeError(TypeError):
    """A load yields other columns or types than its table declares."""


def check_columns(rules: TableRules) -> None:
    """Raise an error unless the staged rows have the declared columns, in order and type."""
    declared = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(rules.columns)}
    staged = dict(rules.staged.dtypes)
    if list(declared.items()) != list(staged.items()):
        differing = sorted(set(declared.items()) ^ set(staged.items())) or "their order"
        raise ColumnTypeError(f"table {rules.name} declares {rules.columns}; the load differs in {differing}")


def _key_part(df: DataFrame, c: str, text_keys: bool) -> Column:
    col = F.col(c)
    if text_keys and df.schema[c].dataType.simpleString() == "string":
        return text_key(col)
    return col


def check_rows(rules: TableRules, published: dict[str, DataFrame]) -> DataFrame:
    """The staged rows with a ``reason`` text naming every rule they break; null if they break none."""
    df = rules.staged
    conds: list[tuple[Column, str]] = []
    for c in rules.required:
        conds.append((F.col(c).isNull(), f"missing {c}"))
    for c, width in rules.widths.items():
        conds.append((trimmed_length(c) > width, f"{c} longer than {width}"))
    flags = []
    if rules.key:
        names = [f"_key{i}" for i in range(len(rules.key))]
        keyed = df.select(*[_key_part(df, c, rules.text_keys).alias(n)
                            for c, n in zip(rules.key, names)])
        repeated = (keyed.groupBy(*names).count().where(F.col("count") > 1)
                    .select(*names, F.lit(True).alias("_repeated")))
        df = (df.select("*", *[_key_part(df, c, rules.text_keys).alias(n)
                               for c, n in zip(rules.key, names)])
              .join(repeated, names, "left").drop(*names))
        conds.append((F.col("_repeated").isNotNull(), "repeated key"))
        flags.append("_repeated")
    for i, ref in enumerate(rules.references):
        parent = published[ref.parent]
        names = [f"_ref{i}_{j}" for j in range(len(ref.columns))]
        parent_keys = (parent.select(*[_key_part(parent, pc, rules.text_keys).alias(n)
                                       for pc, n in zip(ref.parent_columns, names)])
                       .distinct().withColumn(f"_found{i}", F.lit(True)))
        df = (df.select("*", *[_key_part(df, c, rules.text_keys).alias(n)
                               for c, n in zip(ref.columns, names)])
              .join(parent_keys, names, "left").drop(*names))
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.columns])
        conds.append((not_null & F.col(f"_found{i}").isNull(), f"unknown {ref.parent}"))
        flags.append(f"_found{i}")
    # nulls are left out, so only broken rules are named
    reason = F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in conds])
    return df.select(*rules.staged.columns, F.nullif(reason, F.lit("")).alias("reason"))


PUBLISHED = "published"
QUARANTINED = "quarantined"


def read_mart_table(store: SnapshotStore, table: str, status: str = PUBLISHED,
                    version: int | None = None) -> DataFrame | None:
    """Published (or quarantined) rows of a mart table at a committed version."""
    rows = store.read(table, version)
    if rows is None:
        return None
    rows = rows.where(F.col("status") == status).drop("status")
    return rows.drop("reason") if status == PUBLISHED else rows


def dependency_waves(tables: Sequence[TableRules]) -> list[list[TableRules]]:
    """Group tables so that every table's parents sit in an earlier group."""
    wave_of: dict[str, int] = {}
    for rules in tables:
        parents = [wave_of[ref.parent] for ref in rules.references]
        wave_of[rules.name] = 1 + max(parents) if parents else 0
    waves: list[list[TableRules]] = [[] for _ in range(max(wave_of.values()) + 1)]
    for rules in tables:
        waves[wave_of[rules.name]].append(rules)
    return waves


def write_without_sorting(spark: SparkSession) -> None:
    """Let tasks keep both status folders open, unless the session already chose a number.

    Spark otherwise sorts the rows of every task by status first, which holds all of them in memory.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(key)) < 2:
        spark.conf.set(key, 2)


def build_mart(store: SnapshotStore, tables: Sequence[TableRules]) -> DataFrame:
    """Check, quarantine and publish the tables (given parents first) under one version.

    Each table is written once, partitioned by status: ``status=published``
    holds the rows that pass every rule and ``status=quarantined`` the others
    with their reasons. Children are checked against the parent rows read back
    from the written files, which also keeps every plan's lineage short. The
    commit record then publishes all tables together.

    Returns table_name, rows_written, rows_quarantined, counted from the
    written files.
    """
    for rules in tables:
        check_columns(rules)
    spark = tables[0].staged.sparkSession
    write_without_sorting(spark)
    version = store.next_version()
    published: dict[str, DataFrame] = {}

    def write_checked(rules: TableRules) -> DataFrame:
        staged = check_rows(rules, published).withColumn(
            "status", F.when(F.col("reason").isNull(), F.lit(PUBLISHED)).otherwise(F.lit(QUARANTINED)))
        path = store.table_path(rules.name, version)
        staged.write.mode("overwrite").partitionBy("status").parquet(path)
        written = spark.read.schema(staged.schema).parquet(path)
        return written.where(F.col("status") == PUBLISHED).drop("status", "reason")

    # tables of one wave reference only tables of earlier waves, so each wave
    # is checked and written side by side, parents always before children
    for wave in dependency_waves(tables):
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            done = {rules.name: pool.submit(write_checked, rules) for rules in wave}
            for name, result in done.items():
                published[name] = result.result()
    store.commit(version, [t.name for t in tables], note="build")
    counts = []
    for rules in tables:
        written = spark.read.schema(T.StructType([T.StructField("status", T.StringType())])) \
            .parquet(store.table_path(rules.name, version))
        counts.append(written.agg(
            F.lit(rules.name).alias("table_name"),
            F.count_if(F.col("status") == PUBLISHED).cast("bigint").alias("rows_written"),
            F.count_if(F.col("status") == QUARANTINED).cast("bigint").alias("rows_quarantined")))
    return reduce(lambda a, b: a.unionByName(b), counts)


def territory_rules(products: DataFrame, orders: DataFrame, lines: DataFrame) -> list[TableRules]:
    return [
        TableRules("products", products,
                   "product_id long, name string, product_number string, color string, "
                   "category_name string, weight decimal(18,2)",
                   required=["product_id", "name", "product_number", "category_name"],
                   widths={"name": 50, "product_number": 50, "color": 15, "category_name": 50}),
        TableRules("orders", orders,
                   "order_id long, order_date timestamp_ntz, ship_date timestamp_ntz, "
                   "customer_first_name string, customer_last_name string, territory_name string, "
                   "territory_group string, ship_method string",
                   required=["order_id", "order_date", "customer_first_name",
                             "customer_last_name", "territory_name", "territory_group",
                             "ship_method"],
                   widths={"customer_first_name": 50, "customer_last_name": 50,
                           "territory_name": 50, "territory_group": 50, "ship_method": 50}),
        TableRules("order_lines", lines,
                   "line_key long, order_id long, product_id long, unit_price decimal(19,4), "
                   "order_qty smallint, unit_discount decimal(19,4)",
                   required=["line_key", "order_id", "product_id", "unit_price", "order_qty",
                             "unit_discount"],
                   references=[Reference(["order_id"], "orders", ["order_id"]),
                               Reference(["product_id"], "products", ["product_id"])]),
    ]


def seller_rules(salespeople: DataFrame, products: DataFrame, orders: DataFrame,
                 lines: DataFrame) -> list[TableRules]:
    return [
        TableRules("salespeople", salespeople,
                   "salesperson_id long, first_name string, last_name string, job_title string, "
                   "email string",
                   required=["salesperson_id", "first_name", "last_name", "job_title"],
                   widths={"first_name": 50, "last_name": 50, "job_title": 50, "email": 50},
                   key=["salesperson_id"]),
        TableRules("products", products,
                   "product_id long, name string, product_number string, color string, "
                   "subcategory_name string",
                   required=["product_id", "name", "product_number", "subcategory_name"],
                   widths={"name": 50, "product_number": 25, "color": 15,
                           "subcategory_name": 50}),
        TableRules("orders", orders,
                   "order_id long, order_date timestamp_ntz, ship_date timestamp_ntz, "
                   "credit_card_id long, customer_first_name string, customer_last_name string, "
                   "ship_city string, salesperson_id long, ship_method string",
                   required=["order_id", "order_date", "customer_first_name",
                             "customer_last_name", "ship_city", "ship_method"],
                   widths={"customer_first_name": 50, "customer_last_name": 50,
                           "ship_city": 30, "ship_method": 50},
                   references=[Reference(["salesperson_id"], "salespeople",
                                         ["salesperson_id"])]),
        TableRules("order_lines", lines,
                   "order_id long, product_id long, unit_price decimal(19,4), order_qty smallint, "
                   "unit_discount decimal(19,4), offer_description string, line_key long",
                   required=["order_id", "product_id", "unit_price", "order_qty",
                             "unit_discount", "offer_description", "line_key"],
                   widths={"offer_description": 255},
                   references=[Reference(["order_id"], "orders", ["order_id"]),
                               Reference(["product_id"], "products", ["product_id"])]),
    ]


def books_rules(employees: DataFrame, titles: DataFrame, stores: DataFrame,
                sales: DataFrame) -> list[TableRules]:
    return [
        TableRules("employees", employees,
                   "employee_id string, first_name string, last_name string, "
                   "hire_date timestamp_ntz, job_title string",
                   required=["employee_id", "first_name", "last_name", "hire_date", "job_title"],
                   widths={"employee_id": 9, "first_name": 20, "last_name": 20, "job_title": 50},
                   key=["employee_id"], text_keys=True),
        TableRules("titles", titles,
                   "title_id string, title string, type string, price decimal(19,4), "
                   "pub_name string, pub_city string, pub_country string",
                   required=["title_id", "title", "type"],
                   widths={"title_id": 6, "title": 80, "type": 12, "pub_name": 40,
                           "pub_city": 20, "pub_country": 30},
                   key=["title_id"], text_keys=True),
        TableRules("stores", stores,
                   "store_id string, store_name string, city string",
                   required=["store_id"],
                   widths={"store_id": 4, "store_name": 40, "city": 40},
                   key=["store_id"], text_keys=True),
        TableRules("store_sales", sales,
                   "store_id string, ord_num string, title_id string, ord_date timestamp_ntz, "
                   "qty smallint",
                   required=["store_id", "ord_num", "title_id", "ord_date", "qty"],
                   widths={"ord_num": 20, "store_id": 4, "title_id": 6},
                   key=["ord_num", "store_id", "title_id"], text_keys=True,
                   references=[Reference(["store_id"], "stores", ["store_id"]),
                               Reference(["title_id"], "titles", ["title_id"])]),
    ]

"""Jobs that keep stored tables: merges, patch snapshots, keyed appends and layouts.

Stored tables live in a ``SnapshotStore`` folder: each run writes new version
folders and publishes them with one commit record, so a stopped run leaves
the previous state readable and a rerun writes the same version again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import timestamp_literal
from salesmart.functions.text import text_key
from salesmart.operators.buckets import BucketedTable
from salesmart.operators.keys import with_dense_keys
from salesmart.operators.patches import (
    apply_overrides, merge_overrides, patches_as_overrides, rows_matched_twice,
)
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans.routines import TITLE_FIELDS
from salesmart.sources.schemas import SOURCE_SCHEMAS

# ---- current orders --------------------------------------------------------


ORDERS_PER_BUCKET = 100_000


def current_orders_table(spark, root: str, width: int = ORDERS_PER_BUCKET) -> BucketedTable:
    """The stored current-orders table: order-id ranges of ``width`` orders per bucket."""
    return BucketedTable(spark, root, "order_id", width, SOURCE_SCHEMAS["order_headers"])


def merge_current_orders(table: BucketedTable, feed: DataFrame) -> int:
    """Upsert feed rows into the stored current-orders table; returns the new version.

    Only the order-id buckets present in the feed are rewritten. An older row
    never replaces a newer one, re-sent rows change nothing, and a rerun of the
    same feed gives the same table.
    """
    latest = table.latest_version()
    version = 0 if latest is None else latest + 1
    table.upsert_latest(feed, "modified_at", version)
    return version


# ---- title patches ---------------------------------------------------------


class DoubleMatchError(ValueError):
    """A patch batch would update more than one title row."""


def title_key(col="title_id"):
    return text_key(col)


def patch_overrides(patches: DataFrame) -> DataFrame:
    """Patch rows shaped as overrides keyed by the comparison form of the title id and
    stamped by (requested_at, patch_id)."""
    stamp = F.struct(F.col("requested_at"), F.col("patch_id"))
    return patches_as_overrides(patches, title_key(), TITLE_FIELDS, stamp)


def apply_title_patches(store: SnapshotStore, loaded_titles: DataFrame,
                        patches: DataFrame) -> int:
    """Apply every patch not applied before and publish the patched titles; returns the
    new version.

    The store keeps three tables under each version: ``titles`` (the patched
    table), ``overrides`` (per title and field the latest value and its stamp)
    and ``applied_patches`` (patch ids already folded in). A rerun after a stop
    folds each patch once, and a batch that would match one title row twice
    is rejected before anything is written.
    """
    applied = store.read("applied_patches")
    new = patches.dropDuplicates(["patch_id"])
    if applied is not None:
        new = new.join(applied, "patch_id", "left_anti")
    new = new.checkpoint()
    new_overrides = patch_overrides(new)
    clash = rows_matched_twice(loaded_titles, title_key(), new_overrides)
    if clash.limit(1).count() > 0:
        raise DoubleMatchError("patches match more than one title row: "
                               + ", ".join(r["_key"] for r in clash.limit(10).collect()))
    overrides = merge_overrides(store.read("overrides"), new_overrides, TITLE_FIELDS)
    patched = apply_overrides(loaded_titles, title_key(), overrides, TITLE_FIELDS)
    ids = new.select("patch_id")
    all_ids = ids if applied is None else applied.unionByName(ids)
    version = store.next_version()
    store.write({"overrides": overrides, "applied_patches": all_ids.distinct(),
                 "titles": patched}, version)
    return version


# ---- keyed appends ---------------------------------------------------------

LINE_COLUMNS = ["line_key", "line_id", "order_id", "product_id", "unit_price", "order_qty",
                "unit_discount"]


def append_lines_batch(store: SnapshotStore, lines: DataFrame, batch_name: str,
                       columns: Sequence[str] = LINE_COLUMNS) -> None:
    """Append a batch of distinct lines with keys continuing above the largest stored key.

    The batch is numbered in order of (order_id, line_id). Stored rows are never
    rewritten, and lines already stored are not added again, so a batch may be
    repeated after a stop, with or without further lines. ``columns`` are stored, line_key first.
    """
    stored = store.read_appended("order_lines")
    batch = lines
    start = 1
    if stored is not None:
        batch = batch.join(stored.select("line_id"), "line_id", "left_anti")
        top = stored.agg(F.max("line_key")).first()[0]
        start = 1 if top is None else int(top) + 1
    keyed = with_dense_keys(batch.select(*columns[1:]), ["order_id", "line_id"],
                            "line_key", start=start)
    store.append("order_lines", keyed.select(*columns), store.next_version(),
                 note=batch_name)


def append_order_lines(store: SnapshotStore, distinct_lines: DataFrame,
                       cutoff="2013-01-01") -> DataFrame:
    """Load lines modified before ``cutoff`` as batch 1, then the rest as batch 2."""
    before = F.col("modified_at") < timestamp_literal(cutoff)
    append_lines_batch(store, distinct_lines.where(before), "batch 1")
    append_lines_batch(store, distinct_lines.where(~before), "batch 2")
    return store.read_appended("order_lines").select(*LINE_COLUMNS)


# ---- layouts ---------------------------------------------------------------


SEARCH_PREFIX = "_search_"


def write_sorted_copy(df: DataFrame, path: str, sort_cols: Sequence[str],
                      search_cols: Sequence[str] = ()) -> DataFrame:
    """Write a copy of ``df`` range-partitioned and sorted on ``sort_cols``.

    Each output file then covers a narrow, non-overlapping range of the
    leading column, so Parquet min/max statistics let a prefix or equality
    search on it skip most files and row groups. Each of ``search_cols`` is
    also stored lower-cased (``_search_<col>``) so that case-insensitive prefix
    searches become plain ``startswith`` filters that reach the scan; when
    given, the copy is sorted on those lower-cased columns first. Returns the
    copy read back with the columns of ``df``.
    """
    extra = [F.lower(F.col(c)).alias(SEARCH_PREFIX + c) for c in search_cols]
    order = [SEARCH_PREFIX + c for c in search_cols] + list(sort_cols)
    (df.select("*", *extra).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))
    return df.sparkSession.read.parquet(path).select(*df.columns)


def prefix_search(spark, path: str, column: str, prefix: str) -> DataFrame:
    """Rows of a sorted copy whose ``column`` starts with ``prefix``, case ignored.

    The filter runs on the stored lower-cased column, so Parquet statistics of
    the sorted copy skip the row groups that cannot match.
    """
    copy = spark.read.parquet(path)
    hits = copy.where(F.col(SEARCH_PREFIX + column).startswith(prefix.lower()))
    return hits.select(*[c for c in copy.columns if not c.startswith(SEARCH_PREFIX)])


def read_months(spark, path: str, first_month, last_month) -> DataFrame:
    """Lines of the month-partitioned folder for order months in [first, last].

    The bounds are on the partition column, so only those month folders are
    listed and read.
    """
    lines = spark.read.parquet(path)
    return lines.where(F.col("order_month").between(F.lit(first_month).cast("date"),
                                                    F.lit(last_month).cast("date")))


def write_order_lines_by_month(lines: DataFrame, current_orders: DataFrame,
                               path: str) -> DataFrame:
    """Write loaded lines with a current order into one folder per order month.

    Dynamic partition overwrite replaces only the months present in this
    write, and each month is swapped in at job commit, so a stopped run leaves
    no partial month. Rows are range-partitioned on (month, order, line) so a
    large month is written by several tasks instead of one. Returns the
    written rows read back.
    """
    months = current_orders.select(
        "order_id", F.trunc(F.col("order_date"), "month").cast("date").alias("order_month"))
    rows = lines.join(months, "order_id")
    out = rows.select(*lines.columns, "order_month")
    (out.repartitionByRange("order_month", "order_id", "line_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path))
    return out.sparkSession.read.schema(out.schema).parquet(path).select(*out.columns)

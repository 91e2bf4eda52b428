"""The cleaned inputs that every job shares.

* current orders: the order change feed collapsed to the latest row per order
* distinct lines: order lines with re-sent copies removed (one per line_id)
* distinct purchase lines: one per (purchase_order_id, line_no)
* distinct store sales: book sales with whole-row repeats removed

Copies of a line, purchase line or sale are identical in every column, so a
filter on any of their columns may run before the de-duplication; plans use
that to shrink the shuffle. An order keeps its order_date in every version,
so a filter on order_date may likewise run before the current row is chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.operators.changefeed import latest_per_key


def current_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id: its row with the largest modified_at."""
    return latest_per_key(order_headers, ["order_id"], "modified_at")


def distinct_lines(order_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per line_id, with all columns or only ``columns`` (plus line_id).

    Rows sharing a line_id are identical, so removing repeats of the projected
    rows, line_id included, leaves one row per line_id. Naming the needed
    columns lets the scan read only those; grouping on whole rows keeps every
    column a hash key, which Spark aggregates in a hash table, whereas keeping
    the first value of each column per line_id needs a sort-based aggregate.
    """
    if columns is not None:
        order_lines = order_lines.select("line_id", *[c for c in columns if c != "line_id"])
    return order_lines.distinct()


def distinct_purchase_lines(purchase_lines: DataFrame) -> DataFrame:
    """One row per (purchase_order_id, line_no); copies are identical rows."""
    return purchase_lines.distinct()


def distinct_sales(book_sales: DataFrame) -> DataFrame:
    """Book sales with rows repeated whole counted once."""
    return book_sales.distinct()

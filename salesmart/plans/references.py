"""References between columns, found from the values that tables hold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import text_key

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _column_values(table: DataFrame, fields: list[tuple[int, T.StructField]]) -> DataFrame:
    """One row per value and column of a table: the column's number and the value as number or text."""
    cells = []
    for number, field in fields:
        whole = isinstance(field.dataType, WHOLE_NUMBERS)
        cells.append(F.struct(
            F.lit(number).alias("column"),
            (F.col(field.name) if whole else F.lit(None)).cast("bigint").alias("number"),
            (F.lit(None) if whole else text_key(field.name)).cast("string").alias("text")))
    return table.select(F.inline(F.array(*cells))).where("number is not null or text is not null")


def discover_table_references(sources: Mapping[str, DataFrame], least_percent: int = 99) -> DataFrame:
    """Column pairs where at least ``least_percent`` of the child's stored values occur in the parent.

    Whole numbers are compared by value, text ignoring case and trailing blanks; columns of other
    types are left out, and nulls don't count. Pairs that match by chance are returned too.

    All columns are compared at once instead of pair by pair: values are counted per column,
    each value then lists the columns that hold it, and equal lists are summed before they are
    taken apart into pairs. So the pairs grow with the number of columns, not of rows.
    """
    columns = [(name, field) for name, table in sources.items() for field in table.schema.fields
               if isinstance(field.dataType, (*WHOLE_NUMBERS, T.StringType))]
    parts = []
    for name, table in sources.items():
        own = [(i, field) for i, (owner, field) in enumerate(columns) if owner == name]
        if own:
            parts.append(_column_values(table, own))
    counted = (reduce(DataFrame.unionByName, parts).groupBy("column", "number", "text")
               .agg(F.count("*").alias("rows")))
    shared = (counted.groupBy("number", "text")
              .agg(F.sort_array(F.collect_list(F.struct("column", "rows"))).alias("held"))
              .select(F.col("held.column").alias("parents"), F.inline("held"))
              .groupBy("parents", F.col("column").alias("child"))
              .agg(F.sum("rows").alias("rows"), F.count("*").alias("values")))
    pairs = (shared.select("child", F.explode("parents").alias("parent"), "rows", "values")
             .groupBy("child", "parent").agg(F.sum("rows").alias("rows"), F.sum("values").alias("values")))
    # a column paired with itself gives its totals
    own = F.col("child") == F.col("parent")
    child_rows = F.max(F.when(own, F.col("rows"))).over(Window.partitionBy("child"))
    parent_values = F.max(F.when(own, F.col("values"))).over(Window.partitionBy("parent"))
    names = F.array(*(F.struct(F.lit(name).alias("table"), F.lit(field.name).alias("column"))
                      for name, field in columns))
    return (pairs.withColumns({"child_rows": child_rows, "parent_values": parent_values})
            .where(~own).where(F.col("rows") * 100 >= F.col("child_rows") * least_percent)
            .select(names[F.col("child")]["table"].alias("child_table"),
                    names[F.col("child")]["column"].alias("child_column"),
                    names[F.col("parent")]["table"].alias("parent_table"),
                    names[F.col("parent")]["column"].alias("parent_column"),
                    (F.col("rows") / F.col("child_rows")).alias("coverage"),
                    (F.col("values") / F.col("parent_values")).alias("used")))

"""Keyed partial updates where a missing value keeps the current one.

Patches are folded into an *override* table: per key and per field, the
latest non-null value together with the stamp of the patch that set it. The
fold is an aggregation (``max_by`` per field, combined map-side), so it is
exact for any arrival order, idempotent, and incremental: folding new patches
into stored overrides gives the same result as folding all patches at once.
A table is patched by a left join with its overrides and ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stamp_col(field: str) -> str:
    return f"_{field}_stamp"


def patches_as_overrides(patches: DataFrame, key: Column, fields: Sequence[str],
                         stamp: Column) -> DataFrame:
    """Shape raw patch rows as override rows: key, then value and stamp per field."""
    cols = [key.alias("_key")]
    for f in fields:
        cols.append(F.col(f))
        cols.append(F.when(F.col(f).isNotNull(), stamp).alias(_stamp_col(f)))
    return patches.select(*cols)


def fold_overrides(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep, per key and field, the value with the greatest stamp."""
    aggs = []
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.col(_stamp_col(f))).alias(f))
        aggs.append(F.max(F.col(_stamp_col(f))).alias(_stamp_col(f)))
    return rows.groupBy("_key").agg(*aggs)


def merge_overrides(stored: DataFrame | None, new_rows: DataFrame,
                    fields: Sequence[str]) -> DataFrame:
    """Fold new override rows into stored overrides (either may be empty)."""
    rows = new_rows if stored is None else stored.unionByName(new_rows)
    return fold_overrides(rows, fields)


def apply_overrides(table: DataFrame, table_key: Column, overrides: DataFrame,
                    fields: Sequence[str]) -> DataFrame:
    """Replace each field of the matching row by its override, if any."""
    cols = table.columns
    joined = table.withColumn("_key", table_key).join(overrides, "_key", "left")
    out = []
    for c in cols:
        if c in fields:
            out.append(F.coalesce(overrides[c], table[c]).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(table[c])
    return joined.select(*out)


def rows_matched_twice(table: DataFrame, table_key: Column, overrides: DataFrame) -> DataFrame:
    """Keys of overrides that would match more than one table row."""
    return (table.select(table_key.alias("_key"))
            .join(overrides.select("_key"), "_key", "left_semi")
            .groupBy("_key").count().where(F.col("count") > 1))

"""Collapsing change feeds and re-sent rows.

``latest_per_key`` ranks rows per key with ``row_number() ... = 1``. Spark
plans this as a per-key limit applied map-side before the shuffle
(``WindowGroupLimit``), so a key holding a third of all rows sends at most one
row per map task; and because the window names only the key and the version
column, Catalyst still prunes every column a plan does not use down to the
Parquet scan.

``signed_changes`` turns new versions of rows into what they add to totals and
what they take back, so stored totals follow a feed without being computed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the largest ``version_col``.

    Rows sent twice unchanged collapse; the result does not depend on the
    order in which rows arrive.
    """
    ranked = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (df.withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") == 1).drop("_rank"))


def signed_changes(new: DataFrame, old: DataFrame, key: str, version_col: str) -> DataFrame:
    """The rows that ``new`` versions add, with ``sign`` 1, and those they replace, with -1.

    ``old`` has the stored row of each key, if there is one, in the columns of ``new``. Versions
    that are no newer than the stored one change nothing.
    """
    columns = new.columns
    stored = old.select(F.col(key), F.struct(*columns).alias("_old"))
    newer = F.col("_old").isNull() | (F.col(f"_new.{version_col}") > F.col(f"_old.{version_col}"))
    changes = (latest_per_key(new, [key], version_col).select(key, F.struct(*columns).alias("_new"))
               .join(stored, key, "left").where(newer))
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("_new").alias("row")),
                   F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")))
    return (changes.select(F.inline(both)).where(F.col("row").isNotNull()).select("row.*", "sign"))

"""A keyed table stored in key-range buckets, updated a few buckets at a time.

Upserting a change feed into one stored table would rewrite the whole table
for every batch. Here rows are grouped into buckets by a range of the key
(``key div width``); keys that arrive together, such as recent orders, share
a few buckets. A write merges the batch with the stored rows of only the
buckets it touches and writes those buckets under a new version folder; its
commit record lists them, and which of them are empty. A reader takes, per bucket, the latest committed
version, so a write stopped before its commit stays invisible and a rerun
writes the same version again.

Layout below the table's root::

    <root>/version=<v>/bucket=<b>/part-*.parquet   bucket contents at version v
    <root>/_commits/version=<v>/part-*.parquet     buckets written by version v
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.changefeed import latest_per_key
from salesmart.operators.snapshots import read_commits

_COMMIT_SCHEMA = T.StructType([T.StructField("buckets", T.ArrayType(T.LongType()), False),
                               T.StructField("empty", T.ArrayType(T.LongType()), True)])
_COMMIT_READ_SCHEMA = T.StructType(
    _COMMIT_SCHEMA.fields + [T.StructField("version", T.LongType(), True)])


class BucketedTable:
    """Rows stored in ``bucket_key div width`` buckets (``bucket_key`` defaults to the key)."""

    def __init__(self, spark: SparkSession, root: str, key: str, width: int,
                 schema: T.StructType, bucket_key: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.width = width
        self.schema = schema
        self.bucket_key = bucket_key or key
        self._manifest: dict[int, int] | None = None

    def bucket_of(self, df: DataFrame | None = None):
        return F.floor(F.col(self.bucket_key) / F.lit(self.width)).cast("long")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that rows fall in (at most one small value per bucket)."""
        return [r[0] for r in rows.select(self.bucket_of().alias("b")).distinct().collect()]

    def _commits(self) -> DataFrame | None:
        return read_commits(self.spark, _COMMIT_READ_SCHEMA, f"{self.root}/_commits")

    def manifest(self) -> dict[int, int]:
        """Latest committed version of every bucket with rows (one small row per bucket).

        Read once from the commit log and then kept up to date by this
        object's own commits (a table has one writer).
        """
        if self._manifest is None:
            commits = self._commits()
            rows = [] if commits is None else (
                commits.select("version", "empty", F.explode("buckets").alias("bucket"))
                .select("bucket", "version", F.array_contains("empty", F.col("bucket")).alias("empty"))
                .groupBy("bucket").agg(F.max("version").alias("version"),
                                       F.max_by("empty", "version").alias("empty"))
                .where("empty is not true").collect())
            self._manifest = {r["bucket"]: r["version"] for r in rows}
        return dict(self._manifest)

    def latest_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def is_committed(self, version: int) -> bool:
        commits = self._commits()
        return commits is not None and commits.where(F.col("version") == version).count() > 0

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, optionally of some buckets only; none before the first commit."""
        manifest = self.manifest()
        wanted = manifest if buckets is None else {b: manifest[b] for b in buckets
                                                    if b in manifest}
        paths = [f"{self.root}/version={v}/bucket={b}" for b, v in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert_latest(self, rows: DataFrame, version_col: str, version: int,
                      touched: Sequence[int] | None = None) -> None:
        """Merge ``rows`` into the table keeping the latest row per key, as ``version``.

        ``touched`` may pass the buckets of ``rows`` when already known.
        Merging is idempotent, so replaying the same rows changes nothing.
        """
        touched = self.touched(rows) if touched is None else list(touched)
        if not touched:
            return
        rows = rows.select(*self.schema.names)
        stored = self.read(touched) if set(touched) & set(self.manifest()) else None
        merged = latest_per_key(rows if stored is None else stored.unionByName(rows),
                                [self.key], version_col)
        self.replace_buckets(merged, touched, version)

    def upsert_copies(self, rows: DataFrame, version: int,
                      touched: Sequence[int] | None = None) -> None:
        """Add ``rows`` whose repeats are identical copies (a hash de-duplication)."""
        touched = self.touched(rows) if touched is None else list(touched)
        if not touched:
            return
        rows = rows.select(*self.schema.names)
        stored = self.read(touched) if set(touched) & set(self.manifest()) else None
        merged = (rows if stored is None else stored.unionByName(rows)).distinct()
        self.replace_buckets(merged, touched, version)

    def replace_buckets(self, rows: DataFrame, buckets: Sequence[int], version: int) -> None:
        """Make ``rows`` the whole contents of ``buckets`` as ``version``.

        Buckets listed but absent from ``rows`` become empty.
        """
        # rebalanced by bucket, so that few tasks write to each one, and a bucket that one
        # hot bucket key has filled (say, an order holding a third of all lines) is split
        (rows.select(*self.schema.names).withColumn("bucket", self.bucket_of())
         .hint("rebalance", "bucket").sortWithinPartitions("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/version={version}"))
        written = self.spark.read.schema(T.StructType(
            self.schema.fields + [T.StructField("bucket", T.LongType())])).parquet(
            f"{self.root}/version={version}")
        present = {r[0] for r in written.select("bucket").distinct().collect()}
        empty = sorted(set(buckets) - present)
        record = self.spark.createDataFrame([(sorted(set(buckets)), empty)], _COMMIT_SCHEMA)
        record.write.mode("overwrite").parquet(f"{self.root}/_commits/version={version}")
        if self._manifest is not None:
            self._manifest.update({b: version for b in present})
            for b in empty:
                self._manifest.pop(b, None)

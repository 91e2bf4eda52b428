"""Versioned table snapshots with an all-or-nothing commit.

Parquet files cannot be updated in place, and overwriting a table that the
same plan reads fails. A snapshot store therefore writes every new state of a
set of tables to fresh version folders and then appends one commit record
naming that version. Readers only see committed versions, so a job stopped
between the data writes and the commit leaves the previous state visible and
a rerun simply writes the same version again. Several tables written under
one version are published together or not at all.

Layout below the store's root::

    <root>/<table>/version=<n>/part-*.parquet   table data
    <root>/_commits/version=<n>/part-*.parquet  one record per published version
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("note", T.StringType(), True),
])
_COMMIT_READ_SCHEMA = T.StructType(
    _COMMIT_SCHEMA.fields + [T.StructField("version", T.LongType(), True)])


def read_commits(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The commit records below ``path``; None before the first one. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class SnapshotStore:
    """A folder of tables published together under increasing versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version}"

    def commits(self) -> DataFrame | None:
        return read_commits(self.spark, _COMMIT_READ_SCHEMA, self._commit_dir())

    def latest_version(self) -> int | None:
        commits = self.commits()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def is_committed(self, version: int) -> bool:
        commits = self.commits()
        if commits is None:
            return False
        return commits.where(F.col("version") == version).limit(1).count() > 0

    def write(self, tables: Mapping[str, DataFrame], version: int, note: str | None = None,
              partition_by: Mapping[str, list[str]] | None = None) -> None:
        """Write the tables under ``version`` and publish them with one commit record."""
        partition_by = partition_by or {}
        for name, df in tables.items():
            writer = df.write.mode("overwrite")
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.table_path(name, version))
        self.commit(version, list(tables), note)

    def commit(self, version: int, tables: list[str], note: str | None = None) -> None:
        """Publish ``version`` of tables already written under it."""
        record = self.spark.createDataFrame([(sorted(tables), note)], _COMMIT_SCHEMA)
        record.write.mode("overwrite").parquet(f"{self._commit_dir()}/version={version}")

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """Read a table at a committed version (the latest by default)."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.table_path(table, version))

    def append(self, table: str, df: DataFrame, version: int, note: str | None = None) -> None:
        """Add ``df`` as the rows of ``version`` of an append-only table and commit it.

        Earlier versions are not rewritten; reading the table unions every
        committed version.
        """
        self.write({table: df}, version, note=note)

    def read_appended(self, table: str) -> DataFrame | None:
        """All committed versions of an append-only table, without the version column."""
        commits = self.commits()
        if commits is None:
            return None
        rows = self.spark.read.parquet(f"{self.root}/{table}")
        committed = commits.select("version")
        return rows.join(committed, "version", "left_semi").drop("version")

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

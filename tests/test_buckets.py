"""Bucketed tables: few files per bucket, empty buckets, and errors that aren't a missing table."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from salesmart.operators.buckets import BucketedTable
from salesmart.operators.snapshots import SnapshotStore


def keyed(spark, n, tasks=1):
    return spark.range(0, n, 1, tasks).selectExpr("id", "id % 7 as value")


@pytest.fixture
def bucketed(spark, scratch_dir):
    return BucketedTable(spark, os.path.join(scratch_dir, "t"), "id", 10, keyed(spark, 1).schema)


def test_files_do_not_grow_with_the_tasks_that_write(spark, bucketed):
    bucketed.upsert_latest(keyed(spark, 200, 40).repartition(40), "value", 0)
    files = bucketed.read().select(F.floor(F.col("id") / 10), F.input_file_name()).distinct()
    assert files.count() == 20
    assert bucketed.read().count() == 200


def test_emptied_buckets_are_listed_and_filled_again(spark, bucketed):
    bucketed.upsert_latest(keyed(spark, 30), "value", 0)
    bucketed.replace_buckets(keyed(spark, 10), [0, 1, 2], 1)
    again = BucketedTable(spark, bucketed.root, "id", 10, bucketed.schema)
    for reader in (bucketed, again):
        assert reader.read().count() == 10 and set(reader.manifest()) == {0}
    assert not os.path.exists(f"{bucketed.root}/version=1/bucket=2")
    again.upsert_latest(keyed(spark, 15), "value", 2)
    assert BucketedTable(spark, bucketed.root, "id", 10, bucketed.schema).read().count() == 15


def test_only_a_missing_folder_means_no_commits(spark, scratch_dir, monkeypatch):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "s"))
    assert store.next_version() == 0
    store.write({"t": keyed(spark, 3)}, 0)
    assert store.next_version() == 1

    def unreadable(*_):
        raise AnalysisException("no access", errorClass="UNSUPPORTED_FEATURE", messageParameters={})

    monkeypatch.setattr("pyspark.sql.DataFrameReader.parquet", unreadable)
    with pytest.raises(AnalysisException):
        store.next_version()

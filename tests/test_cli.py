"""The command-line entry point lists every job and writes a job's result."""

import os

from salesmart import __main__ as cli
from salesmart import jobs


def test_lists_every_job():
    names = cli.job_names()
    assert "report_category_sales" in names and "build_books_mart" in names
    assert all(not n.startswith("_") and callable(getattr(jobs, n)) for n in names)


def test_writes_a_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "share")
    assert cli.main(["report_territory_share", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(jobs.report_territory_share(spark, small_dir)
                                               .collect())

"""Every job with a reference statement returns the same bag of rows as DuckDB."""

import pytest

from salesmart import jobs
from salesmart.plans.sql import reference_names, reference_sql
from tests.compare import diff_rows, same_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_matches_reference(spark, name, scale):
    import os
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, source_dir)
    got = df.collect()
    expected = duck_views(source_dir).execute(reference_sql(name)).fetchall()
    assert [f.name for f in df.schema.fields] == [
        d[0] for d in duck_views(source_dir).execute(reference_sql(name)).description]
    assert same_rows(got, expected), diff_rows(got, expected)

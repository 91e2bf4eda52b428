"""Small hand-built source tables with the declared schemas; unset columns are null."""

# Names, ids, amounts and dates in these rows are made up for the tests.

import datetime as dt
from decimal import Decimal

from salesmart.sources import SOURCE_SCHEMAS


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(*parts):
    return dt.datetime(*parts)


def dec(text):
    return Decimal(text)

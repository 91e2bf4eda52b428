"""Helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but a blank, tab, line feed, vertical tab, form feed or return.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def bounded_sample(rows: DataFrame, key: str, size: int, *columns: str) -> list:
    """At most ``size`` rows, chosen by a hash of their key, to fit a model on."""
    share = size / max(rows.count(), 1)
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return (rows.where(place < int(min(1.0, 1.2 * share) * (1 << 30)) + 1)
            .orderBy(place, key).limit(size).select(*columns).collect())


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of plan rows held in the query itself as one literal."""
    typed = schema.replace(' ', ':').replace('|', ',')
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    parsed = F.from_json(F.lit(text), f"array<struct<{typed}>>")
    return spark.range(1).select(F.inline(parsed))

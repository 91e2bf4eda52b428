"""Ranked search for products and titles that forgives typing errors.

Names are found by the runs of three characters they share with a search text. An index
stores for each such gram the entries that have it. Its folders are parts of the grams, so a
search reads only the few folders of its own grams, however large the catalogue is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.snapshots import SnapshotStore

GRAM = 3
PARTS = 64


def grams(text: Column) -> Column:
    """Different runs of three characters of a text in lower case, with single blanks and one
    at each end. None for a null or blank text."""
    plain = F.trim(F.regexp_replace(F.lower(text), " +", " "))
    framed = F.concat(F.lit(" "), plain, F.lit(" "))
    starts = F.sequence(F.lit(1), F.char_length(framed) - (GRAM - 1))
    found = F.array_distinct(F.transform(starts, lambda i: F.substr(framed, i, F.lit(GRAM))))
    return F.when(plain != "", found).otherwise(F.array().cast("array<string>"))


def part_of(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(PARTS)).cast("int")


def catalogue_entries(products: DataFrame, titles: DataFrame) -> DataFrame:
    """What can be found: source, item_id, name, and ``number``, by which products are sorted."""
    return products.select(
        F.lit("product").alias("source"), F.col("product_id").alias("number"),
        F.col("product_id").cast("string").alias("item_id"), "name").unionByName(titles.select(
            F.lit("title").alias("source"), F.lit(None).cast("long").alias("number"),
            F.col("title_id").alias("item_id"), F.col("title").alias("name")))


def write_search_index(entries: DataFrame, index: SnapshotStore) -> None:
    """Store the index of all entries as a new version; searches under way keep the older one."""
    listed = entries.withColumn("_grams", grams(F.col("name")))
    postings = (listed.select("source", "number", "item_id", F.size("_grams").alias("n_grams"),
                              F.explode("_grams").alias("gram"))
                .withColumn("part", part_of(F.col("gram")))
                .hint("rebalance", "part").sortWithinPartitions("part", "gram"))
    index.write({"entries": entries, "postings": postings}, index.next_version(),
                partition_by={"postings": ["part"]})


def search_index(index: SnapshotStore, texts: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` entries of a stored index for each search text, best first.

    The score is the number of grams that an entry and the text share, divided by the number of
    different grams in both. Equal scores go by source, then by product number or
    title id. A text without a counterpart, or a blank one, has no rows.
    """
    spark = index.spark
    asked = (spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
             .withColumn("_grams", grams(F.col("search_text")))
             .select("search_text", F.size("_grams").alias("asked"), F.explode("_grams").alias("gram")))
    parts = [r[0] for r in asked.select(part_of(F.col("gram"))).distinct().collect()]  # PARTS at most
    version = index.latest_version()
    postings = index.read("postings", version).where(F.col("part").isin(parts))
    shared = (postings.join(F.broadcast(asked), "gram")  # as small as the texts of the call
              .groupBy("search_text", "source", "number", "item_id", "n_grams", "asked")
              .agg(F.count("*").alias("both")))
    score = F.col("both") / (F.col("asked") + F.col("n_grams") - F.col("both"))
    best = Window.partitionBy("search_text").orderBy(F.desc("score"), "source", "number", "item_id")
    found = (shared.withColumn("score", score).withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") <= top))
    return found.join(index.read("entries", version).drop("number"), ["source", "item_id"]).select(
        "search_text", "rank", "source", "item_id", "name", "score")

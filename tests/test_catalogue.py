"""Catalogue search on a few made-up entries."""

import os
import re

from salesmart import jobs
from salesmart.operators.snapshots import SnapshotStore
from salesmart.plans import catalogue


def entries(spark, names):
    rows = [("product", i, str(i), name) for i, name in names.items() if isinstance(i, int)]
    rows += [("title", None, i, name) for i, name in names.items() if isinstance(i, str)]
    return spark.createDataFrame(rows, "source string, number long, item_id string, name string")


def trigrams(text):
    text = f" {' '.join(text.lower().split(' ')).strip()} "
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_scores_ties_and_blank_texts(spark, scratch_dir):
    index = SnapshotStore(spark, scratch_dir)
    names = {10: "Mill  Road ", 9: "mill road", "AB1": "MILL ROAD", "AA1": "mill road", 11: "Mild Road",
             12: "x", 13: " ", 14: None, 15: "Ćup"}
    catalogue.write_search_index(entries(spark, names), index)
    found = catalogue.search_index(index, ["Mill Raod", "", "  ", "ćup", "zzz", "Mill Raod"], top=5).collect()
    mill = sorted((r for r in found if r.search_text == "Mill Raod"), key=lambda r: r.rank)
    assert [r.item_id for r in mill] == ["9", "10", "AA1", "AB1", "11"] and mill[1].name == "Mill  Road "
    a, b = trigrams("mill raod"), trigrams("mill road")
    assert mill[0].score == len(a & b) / len(a | b)
    assert [(r.item_id, r.score) for r in found if r.search_text != "Mill Raod"] == [("15", 1.0)]


def test_a_search_reads_only_the_parts_of_its_grams(spark, scratch_dir):
    index = SnapshotStore(spark, scratch_dir)
    catalogue.write_search_index(entries(spark, {i: f"part number {i * 7919} {i}" for i in range(500)}), index)
    parts = {r.part for r in index.read("postings").select("part").distinct().collect()}
    plan = catalogue.search_index(index, ["7919"])._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"PartitionFilters: \[part#\d+ IN \(([\d,]+)\)\]", plan)[1].split(",")
    assert len(parts) > 40 and len(read) <= 4


def test_a_stored_index_is_reused(spark, small_dir, scratch_dir):
    index_dir = os.path.join(scratch_dir, "index")
    first = jobs.search_catalogue(spark, small_dir, ["helmet"], index_dir).collect()
    assert first and SnapshotStore(spark, index_dir).latest_version() == 0
    again = jobs.search_catalogue(spark, "no such folder", ["helmet"], index_dir).collect()
    assert again == first and SnapshotStore(spark, index_dir).latest_version() == 0

"""References between columns against a comparison of every pair."""

# All values are made up for the tests.

import random
from collections import Counter

from salesmart.plans.references import discover_table_references


def every_pair(tables):
    columns = {(t, c): [r[i] for r in rows if r[i] is not None]
               for t, (names, rows) in tables.items() for i, c in enumerate(names)}
    found = {}
    for child, own in columns.items():
        for parent, other in columns.items():
            if child == parent or not own:
                continue
            counts, known = Counter(own), set(other)
            matched = sum(n for value, n in counts.items() if value in known)
            if 100 * matched >= 99 * len(own):
                found[child + parent] = (matched / len(own), len(known & set(counts)) / len(known))
    return found


def test_equals_comparing_every_pair(spark):
    rng = random.Random(5)
    ids = list(range(1, 101))
    tables = {
        "parents": (["id", "code"], [(i, f"k{i % 40}") for i in ids]),
        "exact": (["parent_id", "code"], [(rng.choice(ids) if i else 999, None) for i in range(100)]),
        "loose": (["parent_id", "code"], [(rng.choice(ids) if i > 1 else 998, rng.choice(["k1", "k2"]))
                                          for i in range(100)])}
    types = {"parents": "id bigint, code string", "exact": "parent_id smallint, code string",
             "loose": "parent_id int, code string"}
    frames = {t: spark.createDataFrame(rows, types[t]) for t, (_, rows) in tables.items()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in discover_table_references(frames).collect()}
    assert found == every_pair(tables)
    assert ("exact", "parent_id", "parents", "id") in found  # 99 of 100 values match
    assert ("loose", "parent_id", "parents", "id") not in found


def test_text_ignores_case_and_trailing_blanks_and_numbers_never_match_text(spark):
    frames = {"a": spark.createDataFrame([("X ", 1, 1.5), ("y", 2, 1.5)], "name string, id int, size double"),
              "b": spark.createDataFrame([("x", "1", ["x"]), ("x", "2", ["x"])], "name string, id string, more array<string>")}
    found = {tuple(r) for r in discover_table_references(frames).collect()}
    assert found == {("b", "name", "a", "name", 1.0, 0.5)}


def test_empty_tables_refer_to_nothing(spark):
    empty = spark.createDataFrame([], "id int")
    assert discover_table_references({"a": empty, "b": empty}).count() == 0

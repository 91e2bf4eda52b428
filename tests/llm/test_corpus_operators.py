"""Sharding, mixing, near-duplicates and vector search against brute force on small tables."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.duplicates import duplicate_groups
from salesmart.llm.mixing import mix_sources, mixed_documents, split_quotas, target_words
from salesmart.llm.neighbours import link_vectors
from salesmart.llm.search import nearest_vectors
from salesmart.llm.sharding import assign_shards


def test_shards_are_even_and_slots_gapless_with_a_hot_key(spark):
    rows = spark.range(500).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
                                   F.lit("clash").alias("shard"))
    slots = {}
    for r in assign_shards(rows, "k", n_shards=7).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 500
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(rows.limit(0), "k").count() == 0


def test_mix_meets_targets_to_the_word(spark):
    rng = random.Random(1)
    rows = [(i, None if i % 17 == 0 else "word " * rng.randrange(200),
             None if i % 9 == 0 else f"s{rng.choice([0, 0, 0, 1, 2])}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, shards=4).collect()
    for source in {r["source"] for r in mix}:
        own = [r for r in mix if r["source"] == source]
        taken = sum(t["words"] for r in own for t in r["takes"])
        assert taken == round(own[0]["target"]) and own[0]["source_size"] == sum(r["size"] for r in own)
    assert len(mix) == 300 and all(len(r["takes"]) <= 3 for r in mix)
    whole = mixed_documents(mix_sources(docs, cut_last=False), docs.columns)
    assert max(Counter(r["doc_id"] for r in whole.collect()).values()) <= 3
    assert target_words({"a": 10, "b": 90}, {"a": 9.0, "b": 1.0}) == {"a": 30.0, "b": 70.0}
    assert mix_sources(docs.limit(0)).count() == 0


def test_block_quotas_are_split_exactly():
    quotas = [64, 1, 0, 190]
    shards = split_quotas(quotas, 7, np.random.default_rng(1))
    assert np.sum(shards, axis=0).tolist() == quotas and np.min(shards) >= 0
    assert np.ptp(np.sum(shards, axis=1)) <= 2


def test_mixed_documents_of_all_sources_lie_together(spark):
    docs = spark.range(0, 4000, 1, 4).select(  # stored source by source
        F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
        F.floor(F.col("id") / 1000).cast("string").alias("source"))
    mixed = mixed_documents(mix_sources(docs, cut_last=False), docs.columns).collect()
    runs = [{r["source"] for r in mixed[i:i + 100]} for i in range(0, len(mixed) - 100, 100)]
    assert sum(map(len, runs)) > 3 * len(runs)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(4)
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
    texts = [None, "", "Short one", "short ONE", "a b c d e f"]
    for _ in range(60):  # near copies of one text: some linked only through others
        words = list(original)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"w{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    texts += [" ".join(original)] * 5 + [" ".join(original[:30] + [f"u{i}x{k}" for k in range(60)]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and
             100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    found = {r["doc_id"]: r for r in duplicate_groups(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert duplicate_groups(docs.limit(0)).count() == 0


def vectors(spark, rng, n=300):
    base = rng.normal(size=(n, 8))
    base[100:160] = base[0] + 0.05 * rng.normal(size=(60, 8))
    base[200:210] = base[1]
    rows = [(i, [float(x) for x in v], int(i % 2 == 0)) for i, v in enumerate(base.astype("f4"))]
    odd = [(n, None, 1), (n + 1, [0.0] * 8, 1), (n + 2, [float("nan")] * 8, 1), (n + 3, [None] * 8, 0),
           (n + 4, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    return table, np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("salesmart.llm.neighbours.TILE_ROWS", 40)
    table, points, labels = vectors(spark, np.random.default_rng(0))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    for _ in points:
        group = np.array([min(group[i], group[near[i]].min(initial=group[i])) for i in range(len(group))])
    found = {r["vec_id"]: r for r in link_vectors(table).collect()}
    assert len(found) == table.count()
    assert [found[i]["n_links"] for i in range(len(points))] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(points))] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(300, 305))


def test_small_tables_are_searched_exactly(spark):
    table, points, _ = vectors(spark, np.random.default_rng(1))
    points = np.concatenate([points, np.full((4, 8), np.nan), points[:1]])  # the last row has no label
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, top=7).collect()
    for query in (0, 50, 100):
        scores = np.nan_to_num(points @ points[query], nan=-np.inf)
        scores[query] = -np.inf
        own = sorted((r["rank"], r["score"]) for r in found if r["query_id"] == query)
        assert [s for _, s in own] == np.sort(scores)[::-1][:7].round(12).tolist() or np.allclose(
            [s for _, s in own], np.sort(scores)[::-1][:7])
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0

"""Single stages of the corpus pipeline on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

CLASHING = ["quality_score", "languages", "lang_pred", "size", "source_size", "target", "takes", "prompt"]


def corpus(spark, n=240):
    """Made-up documents of two languages and sources; every fourth consists of junk."""
    rng, rows = random.Random(2), []
    for i in range(n):
        words = [["der", "und", "nicht", "ist"], ["the", "and", "not", "is"]][i % 2]
        text = " ".join(rng.choice(words) for _ in range(40)) + "."
        rows.append((i, "$$ 0x0 ### 11 %%\n" * 9 if i % 4 == 3 else text, "de en".split()[i % 2], f"s{i % 2}"))
    rows += [(n, None, None, None), (n + 1, "", None, "s0"), rows[0]]
    return spark.createDataFrame([(*r, *(f"own {c}" for c in CLASHING)) for r in rows],
                                 ["doc_id", "text", "lang", "source", *CLASHING])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, tmp_path, name, stage):
    docs = corpus(spark)
    docs.selectExpr("doc_id", "int(doc_id % 4 != 3) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    rows, own = kept.collect(), {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in rows} <= own and len(rows) > 100
    if name == "quality classifier":
        assert {r["doc_id"] for r in rows} & set(range(240)) == {i for i in range(240) if i % 4 != 3}


def test_packing_reads_texts_alone(spark):
    docs = corpus(spark, 40)
    packed = corpus_pipeline.pack(spark, docs, "").toPandas()
    plain = corpus_pipeline.pack(spark, docs.select("doc_id", "text"), "").toPandas()
    assert packed["length"].sum() == plain["length"].sum() and (packed["loss_tokens"] == packed["length"]).all()
    assert packed.groupby("doc_id")["length"].sum()[40] == 1


def test_all_stages_run_one_after_another(spark, tmp_path):
    docs = corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 4 != 3) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert found.groupby("sequence_id")["length"].sum().max() <= 1024
    assert set(found["doc_id"]) <= {i for i in range(240) if i % 4 != 3} and len(set(found["doc_id"])) > 100


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:50] + ["other"] + words[51:94] + ["end"] + words[95:]  # 90 of 110 shingles
    far = words[:40] + [f"v{i}" for i in range(64)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, near, far])],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2]


def test_repeated_and_null_ids_lose_no_text(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(20)) for k in "abcd")
    rows = [(5, a), (5, b), (3, b), (7, c), (7, c), (None, c), (None, d), (None, d), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(
        map(str, [(5, a), (3, b), (7, c), (None, d), (8, ""), (9, None)]))

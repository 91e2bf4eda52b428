"""What the corpus queries return for a small folder of documents, column by column."""

# All texts are made up for the tests.

import random
import re
from zlib import crc32

import pytest

from salesmart.llm import queries

WORDS = {"en": "the house stands near an old river and we walk there".split(),
         "de": "das haus steht an dem alten fluss und wir gehen dorthin".split()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder, and its documents as (doc_id, text, lang, source); the length of some is an edge case."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    docs = []
    for i in range(150):
        lang = rng.choice(["en", "de"])
        text = " ".join(rng.choices(WORDS[lang], k=rng.randrange(20, 60)))
        docs.append((i, text + "\n" + "$$$ 99 !!! " * 20 if i % 3 == 0 else text.capitalize() + ".", lang, f"s{i % 4}"))
    docs += [(150, None, "en", None), (151, "", "en", "s0"), (152, "1234 !", None, "s1"), (153, "a " * 5000, "en", "s1")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, {d[0]: d for d in docs}


def rows_of(query, spark, corpus):
    found = {r.doc_id: r for r in query(spark, corpus[0]).collect()}
    assert set(found) == set(corpus[1])
    return found


def place(doc_id):
    return crc32(str(doc_id).encode()) % 5


def test_shards(spark, corpus):
    for i, r in rows_of(queries.shard_documents, spark, corpus).items():
        text = (corpus[1][i][1] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, crc32(text), "rows", None)
        assert 0 <= r.shard < 16


def test_mix(spark, corpus):
    found = rows_of(queries.mix_documents, spark, corpus)
    for i, r in found.items():
        assert r["size"] == len((corpus[1][i][1] or "").split())
        assert r.taken == sum(t.words for t in r.takes) <= 3 * r["size"]
        assert len({t.repeat for t in r.takes}) == len(r.takes) and all(0 <= t.shard < 16 for t in r.takes)
    for source in {d[3] for d in corpus[1].values()}:
        own = [r for i, r in found.items() if corpus[1][i][3] == source]
        assert sum(r.taken for r in own) == round(own[0].target)


def test_token_counts(spark, corpus):
    found = rows_of(queries.count_document_tokens, spark, corpus)
    assert all(r.over_limit == (r.n_tokens > 4096) and r.n_bytes == len((corpus[1][i][1] or "").encode())
               for i, r in found.items())
    assert found[153].over_limit and found[150].n_tokens == 0


def test_language(spark, corpus):
    found = rows_of(queries.identify_document_languages, spark, corpus)
    assert all(r.held_out == (place(i) == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert [found[i].lang_pred for i in (150, 151, 152)] == ["und"] * 3
    assert all(found[i].lang_pred == corpus[1][i][2] for i in range(150))


def test_quality(spark, corpus):
    found = rows_of(queries.score_document_quality, spark, corpus)
    assert all(r.held_out == (place(i) == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1
               for i, r in found.items())
    assert all(found[i].predicted == int(i % 3 != 0) for i in range(150))


def test_scores(spark, corpus):
    found = rows_of(queries.score_document_texts, spark, corpus)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (d[1] or "").lower()) for i, d in corpus[1].items()}
    learned = [w for i, own in words.items() if place(i) != 1 for w in [*own, None]]
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (place(i) == 1, len(words[i]) + 1, len(learned))
        assert r.n_known == sum(w in set(learned) for w in [*words[i], None]) and r.score < 0

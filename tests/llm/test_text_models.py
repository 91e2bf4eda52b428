"""Tokenizers, language models and classifiers on texts made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import ngrams, quality, scoring
from salesmart.llm.language import identify_languages
from salesmart.llm.packing import pack_examples, token_ids
from salesmart.llm.quality import score_quality
from salesmart.llm.scoring import score_texts
from salesmart.llm.tokencount import TokenTransducer, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\n", "a", "<s> </s> <|endoftext|>", "x" * 5000, "the  end \t of it",
       "中文 and 🙂 emoji", "the same text", "the same text", "▁ ▁▁ literal marks"]


def docs_of(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("chunk", [5, 64, 1 << 16])
def test_transducer_counts_as_the_library_does(monkeypatch, chunk):
    monkeypatch.setattr("salesmart.llm.tokencount.CHUNK_CHARS", chunk)
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=model), TokenTransducer(model), random.Random(3)
    texts = [t for t in ODD if t] + ["".join(
        rng.choice(["the", "ing", " ", "  ", "\n", "ab", "1", "é", "▁"]) for _ in range(rng.randrange(40)))
        for _ in range(500)]
    assert [own.count(t) for t in texts] == [len(ids) for ids in library.encode(texts)]


def test_token_count_column_takes_nulls(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    counted = docs_of(spark, ODD).select("doc_id", token_count(F.col("text"), model).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted}[0] == 0 and len(counted) == len(ODD)


@pytest.mark.parametrize("text", [
    " " * 2_000_000, "a" + "\n" * 1_200_000 + " b", "\u3000" * 12_000 + "<|endoftext|>" + "\t" * 12_000 + "x",
    "ab" * 1_000_000])
def test_very_long_runs_have_the_ids_of_the_library(text):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_ids(text, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")) == library.encode(
        text, add_special_tokens=False).ids


def test_sequences_keep_the_limit_on_tokens_with_loss(spark):
    rows = [(i, "question " * (40 * i % 90), "answer " * (70 * i % 130)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    packed = pack_examples(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), max_tokens=128,
                           max_segments=5, max_loss=48).toPandas()
    limits = packed.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "offset": "count"})
    assert limits["length"].max() <= 128 and limits["loss_tokens"].max() == 48 and limits["offset"].max() <= 5
    encode = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode
    loss = packed.groupby("doc_id")["loss_tokens"].sum()
    assert [loss[i] for i, _, _ in rows] == [len(encode(text, add_special_tokens=False).ids) + 1 for _, _, text in rows]


def test_packing_is_an_exact_round_trip(spark):
    texts = ODD + ["word " * n for n in (3, 900, 1023, 1024, 5000)]
    packed = pack_examples(docs_of(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"),
                           max_segments=4).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r["sequence_id"] for r in packed}:
        own = sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert len(own) <= 4 and sum(r["length"] for r in own) <= 1024
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]


def test_elias_fano_finds_successors():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 3000, dtype="u8"))
    sequence, n = ngrams.EliasFano(values), len(values)
    assert (sequence[np.arange(n)] == values).all()
    ask = np.concatenate([values, values + np.uint64(1)])
    found = sequence.successor(ask, np.zeros(2 * n, "i8"), np.full(2 * n, n))
    assert (found >= 0).tolist() == np.isin(ask, values).tolist()


def test_text_scores_have_an_exact_base_and_learn_pairs(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["red fox", "blue sky", "old man"]) for _ in range(60)) for _ in range(40)]
    scored = score_texts(docs_of(spark, texts), F.col("doc_id") % 4 != 0, block_bytes=2000).collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\nend"] for t in texts]
    learned = [w for i, ws in enumerate(words) if i % 4 for w in ws]
    total, distinct = len(learned), len(set(learned))
    for r in scored:
        own = words[r["doc_id"]]
        base = sum(np.log10((learned.count(w) + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert r["n_tokens"] == len(own) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] <= 0 and (r["doc_id"] < len(ODD) or r["score"] > r["base_score"])


def test_text_scores_learn_triples(spark):
    rng = random.Random(6)  # any letter follows "x", but after "a x" comes "b" and after "c x" comes "d"
    texts = [" ".join(rng.choice(["a x b", "c x d"]) for _ in range(50)) for _ in range(40)] + ["a x b", "a x d"]
    scored = {r["doc_id"]: r["score"] for r in score_texts(
        docs_of(spark, texts), F.col("doc_id") < 40, block_bytes=2000).collect()}
    assert scored[40] > scored[41] + 2


def test_what_follows_a_frequent_word_is_split_among_shards(spark):
    rng = random.Random(7)
    texts = [" ".join(f"the w{rng.randrange(3000)}" for _ in range(100)) for _ in range(60)]
    docs, learns = docs_of(spark, texts), F.col("doc_id") % 4 != 0
    split = scoring.frequent_words(docs, 20)
    asked = scoring.BlockNgrams(texts, split).requests(0, np.ones(len(texts), bool), 20)
    pairs = [len(ngrams.unpacked(v, "u4")) for v in asked["next"]]
    assert max(pairs) < 0.15 * sum(pairs)
    scores = [{r["doc_id"]: r["score"] for r in score_texts(docs, learns, block_bytes=size).collect()}
              for size in (3000, 1 << 20)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_languages_and_their_mixture(spark):
    english, german = "the house and the garden of this town ", "das Haus und der Garten dieser Stadt "
    known = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(
        [(english * 3, "en"), (german * 3, "de"), (None, "de"), ("text", None)] * 5)],
        "doc_id long, text string, lang string")
    texts = [english, german, english * 6 + german * 6, None, "", "123 --"]
    found = {r["doc_id"]: r for r in identify_languages(docs_of(spark, texts), known).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert set(found[2]["languages"]) == {"en", "de"}
    assert identify_languages(docs_of(spark, ["a"]), known.limit(0)).first()["lang_pred"] == "und"


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    english, german = "the house and the garden of this town", "das Haus und der Garten dieser Stadt"
    known = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 1234, german).otherwise(english).alias("text"),
        F.when(F.col("id") == 1234, "de").otherwise("en").alias("lang"))
    found = identify_languages(docs_of(spark, [german, english]), known, sample=20).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "de", 1: "en"}


def test_quality_separates_unseen_documents(spark):
    rng = random.Random(2)
    good = lambda: "\n".join(" ".join(rng.choice(["a", "calm", "river", "runs", "past", "hills"])
                                      for _ in range(12)) + "." for _ in range(5))
    bad = lambda: "\n".join("BUY!! NOW!! $$$ " * 6 for _ in range(5))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = [r["quality_score"] for r in score_quality(
        docs_of(spark, [good(), bad(), None, ""]), labelled).orderBy("doc_id").collect()]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3]
    assert quality.fit_lines([], []).stay == 0


def test_line_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    counts = np.array([1, 7, 2, 5])
    features = rng.normal(size=(counts.sum(), 4)) * 2
    field = quality.LineField(rng.normal(size=4), 1.3)
    good, equal = field.marginals(features, counts)
    evidence, at, pairs = features @ field.weights, 0, 0.0
    for n in counts:
        labellings = np.array(list(itertools.product((0, 1), repeat=n)))
        same = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        chance = np.exp(labellings @ evidence[at:at + n] + field.stay * same)
        chance /= chance.sum()
        assert np.allclose(good[at:at + n], chance @ labellings)
        pairs, at = pairs + chance @ same, at + n
    assert np.isclose(equal, pairs)


def test_texts_score_alike_alone_and_beside_a_text_of_very_many_lines():
    field = quality.LineField(np.random.default_rng(5).normal(size=quality.FEATURES), 2.0)
    texts = ["One line.", "two\nlines", "a\nB!\n" * 200_000, "", "x\n" * 50]
    together = quality.text_scores(field, texts)
    assert np.isfinite(together).all()
    assert np.allclose(together, [quality.text_scores(field, [t])[0] for t in texts])

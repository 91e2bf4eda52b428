"""Language-model scores of texts from a trigram model of the corpus itself.

Texts are dealt to blocks of bounded size. A block sends the distinct words, pairs and
triples of words of its texts, with their counts in training texts, to shards of the model,
each of which holds a range of first words. The pairs and triples that begin with a frequent
word are split among several shards by the second word, and its totals are added up again.
A shard adds the counts up, builds its trie and answers each block with the probabilities
that the block asked for. So the model grows with the corpus, but no task holds more than its
share of it, or all that follows one pair of words.

The probability of a word is its discounted share among the words seen after the two
before it, plus the discount times the same after the one before it, and there plus the
discount times the word's own probability. What the words give up together is the
probability of an unknown one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample
from salesmart.llm.ngrams import DISCOUNT, LOW32, TrieLevel, codes_at, numbered, packed, restored, unpacked
from salesmart.llm.shingles import word_hashes

BLOCK_BYTES = 16 << 20
SAMPLE, SAMPLE_CHARS = 1000, 20_000
START, END = np.uint64(1), np.uint64(2)
PART_STEP = np.uint64(0x9E3779B97F4A7C15)  # consecutive multiples lie evenly in 64 bits
REQUEST = ("block int, shard int, words binary, counts binary, sizes binary, next binary, "
           "pair_counts binary, pair_sizes binary, third binary, triple_counts binary")
REPLY = ("block int, shard int, counts binary, totals binary, backoff binary, chances binary, "
         "pair_backoff binary, triple_chances binary, tokens long, distinct long")


def frequent_words(docs: DataFrame, shards: int) -> dict[int, int]:
    """Among how many shards to split what follows each frequent word, judged by a sample.

    No part is expected to hold more than half of a shard's share. The sample only evens out
    the work; scores don't depend on it.
    """
    texts = bounded_sample(docs.where("text is not null"), "doc_id", SAMPLE,
                           F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    words, counts = np.unique(np.concatenate(
        [np.full(len(texts), START), *(word_hashes(r["text"]) for r in texts)]), return_counts=True)
    parts = np.ceil(2 * shards * counts / max(counts.sum(), 1)).astype("i8")
    return dict(zip(words[parts > 1].tolist(), parts[parts > 1].tolist()))


class BlockNgrams:
    """Distinct words, pairs and triples of some texts, and where each token finds its own.

    ``words`` are the sorted keys of contexts: each word, and further keys for the other parts
    of a word in ``split``. ``owner`` tells which of them belong together.
    """

    def __init__(self, texts: list[str | None], split: dict[int, int]):
        parts = [np.append(word_hashes(t) if t else np.zeros(0, "u8"), END) for t in texts]
        self.lengths = np.array([len(p) for p in parts])
        self.first = np.cumsum(self.lengths) - self.lengths
        tokens = np.concatenate([*parts, [START]])
        del parts
        words, word = numbered(tokens)
        before = np.roll(word[:-1], 1)
        before[self.first] = word[-1]
        following = (tokens[:-1] & LOW32).astype("u4")
        del tokens

        parts = np.ones(len(words), "i8")
        hot = np.array(list(split), "u8")
        place = np.minimum(np.searchsorted(words, hot), len(words) - 1)
        here = words[place] == hot
        parts[place[here]] = np.array(list(split.values()), "i8")[here]
        begin = np.cumsum(parts) - parts
        owner = np.repeat(np.arange(len(words)), parts)
        part = (np.arange(len(owner)) - begin[owner]).astype("u8")
        keys = words[owner] + part * PART_STEP  # part 0 has the word's own key
        order = np.argsort(keys)
        rank = np.empty(len(order), "i4")
        rank[order] = np.arange(len(order))
        self.words, self.owner, self.word = keys[order], owner[order], rank[begin[word[:-1]]]
        self.before = rank[begin[before] + following % parts[before]]
        del word, before
        self.pairs, self.pair = numbered((self.before.astype("u8") << np.uint64(32)) | following)
        self.later = np.ones(len(following), bool)  # tokens with a pair before them
        self.later[self.first] = False
        self.pair_before = self.pair[:-1][self.later[1:]]
        self.triples, self.triple = numbered(
            (self.pair_before.astype("u8") << np.uint64(32)) | following[self.later])

    def requests(self, block: int, learns: np.ndarray, shards: int) -> pd.DataFrame:
        """For each range of first words: words, pairs, triples and their counts in texts to learn from."""
        weight = np.repeat(learns, self.lengths).astype("f8")
        counts = np.bincount(self.word, weight, len(self.words)).astype("i8")
        pair_counts = np.bincount(self.pair, weight, len(self.pairs)).astype("u4")
        triple_counts = np.bincount(self.triple, weight[self.later], len(self.triples)).astype("u4")
        sizes, pair_sizes = (np.bincount((keys >> np.uint64(32)).astype("i8"), minlength=n).astype("u4")
                             for keys, n in ((self.pairs, len(self.words)),
                                             (self.triples, len(self.pairs))))
        edges = np.searchsorted(self.words, np.array(
            [(s << 64) // shards for s in range(1, shards)], "u8"))
        edges = np.concatenate([[0], edges, [len(self.words)]]).astype("i8")
        pair_edges = np.concatenate([[0], np.cumsum(sizes, dtype="i8")])[edges]
        triple_edges = np.concatenate([[0], np.cumsum(pair_sizes, dtype="i8")])[pair_edges]
        columns = [(edges, (self.words, counts, sizes)),
                   (pair_edges, ((self.pairs & LOW32).astype("u4"), pair_counts, pair_sizes)),
                   (triple_edges, ((self.triples & LOW32).astype("u4"), triple_counts))]
        rows = [(block, s, *(packed(values[ends[s]:ends[s + 1]]) for ends, level in columns
                             for values in level)) for s in range(shards)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in REQUEST.split(", ")])


def level_of(contexts: list[np.ndarray], following: list[np.ndarray], counts: list[np.ndarray],
             n: int) -> TrieLevel:
    """One level of the trie from the successors that all blocks have seen in training."""
    seen = [c > 0 for c in counts]
    keys, place = numbered(np.concatenate(
        [(c[s].astype("u8") << np.uint64(32)) | f[s] for c, f, s in zip(contexts, following, seen)]))
    times = np.concatenate([c[s] for c, s in zip(counts, seen)])
    return TrieLevel(keys, np.bincount(place, times, len(keys)), n)


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's trie from all blocks' counts and answer every block."""
    read = lambda column, kind: [unpacked(v, kind) for v in asked[column]]
    words, counts, following, third = (read("words", "u8"), read("counts", "i8"),
                                       read("next", "u4"), read("third", "u4"))
    every = np.unique(np.concatenate(words))
    places = [np.searchsorted(every, w) for w in words]
    total = np.zeros(len(every), "i8")
    for place, count in zip(places, counts):
        total[place] += count
    before = [np.repeat(p, n) for p, n in zip(places, read("sizes", "u4"))]
    pairs = level_of(before, following, read("pair_counts", "u4"), len(every))
    found = [pairs.find(b, f) for b, f in zip(before, following)]
    before = [np.repeat(p, n) for p, n in zip(found, read("pair_sizes", "u4"))]
    triples = level_of(before, third, read("triple_counts", "u4"), len(pairs.chances))
    return pd.DataFrame({
        "block": asked["block"], "shard": asked["shard"],
        "counts": [packed(total[p]) for p in places],
        "totals": [packed(pairs.total[p]) for p in places],
        "backoff": [packed(pairs.backoff[p]) for p in places],
        "chances": [packed(codes_at(pairs.chances, f, 0)) for f in found],
        "pair_backoff": [packed(codes_at(triples.backoff, f, 1)) for f in found],
        "triple_chances": [packed(codes_at(triples.chances, triples.find(b, t), 0))
                           for b, t in zip(before, third)],
        "tokens": int(total.sum()), "distinct": int((total > 0).sum())})


def score_block(docs: pd.DataFrame, replies: pd.DataFrame, split: dict[int, int]) -> pd.DataFrame:
    grams, replies = BlockNgrams(docs["text"].tolist(), split), replies.sort_values("shard")
    joined = lambda column, kind: np.concatenate([unpacked(v, kind) for v in replies[column]])
    tokens, distinct = int(replies["tokens"].sum()), int(replies["distinct"].sum())
    count = joined("counts", "i8")[grams.word]
    base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
    word = (np.where(count > 0, count - DISCOUNT, DISCOUNT * distinct) / tokens if tokens
            else np.ones(len(count)))
    # A part counts by its share of all that follows the word.
    totals, backoff = joined("totals", "i8"), restored(joined("backoff", "u2"))
    whole = np.bincount(grams.owner, totals)
    share = totals / np.maximum(whole, 1)[grams.owner]
    backoff = np.where(whole > 0, np.bincount(grams.owner, share * backoff), 1.0)[grams.owner]
    chance = (restored(joined("chances", "u2"))[grams.pair] * share[grams.before]
              + backoff[grams.before] * word)
    chance[grams.later] = (restored(joined("triple_chances", "u2"))[grams.triple]
                           + restored(joined("pair_backoff", "u2"))[grams.pair_before]
                           * chance[grams.later])
    per_text = lambda values: np.add.reduceat(values, grams.first)
    return pd.DataFrame({
        "doc_id": docs["doc_id"].astype("Int64"), "learned": docs["learned"],
        "n_tokens": grams.lengths, "n_known": per_text((count > 0).astype("i8")),
        "train_tokens": tokens, "base_score": per_text(base),
        "score": per_text(np.log10(np.minimum(chance, 1.0)))})


def score_texts(docs: DataFrame, learns, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text.

    ``docs`` has ``doc_id`` and ``text``; ``learns`` is a condition that says which rows the
    model learns from. Tokens are words, A to Z lower-cased, and one end for each text, which is all
    that a null or empty text has. Returned: ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (from single words with
    half a count added) and ``score``. Repeated rows are texts of their own. With nothing to
    learn from, every text has probability 1, as all tokens are the one unknown word. An
    empty table gives an empty result.
    """
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(held // block_bytes) + 1
    docs = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learned"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    split = frequent_words(docs, blocks)
    asked = docs.groupBy("block").applyInPandas(
        lambda d: BlockNgrams(d["text"].tolist(), split).requests(
            int(d["block"].iat[0]), d["learned"].to_numpy(bool), blocks), REQUEST)
    replies = asked.groupBy("shard").applyInPandas(answer, REPLY)
    return (docs.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInPandas(lambda d, r: score_block(d, r, split),
                           "doc_id long, learned boolean, n_tokens long, n_known long, "
                           "train_tokens long, base_score double, score double"))

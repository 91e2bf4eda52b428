"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into a fixed number of blocks by a hash of the document. A
source's target in words says how often all its blocks are taken, and how many
more blocks of a seeded permutation complete the last repeat; the last of them is
taken up to the word that meets the target. These exact block quotas are then
split among the output shards: at each node of a binary tree, a multivariate
hypergeometric draw says how many blocks of each source go left, until every leaf
is one shard. Each shard draws its quota from the permuted blocks, so shards are
disjoint, and its documents are shuffled by a seeded hash.

The plan is worked out from one total for each source and block. Documents meet
it in a broadcast join, however large a source is. Texts are shuffled only where the
mix itself is wanted, to bring the documents of each shard together.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import literal_table, word_count
from salesmart.session import stored

MAX_REPEATS = 3


def cycling_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = sorted(s for s in sources if s is not None) + [s for s in sources if s is None]
    return {s: float(i % 3 + 1) for i, s in enumerate(ordered)}


def target_words(sizes: dict[str | None, int], weights: dict[str | None, float],
                 max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words by weight; what a source can't give is shared among the others."""
    targets: dict[str | None, float] = {}
    free = set(sizes)
    while free:
        pool = sum(sizes.values()) - sum(targets.values())
        weight = sum(weights[s] for s in free)
        shares = {s: pool * weights[s] / weight if weight else 0.0 for s in free}
        above = {s for s in free if shares[s] > max_repeats * sizes[s]}
        targets |= {s: float(max_repeats * sizes[s]) for s in above} if above else shares
        free = free - above if above else set()
    return targets


def split_quotas(quotas: list[int], shards: int, rng: np.random.Generator) -> list[list[int]]:
    """Split block quotas (one for each source) among shards of near equal block counts."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, round(sum(quotas) * left / shards))
    rest = [q - int(d) for q, d in zip(quotas, drawn)]
    return (split_quotas([int(d) for d in drawn], left, rng)
            + split_quotas(rest, shards - left, rng))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                shards: int = 16, blocks: int = 64, seed: int = 7,
                cut_last: bool = True) -> DataFrame:
    """Add what the mix takes of each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Added are ``size`` (words),
    ``source_size`` and ``target`` (words of its source, and wanted from it) and
    ``takes``, an array of (repeat, shard, words), empty if the mix leaves the
    document out. ``weights`` default to :func:`cycling_weights`. With ``cut_last`` one
    document of each source is taken in part, so that the target is met to the word;
    without it documents are taken whole. A null text has no words, a null source is a source
    of its own, and repeated rows are documents of their own (equal rows fare alike).
    Columns with the names of added ones are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "takes")
    keyed = docs.withColumns({
        "size": word_count(F.col("text")),
        "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int"),
        "_order": F.xxhash64(F.lit(seed + 1), "doc_id")})
    sizes = stored(keyed.select("source", "_block", "_order", "size"), "mix")
    totals = {(r["source"], r["_block"]): r["words"] for r in
              sizes.groupBy("source", "_block").agg(F.sum("size").alias("words")).collect()}
    of_source: dict[str | None, int] = {}
    for (source, _), words in totals.items():
        of_source[source] = of_source.get(source, 0) + words
    names = list(cycling_weights(list(of_source)))
    targets = target_words(of_source, weights or cycling_weights(names))

    drawn: dict[str | None, list[tuple[int, int]]] = {}
    last: list[tuple] = []  # source, block, repeat, words still wanted
    for source in names:
        order = sorted(b for s, b in totals if s == source)
        random.Random(f"{seed}/{source}").shuffle(order)
        drawn[source], wanted, repeat = [], round(targets[source]), 0
        while wanted > 0:
            for block in order:
                if wanted <= 0:
                    break
                if wanted < totals[source, block]:
                    last.append((source, block, repeat, wanted))
                drawn[source].append((block, repeat))
                wanted -= totals[source, block]
            repeat += 1
        random.Random(f"{seed}/{source}/draw").shuffle(drawn[source])
    quotas = split_quotas([len(drawn[s]) for s in names], shards, np.random.default_rng(seed))
    shard_of, at = {}, dict.fromkeys(names, 0)
    for shard, quota in enumerate(quotas):
        for source, n in zip(names, quota):
            for block, repeat in drawn[source][at[source]:at[source] + n]:
                shard_of[source, block, repeat] = shard
            at[source] += n

    cuts = _cuts(sizes, literal_table(
        spark, last, "_source string,_at int,_repeat int,_wanted bigint"))
    plan = [(source, block, of_source[source], targets[source],
             [{"repeat": k, "shard": shard_of[source, block, k], "cut": cuts.get((source, block, k))}
              for k in range(MAX_REPEATS) if (source, block, k) in shard_of])
            for source, block in totals]
    return _take(keyed, _plan_table(spark, plan), docs.columns, cut_last)


def _cuts(sizes: DataFrame, last: DataFrame) -> dict:
    """Where the last block of each source ends: order of its last document, words from it."""
    rows = sizes.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("_source"))
                      & (F.col("_block") == F.col("_at")))
    so_far = Window.partitionBy("_source").orderBy("_order", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    ends = (rows.withColumn("_sum", F.sum("size").over(so_far))
            .where((F.col("_sum") >= F.col("_wanted"))
                   & (F.col("_sum") - F.col("size") < F.col("_wanted")))
            .select("_source", "_at", "_repeat", "_order",
                    (F.col("_wanted") - F.col("_sum") + F.col("size")).alias("words")))
    return {(r["_source"], r["_at"], r["_repeat"]): {"order": r["_order"], "words": r["words"]}
            for r in ends.collect()}


def _plan_table(spark, plan: list[tuple]) -> DataFrame:
    takes = "array<struct<repeat:int|shard:int|cut:struct<order:bigint|words:bigint>>>"
    return literal_table(spark, plan, "_source string,_at int,source_size bigint,target double,"
                         f"_takes {takes}")


def _take(keyed: DataFrame, plan: DataFrame, columns: list[str], cut_last: bool) -> DataFrame:
    size, order = F.col("size"), F.col("_order")
    cut_words = lambda cut: (cut["words"] if cut_last
                             else F.when(2 * cut["words"] >= size, size).otherwise(0))
    words = lambda cut: (F.when(cut.isNull() | (order < cut["order"]), size)
                         .when(order == cut["order"], F.least(cut_words(cut), size))
                         .otherwise(0))
    takes = F.filter(F.transform("_takes", lambda t: F.struct(
        t["repeat"].alias("repeat"), t["shard"].alias("shard"),
        words(t["cut"]).cast("long").alias("words"))), lambda t: t["words"] > 0)
    # One plan row for each source and block: its size depends on neither documents nor words.
    return (keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("_block") == F.col("_at")))
            .select(*columns, "size", "source_size", "target", takes.alias("takes")))


def mixed_documents(mix: DataFrame, columns: list[str], seed: int = 7) -> DataFrame:
    """The documents of the mix, one row for each repeat, shuffled within their shard.

    Partitions are ranges of the shards and of the shuffled places in them, so each holds all
    sources as its shard drew them, and a large shard takes several.
    """
    return (mix.select(*columns, F.explode("takes").alias("_take"))
            .withColumns({"_shard": F.col("_take.shard"),
                          "_place": F.xxhash64(F.lit(seed + 2), "doc_id", "_take.repeat")})
            .repartitionByRange("_shard", "_place").sortWithinPartitions("_shard", "_place")
            .select(*columns))

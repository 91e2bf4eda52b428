"""Groups of spelling variants among the words of a corpus.

Two words one edit apart differ little in how often they use each letter: the squared distance
of their letter counts is at most two. Blocked Gram matrices give these distances for many
words at once. What they leave over is verified letter by letter.

An edit also leaves one half of a word as it was. Words therefore meet in tiles by their first
half and by their last half, so work grows with the words and not with their square. Tiles
are bounded; words that share a half too often for one tile are compared tile by tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import lower_ascii
from salesmart.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
COLUMNS = 96  # letters share a column if their code points are that far apart
TILE_WORDS = 1024
BLOCK_WORDS = 128


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters, A to Z lower-cased; none for null."""
    runs = F.regexp_extract_all(lower_ascii(text), F.lit(LETTERS), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


class Words:
    """Words of a tile as code points from either end, with their letter counts."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), "i8", len(words))
        widest = int(self.lengths.max(initial=0))
        at = np.arange(widest) < self.lengths[:, None]
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        self.forward, self.backward = np.zeros((2, len(words), widest), "u4")
        self.forward[at] = codes
        self.backward[:, ::-1][at[:, ::-1]] = codes
        self.counts = np.zeros((len(words), COLUMNS), "f4")
        np.add.at(self.counts, (np.nonzero(at)[0], codes % COLUMNS), 1)

    def near_pairs(self, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of different words one edit apart, and how many letters they begin and end alike.

        ``others`` are as long as ``rows``, or all one letter longer.
        """
        found = [np.zeros((4, 0), "i8")]
        b = self.counts[others]
        for some in np.split(rows, range(BLOCK_WORDS, len(rows), BLOCK_WORDS)):
            a = self.counts[some]
            squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
            i, j = np.nonzero(squared <= 2)
            i, j = some[i], others[j]
            start, end = (np.logical_and.accumulate(codes[i] == codes[j], axis=1).sum(axis=1)
                          for codes in (self.forward, self.backward))
            longer = self.lengths[j]
            found.append(np.array([i, j, start, end])[:, (start < longer) & (start + end >= longer - 1)])
        return tuple(np.hstack(found))


def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Near words within a tile: for each word how many it has, and the most frequent of them.

    A tile holds words of length ``short`` and one more, from the blocks ``low`` and ``high``.
    A pair counts where its first halves meet, or else where its last halves do.
    """
    tile = tile.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, short = Words(tile["word"].tolist()), int(tile["short"].iat[0])
    low, high, by_end = tile["low"].iat[0], tile["high"].iat[0], tile["by_end"].iat[0]
    equal, longer = ([np.flatnonzero((words.lengths == length) & (tile["block"] == block))
                      for block in (low, high)] for length in (short, short + 1))
    meetings = [(equal[0], equal[1]), (equal[0], longer[1])]
    if low != high:
        meetings.append((equal[1], longer[0]))
    i, j, start, end = np.hstack([words.near_pairs(a, b) for a, b in meetings if len(a) and len(b)]
                                 or [np.zeros((4, 0), "i8")])
    counts = (end >= short // 2) & (start < short // 2) if by_end else start >= short // 2
    if low == high:
        counts &= (words.lengths[i] < words.lengths[j]) | (i < j)
    i, j = np.concatenate([i[counts], j[counts]]), np.concatenate([j[counts], i[counts]])
    first = np.full(len(tile), len(tile))
    np.minimum.at(first, i, j)  # rows are in order of frequency
    has = np.flatnonzero(first < len(tile))
    return pd.DataFrame({
        "word": tile["word"].to_numpy()[has], "near": np.bincount(i, minlength=len(tile))[has],
        "form_n": tile["n"].to_numpy()[first[has]], "form": tile["word"].to_numpy()[first[has]]})


def near_words(counted: DataFrame) -> DataFrame:
    """For each word with words one edit away: word, n_near, and ``best``, the most frequent of them.

    ``counted`` has distinct words in ``word`` and their frequency in ``n``.
    """
    length = F.char_length("word")
    halves = (counted.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
              .where("short > 0")
              .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
              .withColumn("half", F.floor(F.col("short") / 2).cast("int"))
              .withColumn("half", F.when(F.col("by_end"), F.right("word", "half"))
                          .otherwise(F.left("word", "half"))))
    room = F.greatest(F.lit(1), F.lit(TILE_WORDS) / F.greatest(F.lit(1.0), F.col("short") / 32))
    buckets = (halves.groupBy("short", "by_end").count()
               .select("short", "by_end", F.ceil(2 * F.col("count") / room).alias("buckets")))
    halves = (halves.join(buckets, ["short", "by_end"])
              .withColumn("bucket", F.pmod(F.xxhash64("half"), "buckets")))
    blocks = (halves.groupBy("short", "by_end", "bucket").count()
              .select("short", "by_end", "bucket",
                      F.least("count", F.ceil(F.col("count") / room)).cast("int").alias("blocks")))
    tiles = (halves.join(blocks, ["short", "by_end", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("short", "by_end", "bucket", "low", "high", "block", "word", "n"))
    found = tiles.groupBy("short", "by_end", "bucket", "low", "high").applyInPandas(
        compare_tile, "word string, near long, form_n long, form string")
    return found.groupBy("word").agg(
        F.sum("near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2,
                      ratio: float = 10) -> DataFrame:
    """Trace rare spellings back to frequent words that differ by one letter.

    ``words`` has a row for each occurrence in ``word``; null ones and other columns don't
    matter. A word's form is the most frequent word one inserted, deleted or replaced letter
    away (of equally frequent ones the first in code-point order), if it occurs at least
    ``ratio`` times as often. Returned are the distinct words with at least ``min_letters`` and
    ``min_count``: word, form (or null), root (where the forms lead in the end, or the
    word itself), n, n_near (how many such words are one edit away) and form_n.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    counted = stored(words.where(F.char_length("word") >= min_letters).groupBy("word")
                     .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = stored(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling")

    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:  # every round doubles the steps taken, and forms get ever more frequent
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "spelling")
        moved = roots.where("moved").limit(1).count() > 0
        roots = roots.drop("moved")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Language identification by multilingual mixture inference.

Each word of a text is taken as drawn from one language, with a likelihood from
that language's character trigrams. Expectation-maximisation estimates in which
proportions the languages mix in a document. Which languages take part at all is
chosen by penalised likelihood: beginning with the best single one, a further
language joins only if it raises the likelihood by more than its penalty.

Trigram tables are fitted on a bounded sample of each language's labelled documents, so
a rare language is learned as well; every whole text is read for its own mixture.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 4000
LEAST_SAMPLE = 200
UNDETERMINED = "und"
KEPT_WORDS = 200_000


def trigram_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of the words, each with a blank on either side, as numbers; and where words begin.

    A 0 stands between two words.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4").astype("u8")
    keys = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    keys[codes[1:-1] == 32] = 0
    sizes = np.fromiter(map(len, words), "i8", len(words)) + 1
    return keys, np.cumsum(sizes) - sizes


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # sorted trigram keys, 0 the first
    chances: np.ndarray  # log probability of each in every language; the last row is for unseen ones
    known: dict[str, int] = field(default_factory=dict)  # word -> row of ``scores``, or -1
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def word_rows(self, words: list[str]) -> np.ndarray:
        """The row of ``scores`` for each word; -1 for words without a letter."""
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) > KEPT_WORDS or not len(self.scores):
                self.known.clear()
                self.scores, self.used = np.zeros((2 * KEPT_WORDS, len(self.languages))), 0
                new = words
            self.known.update(dict.fromkeys(new, -1))
            new = [w for w in new if w.isalpha() or any(map(str.isalpha, w))]
        if new:
            keys, starts = trigram_keys(new)
            rows = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
            rows[self.grams[rows] != keys] = len(self.grams)
            end = self.used + len(new)
            if end > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((end, len(self.languages)))])
            self.scores[self.used:end] = np.add.reduceat(self.chances[rows], starts)
            self.known.update(zip(new, range(self.used, end)))
            self.used = end
        return np.fromiter(map(self.known.__getitem__, words), "i8", len(words))

    def mixture(self, text: str, penalty: float = 3.0, settled: float = 1e-6) -> dict[str, float]:
        """The languages of a text with their proportions; empty where it has no letter.

        Proportions are refined until none of them changes by more than ``settled``.
        """
        counts = Counter(text.lower().split())
        if not counts or not self.languages:
            return {}
        rows = self.word_rows(list(counts))
        n = np.fromiter(counts.values(), "f8")[rows >= 0]
        if not len(n):
            return {}
        scores = self.scores[rows[rows >= 0]]
        top = scores.max(axis=1, keepdims=True)
        chance = np.exp(np.maximum(scores - top, -30))

        def fitted(members: list[int]) -> tuple[float, np.ndarray]:
            part, share = chance[:, members], np.full(len(members), 1 / len(members))
            change = len(members) - 1.0  # a single language has nothing to share
            while change > settled:
                weight = part * share
                before, share = share, (n / weight.sum(axis=1)) @ weight / n.sum()
                change = np.abs(share - before).max()
            return float(n @ np.log(part @ share)), share

        chosen = [int((n @ scores).argmax())]
        best, share = fitted(chosen)
        cost = penalty * np.log(n.sum() + 1)
        most, _ = fitted(list(range(len(self.languages))))  # no choice of languages does better
        while len(chosen) < len(self.languages) and most - best > cost:
            tried = [(fitted([*chosen, k]), k) for k in range(len(self.languages)) if k not in chosen]
            (gain, shares), k = max(tried, key=lambda t: t[0][0])
            if gain - best <= cost:
                break
            chosen, best, share = [*chosen, k], gain, shares
        return {self.languages[k]: float(s) for k, s in zip(chosen, share)}


def fit_languages(texts: list[str], languages: list[str], smoothing: float = 0.5) -> LanguageModel:
    words = {name: Counter() for name in sorted(set(languages))}
    for text, name in zip(texts, languages):
        words[name].update(text.lower().split())
    found = []
    for counts in words.values():
        keys, starts = trigram_keys(list(counts))
        sizes = np.diff(starts, append=len(keys))
        found.append((keys, np.repeat(np.fromiter(counts.values(), "f8", len(counts)), sizes)))
    grams = np.unique(np.concatenate([np.zeros(1, "u8"), *(keys for keys, _ in found)]))
    table = np.full((len(grams) + 1, len(words)), smoothing)
    for k, (keys, times) in enumerate(found):
        table[:-1, k] += np.bincount(np.searchsorted(grams, keys), times, len(grams))
    chances = np.log(table / table[1:].sum(axis=0))
    chances[0] = 0
    return LanguageModel(list(words), grams, chances)


def language_sample(labelled: DataFrame, size: int) -> list:
    """Texts with their language: equal shares of ``size`` rows, ``LEAST_SAMPLE`` at least.

    Rows are chosen by a hash of their id; a language with fewer rows gives all it has.
    """
    held = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not held:
        return []
    share = max(size // len(held), min(size, LEAST_SAMPLE))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    bounds = F.create_map(*(F.lit(x) for lang, n in held.items()
                            for x in (lang, int(min(1.0, 1.2 * share / n) * (1 << 30)) + 1)))
    nearest = Window.partitionBy("lang").orderBy("_place", "doc_id")
    return (labelled.select("doc_id", "text", "lang", place.alias("_place"))
            .where(F.col("_place") < F.element_at(bounds, F.col("lang")))
            .withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= share)
            .select("text", "lang").collect())


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``languages``, a map from language to its proportion, and ``lang_pred``, its largest.

    ``docs`` has ``text``; its other columns stay (earlier ones with these names are
    replaced). ``labelled`` has ``doc_id``, ``text`` and ``lang``; the model is fitted on a
    :func:`language_sample` of about ``sample`` of its rows; rows with a null teach nothing.
    A text that is null or has no letter has no languages and is ``und``, and so is every
    text if nothing is labelled. Of equal proportions the language chosen first leads.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = language_sample(usable, sample)
    fitted = fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])

    @F.pandas_udf("languages map<string,double>, lang_pred string")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [fitted.mixture(t) if t else {} for t in texts]
            yield pd.DataFrame({"languages": found, "lang_pred": [
                max(m, key=m.get) if m else UNDETERMINED for m in found]})
    return (docs.drop("languages", "lang_pred").withColumn("_found", identified("text"))
            .select("*", "_found.*").drop("_found"))

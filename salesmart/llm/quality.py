"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence is what it is made of (shares of
letters, capitals, digits and symbols, repeated words, length) together with the
same figures of the lines before and after it; a transition weight ties
neighbouring labels. Forward-backward gives each line's marginal, and a document's
score is their mean, weighted by line length.

The field is fitted on a bounded sample of labelled documents, whose lines take
their document's label. Scoring reads every whole text, one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample

SAMPLE = 3000
CHAIN_LINES = 12
CHUNK_BYTES = 4 << 20
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r",
         "stop": b".,;:?'\"()-", "shout": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}
FEATURES = 3 * (len(KINDS) + 5) + 1


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line with its neighbours', weights of lines, lines of each text)."""
    lines = [text.split("\n") for text in texts]
    counts = np.array([len(x) for x in lines])
    flat = [line for x in lines for line in x]
    data = np.frombuffer("\n".join(flat).encode("utf-8", "replace") + b"\n", "u1")
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = np.maximum(ends - starts, 1)
    columns = []
    for members in KINDS.values():
        table = np.zeros(256, "i4")
        table[list(members)] = 1
        columns.append(np.add.reduceat(table[data], starts) / size)
    words = [line.split() for line in flat]
    n = np.array([len(w) for w in words])
    repeated = 1 - np.array([len(set(w)) for w in words]) / np.maximum(n, 1)
    stuck = np.array([sum(map(eq, w, w[1:])) for w in words]) / np.maximum(n, 1)
    own = np.column_stack([*columns, repeated, np.log1p(size) / 5, np.minimum(size / (n + 1), 20) / 10,
                           np.minimum(10 * columns[-1], 1), np.minimum(5 * stuck, 1)])
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    return np.column_stack([own, before, after, np.ones(len(own))]), size, counts


def chained(steps: np.ndarray, longest: int) -> np.ndarray:
    """State after each step of a two-state chain; ``steps`` is 2 x 2 x lines.

    Every matrix is multiplied with the one before it, then with the two before those, and so on,
    so a text of ``longest`` lines takes the logarithm of that many rounds, all lines at once.
    """
    reach = 1
    while reach < longest:
        before, after = steps[:, :, :-reach], steps[:, :, reach:]
        product = before[:, :1] * after[:1] + before[:, 1:] * after[1:]
        steps = np.concatenate([steps[:, :, :reach], product / product.sum(axis=(0, 1))], axis=2)
        reach *= 2
    state = steps.sum(axis=0)
    return (state / state.sum(axis=0)).T


@dataclass
class LineField:
    """Weights of a two-label chain: node weights favour good, ``stay`` equal neighbours."""

    weights: np.ndarray
    stay: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """P(good) of every line, and the expected number of equal neighbours."""
        good = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        node = np.column_stack([1 - good, good])
        move = np.exp(np.array([[self.stay, 0.0], [0.0, self.stay]]))
        first = np.cumsum(counts) - counts
        # The first line of a text forgets what came before it, the last one what follows.
        steps = move[:, :, None] * node.T
        steps[:, :, first] = node[first].T
        back = np.roll(steps, -1, axis=2)
        back[:, :, first + counts - 1] = 1
        longest = counts.max(initial=0)
        ahead = chained(steps, longest)
        behind = chained(back.transpose(1, 0, 2)[:, :, ::-1], longest)[::-1]
        both = ahead * behind
        inner = np.ones(len(node), bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] * move * (node[at] * behind[at])[:, None, :]
        equal = (pairs[:, 0, 0] + pairs[:, 1, 1]) / pairs.sum(axis=(1, 2))
        return both[:, 1] / both.sum(axis=1), float(equal.sum())


def fit_lines(texts: list[str], labels: list[int], rounds: int = 120, ridge: float = 1e-5,
              max_stay: float = 2.0) -> LineField:
    """Fit by gradient steps (Adam) on the conditional likelihood of the line labels.

    All lines of a document are taught with one label, which alone would let the transition
    weight grow without end; ``max_stay`` bounds it, so that a line can differ from its neighbours.
    """
    field = LineField(np.zeros(FEATURES))
    if not texts:
        return field
    features, _, counts = line_features(texts)
    truth = np.repeat(np.array(labels, "f8"), counts)
    # Long documents are fitted as several short chains.
    counts = np.concatenate([np.diff([*range(0, n, CHAIN_LINES), n]) for n in counts])
    pairs, n = float((counts - 1).sum()), len(truth)
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, rounds + 1):
        good, equal = field.marginals(features, counts)
        slope = np.append(features.T @ (truth - good) / n - ridge * field.weights,
                          (pairs - equal) / n - ridge * field.stay)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        field.weights = field.weights + change[:-1]
        field.stay = float(np.clip(field.stay + change[-1], 0, max_stay))
    return field


def text_scores(field: LineField, texts: list[str]) -> np.ndarray:
    """Length-weighted mean of the line marginals of each text."""
    features, size, counts = line_features(texts)
    good, _ = field.marginals(features, counts)
    first = np.cumsum(counts) - counts
    return np.add.reduceat(good * size, first) / np.add.reduceat(size, first)


def score_quality(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``quality_score``, from 0 to 1 and higher for better documents.

    ``docs`` has ``text``; its other columns stay (an earlier ``quality_score`` is
    replaced). ``labelled`` has ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad); the field
    is fitted on at most ``sample`` of its rows, chosen by a hash of their id. Rows without
    text or label teach nothing. A null text counts as an empty line; without any
    labels every score is 0.5. Equal texts get equal scores.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("quality").isin(0, 1))
    rows = bounded_sample(usable, "doc_id", sample, "text", "quality")
    field = fit_lines([r["text"] for r in rows], [int(r["quality"]) for r in rows])

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            scores, start, held = [], 0, 0
            for end, text in enumerate(texts, 1):  # a few megabytes at a time
                held += len(text)
                if held > CHUNK_BYTES or end == len(texts):
                    scores.append(text_scores(field, texts[start:end]))
                    start, held = end, 0
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="f8")
    return docs.withColumn("quality_score", scored("text"))

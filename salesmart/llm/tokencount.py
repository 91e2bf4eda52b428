"""Exact token counts from a finite-state transducer compiled out of a BPE vocabulary.

In a byte-pair encoding, a text's tokens are the one sequence in which each pair
of neighbours is stable, that is, encodes to itself. The last token of a prefix
therefore follows from the few earlier positions where a piece could still be
under way. Those positions, with the token that ends at each and the count
there, are a state of a deterministic transducer; reading a character leads to
the next state and emits by how many tokens the count changes. Transitions are
compiled when a text first needs them and kept by the worker process.

Long texts are cut into chunks anywhere. A chunk's state map is constant once the
chunk has passed the first place that no piece spans, so it is kept as the
characters before that place, the count after it, and the open characters at the
end. Maps compose associatively, pair by pair, as in a parallel prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
CHUNK_CHARS = 1 << 16
KEPT_UNITS = 300_000
KEPT_STATES = 400_000

State = tuple[tuple[str, str, int], ...]


class TokenTransducer:
    """Counts the tokens of texts as the sentencepiece library would return them."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.prefixes = {p[:n] for p in self.scores for n in range(1, len(p) + 1)}
        self.stable = lru_cache(1 << 18)(self._stable)
        self._forget()
        # No piece holds a line feed or has a blank after another character.
        self.unit = re.compile(rf"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n")
        self.edge = re.compile(rf"(?<=[^{BLANK}]){BLANK}|\n")
        assert not any("\n" in p or BLANK in p.lstrip(BLANK) for p in self.scores)
        self.kept: dict[str, int] = {}

    def _forget(self) -> None:
        start: State = (("", "", 0),)
        self.states: dict[State, int] = {start: 0}
        self.meaning: list[State] = [start]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _stable(self, left: str, right: str) -> bool:
        """Whether merging by score, leftmost first, leaves the text as these two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (
                self.scores.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts == [t for t in (left, right) if t]

    def _move(self, state: int, char: str) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the count."""
        begun = [(piece + char, last, count) for piece, last, count in self.meaning[state]]
        if char in self.scores:
            token, change = next((piece, count + 1) for piece, last, count in begun
                                 if piece in self.scores and self.stable(last, piece))
        else:  # spelled out in bytes, and never part of a longer piece
            token, change = "", len(char.encode("utf-8", "surrogatepass"))
        going = tuple((piece, last, count - change) for piece, last, count in begun
                      if token and piece in self.prefixes)
        meaning = going + (("", token, 0),)
        if meaning not in self.states:
            self.states[meaning] = len(self.meaning)
            self.meaning.append(meaning)
            self.moves.append({})
        self.moves[state][char] = self.states[meaning], change
        return self.moves[state][char]

    def _run(self, unit: str) -> int:
        state = total = 0
        for char in unit:
            state, change = self.moves[state].get(char) or self._move(state, char)
            total += change
        return total

    def _units(self, text: str) -> int:
        total, kept = 0, self.kept
        for unit in self.unit.findall(text):
            count = kept.get(unit)
            if count is None:
                count = self._run(unit)
                if len(unit) < 64:
                    if len(kept) >= KEPT_UNITS:
                        kept.clear()
                    kept[unit] = count
            total += count
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(characters before the first edge, count, characters from the last edge on)."""
        edges = [m.start() for m in self.edge.finditer(chunk)]
        if not edges:
            return chunk, None, ""
        return chunk[:edges[0]], self._units(chunk[edges[0]:edges[-1]]), chunk[edges[-1]:]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks; what was open between them gets counted."""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        if a[1] is None:
            head, count, tail = self.chunk_map(a[0] + b[0])
            return head, (count or 0) + self._units(tail) + b[1], b[2]
        return a[0], a[1] + self._units(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.meaning) > KEPT_STATES:  # finite, but large where texts mix many scripts
            self._forget()
        text = BLANK + text.replace(" ", BLANK)
        if len(text) <= CHUNK_CHARS:
            return self._units(text)
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self._units(head) + (count or 0) + self._units(tail)


@cache
def transducer(model_file: str) -> TokenTransducer:
    return TokenTransducer(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` without begin, end or added tokens; 0 for null and empty.

    ``model_file`` is a sentencepiece BPE model that each worker can read.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = transducer(model_file).count
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")
    return counted(text)

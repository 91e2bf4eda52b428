"""Vector bin packing of tokenized examples into training sequences.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens. Full-length runs of a long example become sequences of their
own. The rest is packed by the dot-product heuristic: the next piece of the open
sequence is the one that fits and whose demands, as shares of the limits, have
the largest dot product with the room left. Where nothing fits but a useful gap
remains, an example is cut to fill it.

Each task packs its own partition, holding a bounded buffer of pieces, so texts
are never shuffled and only the last sequence of a partition stays short.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: Blanks in such numbers are more than the pattern's search can hold.
MANY_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
BUFFER = 2048
SCHEMA = ("doc_id long, start long, length long, ids binary, loss_tokens long, "
          "doc_tokens long, sequence_id long, offset long")


@cache
def encoding(ranks_file: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the end-of-text string takes the first free id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, ranks_file: str) -> list[int]:
    """Ids of a whole text; very long runs of blanks are cut out where the pattern would do so."""
    encode, ids, at = encoding(ranks_file).encode, [], 0
    for run in MANY_BLANKS.finditer(text):
        last = run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end())
        end = run.end() - last  # the last blank before a word belongs to what follows
        ids += encode(text[at:run.start()], allowed_special="all")
        ids += encoding(ranks_file, "(?s).+").encode(text[run.start():end])
        at = end
    return ids + encode(text[at:], allowed_special="all")


class Packer:
    """Packs pieces (example, start, length) under limits on tokens, segments and loss."""

    def __init__(self, limits: tuple[int, int, int], first_id: int, min_cut: int = 16):
        self.limits, self.next_id, self.min_cut = np.array(limits, "f8"), first_id, min_cut
        self.examples: list[tuple[int, np.ndarray, int]] = []  # doc_id, ids, tokens without loss
        self.waiting: list[tuple[int, int, int]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, no_loss: int = 0) -> None:
        self.examples.append((doc_id, ids, no_loss))
        longest, at = int(min(self.limits[0], self.limits[2])), 0
        while len(ids) - at >= longest:
            self._close([(len(self.examples) - 1, at, longest)])
            at += longest
        if at < len(ids):
            self.waiting.append((len(self.examples) - 1, at, len(ids) - at))

    def _loss(self, piece: tuple[int, int, int]) -> int:
        example, start, length = piece
        return max(0, start + length - max(start, self.examples[example][2]))

    def _close(self, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for piece in pieces:
            example, start, length = piece
            doc_id, ids, _ = self.examples[example]
            self.rows.append((doc_id, start, length, ids[start:start + length].tobytes(),
                              self._loss(piece), len(ids), self.next_id, offset))
            offset += length
        self.next_id += 1

    def pack(self, leave: int = 0) -> pd.DataFrame:
        """Close sequences until at most ``leave`` pieces wait; returns the closed pieces."""
        pieces = self.waiting
        needs = np.array([(p[2], 1, self._loss(p)) for p in pieces], "f8").reshape(-1, 3)
        here = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > leave:
            room, chosen = self.limits.copy(), []
            while left:
                fits = here & (needs <= room).all(axis=1)
                if fits.any():
                    worth = (needs / self.limits) @ (room / self.limits)
                    best = int(np.where(fits, worth, -1).argmax())
                    chosen.append(pieces[best])
                    room -= needs[best]
                    here[best] = False
                    left -= 1
                    continue
                gap = int(min(room[0], room[2]))
                if gap >= self.min_cut and room[1] >= 1:
                    longest = int(np.where(here, needs[:, 0], -1).argmax())
                    example, start, length = pieces[longest]
                    chosen.append((example, start, gap))
                    pieces[longest] = (example, start + gap, length - gap)
                    needs[longest] = (length - gap, 1, self._loss(pieces[longest]))
                break
            self._close(chosen)
        kept = [p for p, still in zip(pieces, here) if still]
        used = sorted({p[0] for p in kept})
        place = {old: new for new, old in enumerate(used)}
        self.examples = [self.examples[i] for i in used]
        self.waiting = [(place[i], start, length) for i, start, length in kept]
        closed = pd.DataFrame(self.rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
        self.rows = []
        return closed.astype({"doc_id": "Int64"})


def pack_examples(docs: DataFrame, ranks_file: str, max_tokens: int = 1024,
                  max_segments: int = 256, max_loss: int | None = None,
                  end_id: int = 0) -> DataFrame:
    """Tokenize and pack; one row for each piece of an example (see ``SCHEMA``).

    ``docs`` has ``doc_id`` and ``text``, and may have ``prompt``, text before it that bears
    no loss. Every example ends with ``end_id``; null and empty texts are that id
    alone. ``ids`` are little-endian unsigned 32-bit. ``max_loss`` defaults to
    ``max_tokens``. Other columns are left out. Repeated rows are packed one by one,
    and an empty table gives an empty result.
    """
    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None).cast("string")
    limits = (max_tokens, max_segments, max_loss or max_tokens)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, before, text in zip(batch["doc_id"], batch["prompt"], batch["text"]):
                first = token_ids(before, ranks_file) if before else []
                ids = token_ids(text, ranks_file) if text else []
                packer.add(None if pd.isna(doc_id) else int(doc_id),
                           np.array(first + ids + [end_id], "<u4"), len(first))
                if len(packer.waiting) >= BUFFER or len(packer.rows) >= BUFFER:
                    yield packer.pack(leave=BUFFER // 2)
        yield packer.pack()

    return docs.select("doc_id", prompt.alias("prompt"), "text").mapInPandas(packed, SCHEMA)

"""Near-duplicate documents with HyperMinHash sketches and exact confirmation.

A document is the set of its word shingles. One hash of each shingle fills a sketch
of registers that keep the leading-zero count and a few mantissa bits of the
smallest hash in a bucket. Bands of compressed registers bring similar
documents together; candidates that hang together form a group. Within a group
the collision-corrected Jaccard estimate decides which pairs are worth
reading texts for, and links are confirmed on the full sets.

Equal sets are handled once for all their copies. A group of thousands of near copies
is never expanded into pairs: it is compared in tiles of bounded size, best estimates first,
and a pair is confirmed only while its documents are still apart. A tile returns just the
links that joined something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shingles import agreement, band_keys, registers, shingle_set
from salesmart.operators.graph import connected_components
from salesmart.session import stored

TILE_ROWS = 1024
DEVIATIONS = 6  # a pair is ruled out when its estimate is so many standard deviations too low


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and the band keys of its registers."""
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(registers(s)) if len(s) else None for s in sets]})
    return docs.select("doc_id", "text").mapInPandas(
        made, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(id, component) of documents that meet another in some band."""
    bands = sets.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    met = bands.join(shared.where("low < high"), "band").select("id", F.col("low").alias("with"))
    return connected_components(met, "id", "with")


def link_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect, within each group, everything that its links connect."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    bins = -(-members.count() // TILE_ROWS) or 1
    tiles = (members.join(sizes, "component")
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
                         .otherwise(F.xxhash64("component", "low", "high")))
             .select("bin", "component", "low", "high", "block", "id", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [tile_links(tile, low, high, percent) for (_, low, high), tile
                 in rows.groupby(["component", "low", "high"]) if len(tile) > 1]
        return pd.DataFrame([link for links in found for link in links],
                            columns=["a", "b"], dtype="i8")
    return tiles.groupBy("bin").applyInPandas(compare, "a long, b long")


def tile_links(tile: pd.DataFrame, low: int, high: int, percent: int) -> list[tuple[int, int]]:
    """Confirmed links of one tile, best estimate first, as far as they join parts."""
    ids, sets = tile["id"].to_numpy(), [np.frombuffer(s, "u8") for s in tile["shingles"]]
    sketch, size = np.stack([registers(s) for s in sets]), np.array([len(s) for s in sets])
    rows, cols = (np.flatnonzero(tile["block"] == side) for side in (low, high))
    estimate, used = agreement(sketch[rows], sketch[cols])
    least = percent / 100
    can = estimate >= least - DEVIATIONS * np.sqrt(least * (1 - least) / used)
    can &= 100 * np.minimum.outer(size[rows], size[cols]) >= percent * np.maximum.outer(
        size[rows], size[cols])
    if low == high:
        can &= rows[:, None] < cols
    i, j = np.nonzero(can)
    order = np.argsort(-estimate[i, j], kind="stable")
    i, j = rows[i[order]], cols[j[order]]
    part, links = np.arange(len(ids)), []
    for start in range(0, len(i), 4096):
        own = slice(start, start + 4096)
        apart = np.flatnonzero(part[i[own]] != part[j[own]]) + start
        for x, y in zip(i[apart].tolist(), j[apart].tolist()):
            if part[x] != part[y] and linked(sets[x], sets[y], percent):
                part[part == part[y]] = part[x]
                links.append((int(min(ids[x], ids[y])), int(max(ids[x], ids[y]))))
    return links


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the Jaccard similarity exactly."""
    place = np.minimum(np.searchsorted(a, b), len(a) - 1)
    both = int((a[place] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def shingles_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The members with their full shingle sets, made anew from the texts."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "component": batch["component"],
                                "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})
    return (docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")
            .select("id", "component", "text")
            .mapInPandas(hashed, "id long, component long, shingles binary"))


def duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row for each document with its group of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Documents are linked
    where the Jaccard similarity of their sets of five-word shingles is at least
    ``percent``. Returned: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable by links) and ``kept`` (the document is that one). Null and empty texts link
    with nothing. Rows that share an id count as one document for ``kept``; a null id is
    returned as a group of its own. An empty table gives an empty result.
    """
    every = stored(sketches(docs), "duplicates")
    firsts = every.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"))
    sets = stored(every.join(firsts.withColumnRenamed("set_key", "_key"),
                             (F.col("set_key") == F.col("_key")) & (F.col("doc_id") == F.col("id")))
                  .dropDuplicates(["id", "set_key"]).select("id", "set_key", "bands"), "duplicates")
    members = stored(shingles_of(docs, candidate_groups(sets)), "duplicates")
    links = stored(link_groups(members, percent), "duplicates")
    edges = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("with"))
    labels = connected_components(edges, "id", "with").withColumnRenamed("component", "label")

    of_set = (sets.join(labels, "id", "left")
              .select("set_key", F.coalesce("label", "id").alias("component_id")))
    return (every.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

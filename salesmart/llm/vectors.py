"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_sample(rows: DataFrame, key: str, vector: str, size: int) -> np.ndarray:
    """At most ``size`` vectors, chosen by a hash of their key, to fit an index or a basis on."""
    return np.array([r[0] for r in bounded_sample(rows, key, size, vector)], "f8")


def matrix(column) -> np.ndarray:
    """The vectors of a pandas column as the rows of one double-precision array."""
    return np.stack(column.to_numpy()).astype("f8")

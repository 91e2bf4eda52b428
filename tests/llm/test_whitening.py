"""Whitening against numpy's eigenvalues, on vectors far from 0."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.whitening import fit_whitening, identity_error


def test_components_equal_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 40) + 1_000_000
    points[:, 5] = points[:, 0]  # one dimension adds no variance of its own
    odd = [(None, None), (401, []), (402, [None] * 6), (403, [float("nan")] * 6), (404, [1.0, 2.0]),
           (405, [float("inf")] * 6)]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd,
                                 "vec_id long, embedding array<double>")
    learned = fit_whitening(rows)
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    assert learned.count == 400 and learned.sums.tolist() == points.sum(axis=0).tolist()
    assert np.allclose(learned.variances, values[:0:-1]) and len(learned.variances) == 5
    assert np.isclose(learned.total_variance, values.sum())
    assert np.allclose(np.abs(learned.components @ vectors[:, :0:-1]), np.eye(5), atol=1e-9)

    whitened = rows.select("vec_id", learned.whitened(F.col("embedding")).alias("whitened"))
    found = {r[0]: r[1] for r in whitened.collect()}
    assert [found[i] for i in (None, 401, 402, 403, 404, 405)] == [None] * 6
    expected = centred @ learned.components.T / np.sqrt(learned.variances)
    assert np.allclose(np.array([found[i] for i in range(400)]), expected, atol=1e-9)
    assert identity_error(whitened.select("whitened")) < 1e-9
    assert identity_error(whitened.select(F.transform("whitened", lambda x: 2 * x))) > 2.9


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert fit_whitening(empty) is None and identity_error(empty.select("embedding")) == 0.0
    same = spark.createDataFrame([(i, [3.0, 4.0]) for i in range(3)], "vec_id long, embedding array<float>")
    learned = fit_whitening(same)
    assert learned.count == 3 and len(learned.variances) == 0
    assert {tuple(r[0]) for r in same.select(learned.whitened(F.col("embedding"))).collect()} == {()}

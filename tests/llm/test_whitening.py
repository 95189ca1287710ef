"""Whitened vectors against a plain covariance of all rows; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustguard.llm import jobs, whitening


def plain(rows, components):
    """Sum of squared integer deviations, projections and shares, from the full list of vectors."""
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for _, v in rows], dtype=np.int64)
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return ((n * x - total) ** 2).sum(1), centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) * np.arange(1, 13)).round(3)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(5, rows[6][1]), (None, rows[8][1])]
    odd = [(2000, None), (2001, [1.0] * 11 + [None]), (2002, [1.0] * 11 + [float("nan")]), (2003, [float("-inf")] * 12), (2004, [1e300] * 12)]
    odd += [(2005, [1.0] * 5), (2006, [])]
    path = tmp_path_factory.mktemp("vectors")
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    # Columns whose names the operator uses itself.
    table.withColumn("x", F.lit(1)).withColumn("copies", F.lit("a")).write.parquet(f"{path}/embeddings.parquet")
    return str(path), rows


def test_every_row_matches_the_covariance_of_all_rows(spark, folder):
    path, rows = folder
    deviation, projected, shares = plain(rows, 8)
    got = jobs.whitened_embeddings(spark, path).collect()
    assert len(got) == 8 * len(rows)
    assert {(r.n, round(r.identity_error, 6)) for r in got} == {(len(rows), 0.0)}
    by_place = {}
    for r in got:
        by_place.setdefault((r.vec_id, r.component), []).append(r)
    signs = {c: np.sign(by_place[0, c][0].whitened * projected[0, c - 1]) for c in range(1, 9)}
    for (vec_id, _), dev, want in zip(rows, deviation, projected):
        for c in range(1, 9):
            near = [r for r in by_place[vec_id, c] if abs(r.whitened * signs[c] - want[c - 1]) < 1e-8]
            assert near and near[0].deviation == dev and abs(near[0].explained / shares[c - 1] - 1) < 1e-9


def test_copies_can_count_once(spark):
    rows = [(i, [i % 5, (i * i) % 7, i % 3]) for i in range(15)]
    table = spark.createDataFrame(rows + [(100 + i, rows[3][1]) for i in range(50)], "vec_id long, x array<long>")
    once = {r.vec_id: r for r in whitening.whiten(table, 2, weigh_copies=False).collect()}
    alone = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, table.schema), 2).collect()}
    assert len(once) == 65 and once[120].whitened == once[3].whitened
    assert all(np.allclose(np.abs(once[i].whitened), np.abs(r.whitened)) and once[i].deviation == r.deviation for i, r in alone.items())


def test_equal_vectors_have_no_directions_and_large_sums_no_deviation(spark):
    schema = "vec_id long, x array<long>"
    same = whitening.whiten(spark.createDataFrame([(i, [4, 5]) for i in range(9)], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(9, 0, [], [], None)] * 9
    wide = whitening.whiten(spark.createDataFrame([(0, [0]), (1, [2**32]), (2, [2**33])], schema)).collect()
    assert {r.vec_id: r.deviation for r in wide} == {0: None, 1: 0, 2: None}
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert len(whitening.whiten(spark.createDataFrame([(1, []), (2, [])], schema)).collect()) == 2

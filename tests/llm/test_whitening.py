"""Whitened vectors against numpy's own decomposition, and their exact sums against Python's whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from entityforge.llm.symmetric import leading
from entityforge.llm.whitening import fit, whiten, whitening_report


def report(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").write.parquet(f"{folder}/embeddings.parquet")
    return whitening_report(spark, str(folder)).toPandas().sort_values(["vec_id", "component"], ignore_index=True)


@pytest.mark.parametrize("size", [1, 2, 3, 30, 90])
@pytest.mark.parametrize("kind", ["random", "one direction", "equal values", "zero", "close pairs"])
def test_leading_vectors_of_symmetric_matrices(size, kind):
    source = np.random.default_rng(size)
    turned = np.linalg.qr(source.normal(size=(size, size)))[0]
    values = {
        "random": source.uniform(1, 9, size),
        "one direction": np.arange(size) == 0,
        "equal values": np.ones(size),
        "zero": np.zeros(size),
        "close pairs": 1 + np.arange(size) // 2 + 1e-9 * np.arange(size),
    }[kind].astype(float)
    matrix = turned * values @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading(matrix, 4)
    assert found == pytest.approx(np.sort(values)[::-1][:4], abs=1e-13 * size)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-14 * size


def test_report_agrees_with_plain_decomposition(spark, tmp_path):
    source = np.random.default_rng(9)
    points = source.normal(3.0, 1.0, (300, 8)) * np.arange(1, 9)
    points[200:] = points[:100]  # copies count once
    odd = [(900, None, 1), (901, [], 1), (902, [None, *[1.0] * 7], 1), (903, [float("nan")] * 8, 1), (904, [float("-inf")] * 8, 1), (905, [1.0] * 5, 1)]
    got = report(spark, tmp_path, [*((k, p.tolist(), 1) for k, p in enumerate(points)), *odd])
    numbers = np.floor(points * 256).astype(np.int64)
    distinct = np.unique(numbers, axis=0)
    covariance = np.cov(distinct.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    plain = (numbers - distinct.mean(axis=0)) @ vectors / np.sqrt(values)
    whitened = got.whitened.to_numpy().reshape(-1, 4)
    assert got.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist()
    assert whitened * np.sign((whitened * plain).sum(axis=0)) == pytest.approx(plain, abs=1e-10)
    assert set(got.n) == {200}
    assert got.explained[:4].to_numpy() == pytest.approx(values / covariance.trace(), rel=1e-12)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-12
    sums = [sum(int(s) for s in column) for column in distinct.T]
    exact = [sum((200 * int(x) - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in numbers]
    assert got.deviation[::4].tolist() == exact


def test_wide_numbers_keep_their_digits(spark):
    vectors = [(1, [2.0**40, 1.0]), (2, [2.0**40 + 1, 3.0]), (3, [2.0**40 + 5, -1.0]), (4, [1e300, 0.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in whiten(frame, fit(frame.where("vec_id < 4"))).collect()}
    first = [256 * (2**40), 256 * (2**40 + 1), 256 * (2**40 + 5)]
    second = [256, 768, -256]
    assert [rows[k].deviation for k in (1, 2, 3)] == [(3 * a - sum(first)) ** 2 + (3 * b - sum(second)) ** 2 for a, b in zip(first, second, strict=True)]
    assert rows[4].deviation is None


def test_tables_without_variance_give_no_components(spark, tmp_path):
    assert report(spark, tmp_path / "empty", []).empty
    assert report(spark, tmp_path / "null", [(1, None, 1)]).empty
    assert report(spark, tmp_path / "equal", [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]).empty
    line = report(spark, tmp_path / "line", [(k, [float(k), 2.0 * k], 1) for k in range(5)])
    assert set(line.component) == {1} and line.explained[0] == pytest.approx(1.0)

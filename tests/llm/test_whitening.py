"""Whitening against covariances multiplied out in exact arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from shopstream.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


def _rows(n: int, d: int = 5) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.gauss(0, 2)
        rows.append((i, [a, a + b / 4, b, rng.random(), -3.0][:d], 1, "x"))
    return rows


def test_equals_exact_covariances(spark):
    rows = _rows(300)
    odd = [(900, None, 1, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (902, [], 1, "x"),
           (903, [float("nan")] * 5, 1, "x"), (904, [float("inf")] * 5, 1, "x"), (905, [1.0, 2.0], 1, "x"),
           (None, rows[0][1], 1, "x"), rows[1]]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()
    used = rows + odd[-2:]
    x = [[floor(64 * float(np.float32(c))) + 1_000_000 for c in r[1]] for r in used]
    n, d = len(x), 5
    s = [sum(r[j] for r in x) for j in range(d)]
    v = np.array([[float(Fraction(sum((n * r[i] - s[i]) * (n * r[j] - s[j]) for r in x), n ** 3))
                   for j in range(d)] for i in range(d)])
    values = np.linalg.eigvalsh(v)[::-1]
    assert len(got) == n * d and {r["n"] for r in got} == {n}
    far = {r[0]: sum((n * c - t) ** 2 for c, t in zip(w, s)) for r, w in zip(used, x)}
    white = {}
    for r in got:
        assert r["deviation"] == far[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), abs=1e-12)
        white.setdefault(r["vec_id"], {})[r["component"]] = r["whitened"]
    assert all(w[5] == 0 for w in white.values())  # the last dimension never changes
    for (i, *_), w in zip(used, x):
        # whitened values of two rows give their distance by the covariance's inverse
        gap = np.array(w[:4], float) - np.array(x[0][:4], float)
        mine = np.array([white[i][c] - white[0][c] for c in range(1, 5)])
        assert mine @ mine == pytest.approx(gap @ np.linalg.solve(v[:4, :4], gap), rel=1e-8, abs=1e-10)


def test_few_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert whiten(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).isEmpty()
    one = whiten(spark.createDataFrame(_rows(1), SCHEMA)).collect()
    assert [(r["component"], r["whitened"], r["deviation"]) for r in one] == [(c, 0, 0) for c in range(1, 6)]


def test_components_are_limited_and_far_entries_raise(spark):
    rows = whiten(spark.createDataFrame(_rows(50), SCHEMA), components=2)
    assert rows.count() == 100 and rows.where("component > 2").isEmpty()
    with pytest.raises(Exception, match="too large"):
        whiten(spark.createDataFrame([(1, [1e30], 1, "x")], SCHEMA)).collect()

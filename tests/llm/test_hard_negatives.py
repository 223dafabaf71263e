"""Exact products from residues, and mined negatives against a plain loop over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


@pytest.mark.parametrize("width, largest", [(1, 10), (64, 300), (300, 2000), (5, 2 ** 29), (1000, 3)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-largest, largest + 1, (7, width)), rng.integers(-largest, largest + 1, (9, width))
    b[0] = -a[0]
    primes = mining.primes_for(width, width * largest ** 2)
    found = mining.exact_products(mining.residues(a, primes), mining.residues(b, primes), primes)
    assert (found == a.astype(object) @ b.T.astype(object)).all()


def expected(rows, is_anchor):
    known = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            one = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            known[i] = min(known.get(i, one), one)
    found = set()
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and known[i][0] == label][:5]:
            fits = [i for i in order if known[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fits[:10])}
    return found


@pytest.mark.parametrize("block", [8192, 16])
def test_negatives(spark, monkeypatch, block):
    """With small blocks anchors and vectors meet in many tasks; a third of the rows are copies of one vector."""
    monkeypatch.setattr(mining, "BLOCK", block)
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in (rng.normal(0.2, 0.4, 6) if i % 3 else np.full(6, 0.25))], int(rng.integers(0, 3)), "x") for i in range(150)]
    rows += [(None, [0.1] * 6, 1, "x"), (200, None, 1, "x"), (204, [0.1] * 5 + [None], 1, "x"), (208, [math.nan] * 6, 1, "x"),
             (212, [0.1] * 6, None, "x"), (4, rows[4][1], rows[4][2], "x"), (8, [0.0] * 6, 0, "x"), (216, [0.0] * 6, 7, "x")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, lambda i: i % 4 == 0)


def test_empty_and_uneven_tables(spark):
    empty = mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert empty.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and empty.count() == 0
    with pytest.raises(ValueError, match="components"):
        mining.hard_negatives(spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA), F.lit(True))
    with pytest.raises(ValueError, match="64 bits"):
        mining.hard_negatives(spark.createDataFrame([(1, [1e20], 1, "")], SCHEMA), F.lit(True))

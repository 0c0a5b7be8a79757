"""Whitening and hard negatives on embeddings, against plain numpy on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acctlake.llm import hard_negatives, whitening
from acctlake.llm.vectors import is_complete

SCHEMA = "vec_id long, embedding array<float>, label int, score double, n string, rank string, cell int"


def embeddings(spark, rows):
    return spark.createDataFrame([(*row, 0.5, "n", "r", 1) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Vectors with null, infinite and undefined entries, missing labels, copies and another length."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=20).tolist(), int(rng.integers(4))) for i in range(400)]
    rows[10] = (10, rows[11][1], rows[11][2])
    rows[50] = (50, rows[51][1], rows[52][2])
    odd = [None, [None] * 20, [float("nan")] + [0.0] * 19, [float("inf")] * 20, [1.0, 2.0], []]
    return rows, [(500 + i, vector, 1) for i, vector in enumerate(odd)]


# ---------------------------------------------------------------- eigenvectors and whitening


def residual(a, values, vectors):
    wide, vectors = a.astype(np.longdouble), vectors.astype(np.longdouble)
    turned = np.abs(wide @ vectors - vectors * values).max() / np.abs(a).max()
    return max(turned, np.abs(vectors.T @ vectors - np.eye(len(a))).max())


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 41), np.repeat([1.0, 2.0, 5.0], 10), 1 + 1e-9 * np.arange(30), np.append(np.zeros(10), 1 + 1e-12 * np.arange(10))],
    ids=["apart", "equal", "clustered", "singular"],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigenvectors(a)
    assert residual(a, found, vectors) < 2e-15
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * values.max()


def test_vectors_of_nearly_equal_eigenvalues_are_told_apart():
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(12, 12)))[0]
    values = np.append(np.arange(1.0, 11), [20, 20 + 1e-6])
    _, vectors = whitening.eigenvectors((turn * values) @ turn.T)
    # Single precision alone mixes the last two freely.
    assert abs(vectors[:, 0] @ turn[:, 11]) > 1 - 1e-12


def test_whitened_embeddings_match_plain_numpy(spark, odd_rows, tmp_path):
    good, bad = odd_rows
    embeddings(spark, good + bad).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 400 * 20
    x = np.floor(64 * np.array([row[1] for row in good], np.float32).astype(float)).astype(int) + 1_000_000
    gaps = 400 * x - x.sum(axis=0)
    deviation = dict(zip(range(400), (gaps**2).sum(axis=1).tolist()))
    assert all(deviation[i] == d for i, d in zip(found.vec_id, found.deviation))
    values, vectors = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = gaps / 400 @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-9
    shares = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[::-1] / values.sum())
    assert (found.identity_error < 1e-9).all() and (found.n == 400).all()


def test_whitening_of_few_and_of_no_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [1.0, 2.0], 1)]), ("line", [(i, [float(i), 2.0 * i], None) for i in range(3)])):
        embeddings(spark, rows).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    results = {name: whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").collect() for name in ("none", "one", "line")}
    assert results["none"] == []
    assert [row.whitened for row in results["one"]] == [None, None]
    # A component without variance is null, the other one is whitened.
    assert {row.component for row in results["line"] if row.whitened is None} == {2}
    assert all(row.identity_error < 1e-12 for row in results["line"])


# ---------------------------------------------------------------- hard negatives


@settings(max_examples=60, deadline=None)
@given(st.data())
def test_tables_give_exact_inner_products(data):
    width = data.draw(st.sampled_from([8, 16, 24]))
    numbers = st.integers(-(2**20), 2**20) if data.draw(st.booleans()) else st.integers(-3, 3)
    anchors, rows = (
        np.array(data.draw(st.lists(st.lists(numbers, min_size=width, max_size=width), min_size=1, max_size=5)), np.int64) for _ in "ab"
    )
    scores = hard_negatives.table_scores(hard_negatives.bit_planes(rows), hard_negatives.subset_sums(anchors), np.int64)
    assert (scores == rows @ anchors.T).all()


def plain_negatives(rows, anchors, positives=5, negatives=3, low=50, high=95):
    """The same by sorting all scores of each anchor."""
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 2))
    x = np.array([row[1] for row in rows])
    out = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        near = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in near:
            fits = [n for n in order if labels[n] != labels[a] and low * scores[p] <= 100 * scores[n] <= high * scores[p]]
            out += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("block", [1 << 17, 7])
def test_hard_negatives_match_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(5)
    # Few different entries, so that many scores are equal; the label 3 is held by two rows only.
    rows = [(i, rng.integers(-2, 3, size=11).tolist(), int(rng.integers(3)) if i % 150 else 3) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int")
    found = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, range(0, 300, 10))


def test_hard_negatives_of_odd_rows(spark, odd_rows):
    good, bad = odd_rows
    rows = embeddings(spark, [*good, *bad, good[20], (None, [1.0] * 20, 1), (600, [1.0] * 20, None)]).filter(is_complete("embedding"))
    table = rows.selectExpr("vec_id", "label", "transform(embedding, x -> bigint(floor(x * 256))) AS vector")
    found = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0").collect()
    assert not {row.anchor_id for row in found} - set(range(0, 510, 10))
    assert all(row.positive_id != row.anchor_id and row.negative_id < 506 for row in found)
    assert hard_negatives.mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert hard_negatives.mine_hard_negatives(table, "vec_id < 0").count() == 0

"""Whitened vectors against NumPy."""

import numpy as np
import pytest

from reelstat.llm import whitening

KINDS = "id long, v array<long>, component string"


def test_whitening_equals_numpy(table):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 100 + 5000).astype(np.int64)
    vectors[7] = vectors[8]  # a repeated row
    rows = [(i if i else None, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [], ""), (902, [1, None, 3, 4, 5, 6], "")]
    found = whitening.whiten(table(KINDS, rows), "id", "v", components=4).collect()
    n, sums = len(vectors), vectors.sum(axis=0)
    apart = n * vectors - sums
    variances, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert len(found) == n * 4 and {r.component for r in found} == {1, 2, 3, 4}
    for k in range(1, 5):
        mine = sorted((r for r in found if r.component == k), key=lambda r: r.id or 0)
        want = apart / n @ directions[:, -k] / np.sqrt(variances[-k])
        got = np.array([r.whitened for r in mine])
        assert np.allclose(got, want, atol=1e-9) or np.allclose(got, -want, atol=1e-9)
        assert [int(r.deviation) for r in mine] == (apart ** 2).sum(axis=1).tolist()
        assert mine[0].explained == pytest.approx(variances[-k] / variances.sum())
        assert mine[0].n == n and mine[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [5, 6], "")], [(1, [5, 6], ""), (2, [5, 6], "")]])
def test_nothing_varies(table, rows):
    assert whitening.whiten(table(KINDS, rows), "id", "v").collect() == []


def test_lengths_must_agree(table):
    with pytest.raises(ValueError, match="length"):
        whitening.whiten(table(KINDS, [(1, [1, 2], ""), (2, [1], "")]), "id", "v")


def test_grid_and_complete_vectors(table):
    df = table("v array<float>", [([0.5, -0.0004],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)])
    assert df.where(whitening.complete("v")).select(whitening.on_grid("v", 1024, 10)).first()[0] == [522, 9]
    assert df.where(whitening.complete("v")).count() == 1

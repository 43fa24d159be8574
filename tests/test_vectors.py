from __future__ import annotations

import numpy as np
import pytest

from tidewater.operators import clustering


def brute_dbscan(pts, eps, min_points):
    """Plain O(n^2) DBSCAN with the same border rule (smallest adjacent core label)."""
    ids = [p[0] for p in pts]
    xy = np.array([[p[1], p[2]] for p in pts])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    core = nb.sum(1) >= min_points
    comp = {}
    for i in range(len(ids)):
        if core[i] and i not in comp:
            stack, comp[i] = [i], i
            while stack:
                a = stack.pop()
                for b in np.nonzero(nb[a] & core)[0]:
                    if b not in comp:
                        comp[b] = i
                        stack.append(b)
    groups = {}
    for i in range(len(ids)):
        if core[i]:
            groups.setdefault(comp[i], set()).add(ids[i])
    return {frozenset(g) for g in groups.values()}, {ids[i] for i in range(len(ids)) if not core[i] and not nb[i][core].any()}


@pytest.mark.parametrize("seed", [1, 2])
def test_dbscan_dense_blobs(spark, seed):
    """Crowded cells next to each other, a thin bridge and scattered noise, against brute force."""
    from tidewater.operators.clustering import dbscan

    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 0.03, size=(150, 2)) for c in ([0.0, 0.0], [0.25, 0.0], [1.0, 1.0])]
    bridge = np.column_stack([np.linspace(0.05, 0.2, 12), np.zeros(12)])
    noise = rng.uniform(-1, 2, size=(40, 2))
    dup = np.repeat([[1.0, 1.0]], 30, axis=0)
    xy = np.vstack(blobs + [bridge, noise, dup])
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    eps, k = 0.04, 6
    got = dbscan(df, eps, k).collect()
    want_groups, want_noise = brute_dbscan(pts, eps, k)
    assert {r["id"] for r in got if r["cluster"] == 0} == want_noise
    for g in want_groups:
        assert len({r["cluster"] for r in got if r["id"] in g}) == 1
    assert len({r["cluster"] for r in got if r["cluster"] != 0}) == len(want_groups)


def test_far_points_never_share_a_cell(spark):
    """Two groups of five whose cell numbers differ by a multiple of 2^32."""
    far = 2**32 * 0.05 / 2**0.5
    points = [(5 * side + i, side * far + i * 0.001, side * far) for side in (0, 1) for i in range(5)]
    found = clustering.dbscan(spark.createDataFrame(points, "id long, x double, y double"), 0.05, 5).collect()
    groups = {r.id: r.cluster for r in found}
    assert len({groups[i] for i in range(5)}) == 1 and len(set(groups.values())) == 2 and 0 not in groups.values()

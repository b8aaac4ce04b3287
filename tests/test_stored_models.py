"""Models that are stored and loaded predict as those in memory; training goes on where it stopped."""

import numpy as np
import pytest
from skarv.learn import gmm


def expected_em(x, mixture, iterations):
    """EM over all rows at once, in log space."""
    w, mu, cov = mixture.weights.copy(), mixture.means.copy(), mixture.covs.copy()

    def posterior():
        logs = np.full((len(x), len(w)), -np.inf)
        for k in np.flatnonzero(w):
            sign, logdet = np.linalg.slogdet(cov[k])
            d = x - mu[k]
            logs[:, k] = np.log(w[k]) - 0.5 * (logdet + (d * np.linalg.solve(cov[k], d.T).T).sum(axis=1))
        top = logs.max(axis=1, keepdims=True)
        p = np.exp(logs - top)
        return p / p.sum(axis=1, keepdims=True)

    for _ in range(iterations):
        r = posterior()
        for k, total in enumerate(r.sum(axis=0)):
            w[k] = total / len(x) if total >= 1e-300 else 0
            if total >= 1e-300:
                mu[k] = r[:, k] @ x / total
                d = x - mu[k]
                cov[k] = (d * r[:, [k]]).T @ d / total
                if np.linalg.eigvalsh(cov[k])[0] < 1e-11:
                    cov[k] += 1e-4 * np.eye(x.shape[1])
    return posterior()


def test_a_component_without_points_takes_none(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 1, (40, 2)), rng.normal(9, 1, (40, 2))])
    pts = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>")
    far = np.array([[0.0, 0.0], [1e6, 1e6], [9.0, 9.0]])
    start = gmm.Mixture(np.full(3, 1 / 3), far.copy(), np.stack([np.eye(2)] * 3))
    fitted = gmm.fit(pts, start, 3, str(tmp_path / "mixture"))
    assert fitted.weights[1] == 0 and fitted.weights.sum() == pytest.approx(1)
    assert (fitted.means[1] == far[1]).all() and (fitted.covs[1] == np.eye(2)).all()
    for found in (gmm.score(pts, fitted), gmm.score(pts, fitted, weighted=True), gmm.memberships(pts, fitted)):
        assert {r.point_id: r.component for r in found.collect()} == {i: 2 * (i >= 40) for i in range(80)}

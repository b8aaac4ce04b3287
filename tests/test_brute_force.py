"""Jobs without reference SQL, checked against plain pandas and NumPy versions."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables
from skarv.operators.ranking import group_row_number
from skarv.plans import learning
from skarv.plans.reviews import reviews


def round2(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def brute_ewma(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential running-average fill per (nation, career) in review_id order."""
    out = []
    for _, g in pdf.sort_values("review_id", kind="stable").groupby(["nation", "career"], dropna=False, sort=False):
        s = None
        for rid, x in zip(g["review_id"], g["income"]):
            if x is None or (isinstance(x, float) and math.isnan(x)):
                out.append((rid, float(math.trunc(s)) if s is not None else 0.0, True, s))
            else:
                s = x if s is None else 0.95 * s + 0.05 * x
                out.append((rid, float(x), False, s))
    return pd.DataFrame(out, columns=["review_id", "income", "income_imputed", "_s"])


def near_integer(s) -> bool:
    return s is not None and not math.isnan(s) and abs(s - round(s)) < 1e-9


@pytest.mark.parametrize("chunks", [1, 5])
def test_chunked_row_numbers_match_a_window(spark, chunks):
    # one hot group holds most rows
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k int")
    got = {(r.g, r.k): r.rn for r in group_row_number(df, ["g"], ["k"], "rn", chunks=chunks).collect()}
    assert got == {(g, k): k + 1 for g, k in rows}


# K-means -------------------------------------------------------------------

def numpy_points(spark, folder, dim=68):
    rows = spark.read.parquet(f"{tables(folder)}/points.parquet").toPandas()
    ok = rows["features"].map(lambda f: f is not None and len(f) == dim and all(v is not None for v in f))
    valid = rows[ok]
    return valid["point_id"].to_numpy(), np.array(valid["features"].tolist(), dtype=float)


def numpy_lloyd(x, centers, iterations=10):
    costs, nonempty = [], []
    c = centers.copy()
    for i in range(iterations + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        costs.append(d[np.arange(len(x)), lab].sum())
        counts = np.bincount(lab, minlength=len(c))
        nonempty.append(int((counts > 0).sum()))
        if i == iterations:
            return c, lab, counts, costs, nonempty
        for k in range(len(c)):
            if counts[k]:
                c[k] = x[lab == k].mean(axis=0)


def test_kmeans_matches_numpy_lloyd(spark):
    folder = "sf0.01"
    ids, x = numpy_points(spark, folder)
    start = np.array(spark.read.parquet(f"{tables(folder)}/mixture_start.parquet")
                     .orderBy("component").toPandas()["mean"].tolist())
    centers, lab, counts, costs, nonempty = numpy_lloyd(x, start)
    got = learning.kmeans_centers(spark, tables(folder)).orderBy("cluster").toPandas()
    assert np.allclose(np.array(got["center"].tolist()), centers, rtol=1e-9, atol=1e-9)
    assert list(got["n"]) == list(counts)
    trace = learning.kmeans_cost_trace(spark, tables(folder)).orderBy("iteration").toPandas()
    assert np.allclose(trace["cost"], costs, rtol=1e-9)
    assert list(trace["nonempty"]) == nonempty
    assert all(b <= a + 1e-9 * a for a, b in zip(costs, costs[1:]))
    labels = dict(zip(ids, lab + 1))
    got_labels = {r.point_id: r.cluster for r in learning.kmeans_clustering(spark, tables(folder)).collect()}
    assert got_labels == labels


def test_kmeans_init_centers_are_distinct_points_and_reproducible(spark):
    base = tables("odd")
    a = learning.kmeans_init_centers(spark, base, seed=7).orderBy("cluster").collect()
    b = learning.kmeans_init_centers(spark, base, seed=7).orderBy("cluster").collect()
    assert [r.center for r in a] == [r.center for r in b]
    assert [r.cluster for r in a] == list(range(1, 7))
    _, x = numpy_points(spark, "odd")
    rows = {tuple(v) for v in x.tolist()}
    assert all(tuple(r.center) in rows for r in a)
    assert len({tuple(r.center) for r in a}) == 6


# Gaussian mixtures ---------------------------------------------------------

def numpy_mixture(spark, folder):
    m = spark.read.parquet(f"{tables(folder)}/mixture_start.parquet").orderBy("component").toPandas()
    return (np.array(m["weight"], dtype=float), np.array(m["mean"].tolist(), dtype=float),
            np.array([np.array(c.tolist(), dtype=float) for c in m["cov"]]))


def numpy_logpdf(x, mean, cov):
    chol = np.linalg.cholesky(cov)
    y = np.linalg.solve(chol, (x - mean).T)
    return -0.5 * (x.shape[1] * math.log(2 * math.pi) + 2 * np.log(np.diag(chol)).sum() + (y * y).sum(axis=0))


def numpy_em(x, w, mu, cov):
    logd = np.array([numpy_logpdf(x, mu[k], cov[k]) for k in range(len(w))]).T + np.log(w)
    top = logd.max(axis=1, keepdims=True)
    lse = top[:, 0] + np.log(np.exp(logd - top).sum(axis=1))
    r = np.exp(logd - lse[:, None])
    nk = r.sum(axis=0)
    w2 = nk / len(x)
    mu2 = (r.T @ x) / nk[:, None]
    cov2 = np.array([((x - mu2[k]) * r[:, [k]]).T @ (x - mu2[k]) / nk[k] for k in range(len(w))])
    return r, lse.sum(), w2, mu2, cov2


def test_mixture_em_matches_numpy(spark):
    folder = "sf0.1"
    ids, x = numpy_points(spark, folder)
    w, mu, cov = numpy_mixture(spark, folder)
    r, ll, w2, mu2, cov2 = numpy_em(x, w, mu, cov)
    base = tables(folder)
    wm = learning.gmm_update_weights_means(spark, base).orderBy("component").toPandas()
    assert np.allclose(wm["weight"], w2, rtol=1e-9, atol=1e-12)
    assert np.allclose(np.array(wm["mean"].tolist()), mu2, rtol=1e-8, atol=1e-10)
    cv = learning.gmm_update_covariances(spark, base).orderBy("component").toPandas()
    got_cov = np.array([np.array(c.tolist()) for c in cv["cov"]])
    assert np.allclose(got_cov, cov2, rtol=1e-7, atol=1e-10)
    model = learning.gmm_fitted_mixture(spark, base).orderBy("component").toPandas()
    assert np.allclose(model["weight"], w2, rtol=1e-9, atol=1e-12)
    assert np.allclose(np.array(model["mean"].tolist()), mu2, rtol=1e-8, atol=1e-10)
    assert np.allclose(np.array([np.array(c.tolist()) for c in model["cov"]]), cov2, rtol=1e-7, atol=1e-10)
    ll_row = learning.gmm_log_likelihood(spark, base).first()
    _, ll_after, _, _, _ = numpy_em(x, w2, mu2, cov2)
    assert ll_row.n == len(x)
    assert math.isclose(ll_row.ll_start, ll, rel_tol=1e-9)
    assert math.isclose(ll_row.ll_after, ll_after, rel_tol=1e-7)
    assert ll_row.ll_after >= ll_row.ll_start


def test_mixture_scores_and_responsibilities_match_numpy(spark):
    folder = "sf0.1"
    ids, x = numpy_points(spark, folder)
    w, mu, cov = numpy_mixture(spark, folder)
    logd = np.array([numpy_logpdf(x, mu[k], cov[k]) for k in range(6)]).T
    first = {}
    for i, pid in enumerate(ids):
        first.setdefault(pid, i)
    pred = learning.gmm_predict(spark, tables(folder)).toPandas().set_index("point_id")
    for pid, i in first.items():
        assert pred.loc[pid, "component"] == int(np.argmax(logd[i]))
        assert math.isclose(pred.loc[pid, "log_density"], logd[i].max(), rel_tol=1e-9)
    resp = learning.gmm_responsibilities(spark, tables(folder)).toPandas()
    sums = resp.groupby("point_id")["resp"].sum()
    assert np.allclose(sums, 1.0, atol=1e-9)
    assert len(resp) == 6 * len(first)


def test_two_pass_update_matches_numpy(spark):
    folder = "sf0.1"
    _, x = numpy_points(spark, folder)
    w, mu, cov = numpy_mixture(spark, folder)
    _, _, w2, mu2, _ = numpy_em(x, w, mu, cov)
    s, _, _, _, _ = numpy_em(x, w2, mu2, cov)
    cov2 = np.array([((x - mu2[k]) * s[:, [k]]).T @ (x - mu2[k]) / s[:, k].sum() for k in range(6)])
    got = learning.gmm_two_pass_update(spark, tables(folder)).orderBy("component").toPandas()
    assert np.allclose(got["weight"], w2, rtol=1e-9)
    assert np.allclose(np.array([np.array(c.tolist()) for c in got["cov"]]), cov2, rtol=1e-7, atol=1e-10)


# Logistic regression -------------------------------------------------------

def test_logistic_trace_matches_numpy(spark):
    folder = "sf0.01"
    lp = spark.read.parquet(f"{tables(folder)}/labeled_points.parquet").toPandas()
    ok = lp["features"].map(lambda f: f is not None and len(f) == 16 and all(v is not None for v in f))
    tr = lp[ok & lp["label"].isin([0, 1]) & (lp["subset"] == "train")]
    x = np.hstack([np.ones((len(tr), 1)), np.array(tr["features"].tolist(), dtype=float)])
    y = tr["label"].to_numpy(dtype=float)
    w = spark.read.parquet(f"{tables(folder)}/weight_start.parquet").orderBy("feature").toPandas()["weight"].to_numpy()

    def ll(w):
        z = x @ w
        return float((y * z - (np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))))).sum())

    rows = []
    for step in range(1, 21):
        z = x @ w
        new = w + 1e-6 * ((y - 1 / (1 + np.exp(-z))) @ x)
        before, after = ll(w), ll(new)
        done = abs(after - before) < 1000
        rows.append((step, before, after, done))
        w = new
        if done:
            break
    got = learning.logistic_training_trace(spark, tables(folder)).orderBy("step").collect()
    assert [(r.step, r.converged) for r in got] == [(s, c) for s, _, _, c in rows]
    for r, (_, b, a, _) in zip(got, rows):
        assert math.isclose(r.ll_before, b, rel_tol=1e-9) and math.isclose(r.ll_after, a, rel_tol=1e-9)

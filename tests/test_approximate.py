"""Approximate statistics stay within their stated error."""

from __future__ import annotations

from conftest import tables
from skarv.plans import reviews

SITE = ["longitude", "latitude", "altitude"]


def positions(sorted_values, v):
    return [i for i, x in enumerate(sorted_values) if x == v]


def test_approx_rating_bounds_rank_error(spark):
    base = tables("sf0.01")
    got = reviews.approx_rating_bounds(spark, base).first()
    values = sorted(r.rating for r in reviews.reviews(spark, base).where("rating IS NOT NULL").collect())
    n = len(values)
    assert got.n == n
    for v, target in ((got.lo, n // 100), (got.hi, 99 * n // 100)):
        assert any(abs(p - target) <= 0.001 * n for p in positions(values, v))


def test_approx_distinct_users_within_five_percent(spark):
    base = tables("sf0.01")
    got = {r.career: (r.reviews, r.users) for r in reviews.approx_distinct_users_per_career(spark, base).collect()}
    exact = (reviews.reviews(spark, base).groupBy("career")
             .agg({"*": "count", "user_id": "approx_count_distinct"}).collect())
    pdf = reviews.reviews(spark, base).toPandas()
    for career, g in pdf.groupby("career"):
        n_reviews, users = got[career]
        assert n_reviews == len(g)
        truth = g["user_id"].dropna().nunique()
        assert abs(users - truth) <= 0.05 * truth
    assert len(got) == len(exact)


def test_approx_site_median_rank_error(spark):
    base = tables("sf0.01")
    got = reviews.approx_site_rating_median(spark, base).toPandas()
    pdf = reviews.reviews(spark, base).toPandas().dropna(subset=["rating"])
    groups = {k: sorted(g["rating"]) for k, g in pdf.groupby(SITE)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[(row.longitude, row.latitude, row.altitude)]
        assert row.rated == len(values)
        target = len(values) // 2
        slack = max(1, 0.01 * len(values))
        assert any(abs(p - target) <= slack for p in positions(values, row.median))

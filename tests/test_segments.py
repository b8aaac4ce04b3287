"""Reviewer segments: settled, repeatable, and never empty."""

import numpy as np
import pytest

from skarv.learn import kmeans
from skarv.plans import segments
from tests.conftest import tables
from tests.helpers import write_reviews


@pytest.mark.parametrize("folder", ["odd"])
def test_users_are_nearest_to_their_own_segment(spark, folder, tmp_path):
    rows = segments.reviewer_segments(spark, tables(folder), str(tmp_path)).toPandas()
    again = segments.reviewer_segments(spark, tables(folder)).toPandas()
    assert rows.set_index("user_id").segment.to_dict() == again.set_index("user_id").segment.to_dict()
    assert rows.user_id.is_unique and set(rows.segment) == set(range(1, 7))
    at = rows[segments.TRAITS].to_numpy()
    spread = at.max(axis=0) - at.min(axis=0)
    at = (at - at.min(axis=0)) / np.where(spread > 0, spread, 1)
    means = np.stack([at[rows.segment == s].mean(axis=0) for s in range(1, 7)])
    far = ((at[:, None] - means) ** 2).sum(axis=2)
    own = far[np.arange(len(at)), rows.segment - 1]
    assert (own <= far.min(axis=1) + 1e-12).mean() >= 0.99
    placed = segments.place_reviewers(spark.createDataFrame(rows.drop(columns="segment")), str(tmp_path)).toPandas()
    assert placed.set_index("user_id").segment.to_dict() == rows.set_index("user_id").segment.to_dict()


def test_few_and_no_reviewers(spark, table_dir):
    ratings = [50.0] * 97 + [1.0, 2.0, 99.0]  # the extremes set the bounds and are dropped
    base = write_reviews(spark, table_dir, [{"review_id": str(i), "user_id": f"u{i % 2}", "rating": r, "income": 10.0 + i % 2}
                                            for i, r in enumerate(ratings)])
    assert len({r.segment for r in segments.reviewer_segments(spark, base).collect()}) <= 2
    nobody = write_reviews(spark, table_dir / "none", [{"review_id": "a", "rating": None}])
    assert segments.reviewer_segments(spark, nobody).count() == 0


def test_a_centre_without_rows_moves(spark):
    """Made-up points in two crowds; two of the three starting centres lie far from both."""
    points = spark.createDataFrame([(i, [float(i % 2), i % 5 / 50]) for i in range(100)], "point_id long, features array<double>")
    found = kmeans.settled(points, [[0.5, 0.0], [90.0, 0.0], [95.0, 0.0]])
    assert kmeans.assignment_pass(points, found, 2).nonempty == 3
    spread = kmeans.spread_centers(points, 6)
    assert len({tuple(c) for c in spread}) == 6

"""Sketches of repeated keys, as they are sent to tasks."""

import pickle

import numpy as np
import pytest

from skarv.llm.count_min import Sketch


@pytest.mark.parametrize("share, most", [(0, 1000), (0.001, 150_000), (0.9, 2_100_000)])
def test_a_sent_sketch_is_the_same_and_only_large_if_full(share, most):
    rng = np.random.default_rng(5)
    bits = np.where(rng.random(1 << 21) < share, 255, 0).astype(np.uint8)
    sent = pickle.dumps(Sketch(bits, 24))
    got = pickle.loads(sent)
    keys = rng.integers(0, 1 << 63, 10_000).astype(np.uint64)
    assert len(sent) <= most and got.cells_log2 == 24 and (got.bits == bits).all()
    assert (got.repeated(keys) == Sketch(bits, 24).repeated(keys)).all()

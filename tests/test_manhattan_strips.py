"""Manhattan distances are accumulated in chunks that fit in the CPU cache."""

import tracemalloc

import numpy as np

from footfall.operators.geometry import MANHATTAN


def test_manhattan_peak_memory_is_close_to_output_size():
    queries, vectors = np.split(np.random.default_rng(6).normal(size=(2500, 3)), [500])
    tracemalloc.start()
    scores = MANHATTAN.scores(queries, vectors.T)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(
        scores, -np.abs(queries[:, None] - vectors).cumsum(2)[..., -1]
    )
    assert peak_bytes < 1.25 * scores.nbytes

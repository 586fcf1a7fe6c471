"""High-dimensional vectors are pruned using low-rank sketches that bound their inner products."""

import numpy as np
from footfall.operators.sketch import fit_sketches
from tests.support import settings
from tests.test_cones import check_top_k_and_measure_work


def make_noisy_low_rank_matrix(num_rows: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    low_rank = rng.normal(size=(num_rows, 12)) @ rng.normal(size=(12, 64))
    return low_rank + noise_std * rng.normal(size=low_rank.shape)


def test_sketch_reduces_multiplications_for_high_dimensional_vectors():
    users, items = np.split(make_noisy_low_rank_matrix(20_000, 0.3), [2100])
    users[::100], items[::50] = 0, items[1]
    assert check_top_k_and_measure_work(users, items) < 0.25


def test_sketch_upper_bound_holds_for_out_of_sample_vectors():
    sketch_queries, sketch_items = fit_sketches(
        *np.split(make_noisy_low_rank_matrix(2000, 0), 2)
    )
    vectors = np.vstack(
        [
            np.random.default_rng(4).normal(size=(200, 64)),
            make_noisy_low_rank_matrix(200, 0),
        ]
    )
    assert sketch_items(vectors).shape == (400, 13)
    assert (
        sketch_queries(vectors) @ sketch_items(vectors).T >= vectors @ vectors.T
    ).all()

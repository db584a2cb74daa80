"""Test the peak memory usage of the per-series solver within a task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from quadra.models.per_series import _solve_series
from quadra.models.solver import solve


def test_solve_series_peak_memory_is_below_input_batch_size():
    terms = np.random.default_rng(0).normal(size=(3000, 3, 30, 21))
    terms[..., 0] = 1
    grams = terms.swapaxes(2, 3) @ terms
    serialized_grams = [gram.tobytes() for gram in grams.reshape(-1, 21, 21)]
    batch = pa.record_batch({"id": np.arange(3000).repeat(3), "gram": serialized_grams})

    tracemalloc.start()
    try:
        fits = pa.Table.from_batches(
            _solve_series([batch], size=21, l1=0.002, l2=0.008, min_rows=24)
        ).to_pydict()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < batch.nbytes
    assert fits["id"] == list(range(3000)) and set(fits["n_train"]) == {90}
    expected = np.column_stack(solve(grams.sum(axis=1), 0.002, 0.008)[:2])
    np.testing.assert_allclose(fits["coefficients"], expected, atol=1e-12)

"""Per-series elastic net models, fitted on the executors.

Each task pre-aggregates its rows into one Gram matrix per series before the shuffle, so even a skewed
series with a third of all rows shuffles only a few matrices. The series are then solved in batches of hundreds.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.models.elastic_net import ElasticNetPenalty, fit_elastic_net
from quadra.models.scaling import fit_scaler
from quadra.models.solver import solve
from quadra.operators.skew import lookup_join
from quadra.operators.split import TemporalSplit, log_target
from quadra.runtime import materialize, run_concurrently, register_pickle_by_value
from quadra.schema import TARGET_COL

MIN_SERIES_ROWS = 24

# The solver holds about ten copies of every matrix, so Arrow batches are sliced to limit memory use.
MATRICES_PER_SOLVE = 256

register_pickle_by_value(__name__)
register_pickle_by_value(solve.__module__)


def fit_per_series(
    scaled_df: DataFrame,
    features: Sequence[str],
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    min_rows: int = MIN_SERIES_ROWS,
) -> DataFrame:
    """Fit one elastic net per series and return ``id``, ``n_train`` and ``coefficients`` (intercept first).

    ``coefficients`` is null for series with fewer than ``min_rows`` rows.
    """
    id_ddl = f"id {scaled_df.schema['id'].dataType.simpleString()}"
    terms = [F.lit(1.0), *map(column, features), log_target()]
    solve_partition = partial(
        _solve_series, size=len(terms), l1=penalty.l1, l2=penalty.l2, min_rows=min_rows
    )
    return (
        scaled_df.select(
            "id", *[term.alias(f"term_{index}") for index, term in enumerate(terms)]
        )
        .sortWithinPartitions("id")
        .mapInArrow(_compute_partial_grams, f"{id_ddl}, gram binary")
        .repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(
            solve_partition, f"{id_ddl}, n_train bigint, coefficients array<double>"
        )
    )


def predict_per_series_and_pooled(
    split: TemporalSplit, penalty: ElasticNetPenalty = ElasticNetPenalty()
) -> DataFrame:
    """Score each test row with its per-series model, if one was fitted, and with the pooled model."""
    scaler = fit_scaler(split)
    pooled_model, series_models_df = run_concurrently(
        split.rows.sparkSession,
        [
            lambda: fit_elastic_net(split, scaler, penalty),
            lambda: materialize(
                fit_per_series(scaler.scale(split.train), split.features, penalty)
            ),
        ],
    )
    terms = ["1", *scaler.scaled_sql()]
    series_log_prediction = F.expr(
        " + ".join(
            f"coefficients[{index}] * ({term})" for index, term in enumerate(terms)
        )
    )
    return lookup_join(split.test, series_models_df, ["id"]).select(
        "id",
        "date",
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.col(TARGET_COL).alias("y_true"),
        F.expm1(series_log_prediction).alias("y_pred_own"),
        pooled_model.price(scaler).alias("y_pred_pooled"),
    )


def _compute_partial_grams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, *terms = batch.columns
        starts = _find_series_starts(ids)
        grams = [
            (rows.T @ rows).tobytes()
            for rows in np.split(np.column_stack(terms), starts[1:])
        ]
        yield pa.record_batch(
            {"id": ids.take(starts), "gram": pa.array(grams, pa.binary())}
        )


def _solve_series(
    batches: Iterable[pa.RecordBatch], size: int, l1: float, l2: float, min_rows: int
) -> Iterator[pa.RecordBatch]:
    for ids, grams in _merge_partial_grams(_slice_batches(batches), size):
        n_train = grams[:, 0, 0].astype(np.int64)
        has_min_rows = n_train >= min_rows
        intercepts, weights, _ = solve(grams[has_min_rows], l1, l2)
        solutions = iter(np.column_stack([intercepts, weights]))
        coefficients = pa.array(
            [next(solutions) if is_fitted else None for is_fitted in has_min_rows],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch(
            {"id": ids, "n_train": n_train, "coefficients": coefficients}
        )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MATRICES_PER_SOLVE):
            yield batch.slice(start, MATRICES_PER_SOLVE)


def _merge_partial_grams(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum the partial Gram matrices of each series.

    The last series of each batch is buffered because it may continue in the next batch.
    """
    pending = None
    for batch in batches:
        ids = batch.column("id")
        grams = np.frombuffer(b"".join(batch.column("gram").to_pylist())).reshape(
            -1, size, size
        )
        if pending:
            ids = pa.concat_arrays([pending[0], ids])
            grams = np.concatenate([pending[1], grams])
        starts = _find_series_starts(ids)
        ids = ids.take(starts)
        grams = np.add.reduceat(grams, starts)
        pending = ids[-1:], grams[-1:]
        yield ids[:-1], grams[:-1]
    if pending:
        yield pending


def _find_series_starts(sorted_ids: pa.Array) -> np.ndarray:
    ids = sorted_ids.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))

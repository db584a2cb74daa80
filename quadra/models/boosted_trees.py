"""Distributed histogram-based gradient-boosted regression trees, with squared loss and early stopping.

Features are binned once and cached as one byte per value. For each tree level, Spark aggregates the residuals by node,
feature and bin over all rows, and the splits are chosen from those histograms. Only the smaller of two siblings is
aggregated; the other is derived by histogram subtraction. The trees follow MLlib's rules and are returned as an MLlib
model.

Each scan copies Spark's cached data into Python, which takes longer than the aggregation. When the shared directory is
a mounted file system, the immutable bins are therefore memory-mapped from it and only the residuals are cached.
"""

import gc
import math
import pickle
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.models.histograms import (
    ROOT,
    Block,
    Correction,
    Splits,
    Sums,
    add_sums,
    best_split,
    bin_edges,
    binned_batches,
    blocks_of,
    closing_sums,
    corrected,
    node_sums,
)
from quadra.models.scaling import Scaler
from quadra.models.tree_export import Tree, mllib_model
from quadra.operators.split import TemporalSplit, log_target
from quadra.runtime import max_group_rows, new_mounted_run_dir, register_pickle_by_value
from quadra.schema import TARGET_COL, InputError

FEATURES_COL = "_features"
LOG_PRICE_COL = "_log_price"

# Each tree level is a Spark job in which every task returns a full histogram, so keep the task count low. It grows
# with the row count up to one task per core, and beyond that only when tasks reach MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_TASKS = 10_000

# Binned rows are shuffled in packed batches. Each task gets roughly this many or more, to keep partitions balanced.
PACKS_PER_TASK = 64

# Above this many tasks, histograms are merged on the executors with treeReduce before reaching the driver.
MAX_TASKS_TO_DRIVER = 32
NODES_PER_SCAN = 32

# Number of trees in the first boosting stage, and in each further stage while the validation loss improves. Each
# stage recomputes the residuals from the binned labels, which keeps the lineage of the cached RDD short.
FIRST_ATTEMPT = 100

# Refresh the cached residuals after this many trees. Between refreshes, each scan applies the newer trees on the fly.
TREES_PER_RENEWAL = 5

# Blocks are already bytes, and a serialized storage level would decompress them on every scan.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Spark local property that passes a scan's arguments to its tasks.
SCAN_ARGUMENTS_KEY = "quadra.boosting.scanArguments"

# Threshold for gc.freeze(): well above the objects a task creates, and well below those in a worker's modules.
MAX_UNFROZEN_OBJECTS = 10_000

register_pickle_by_value(__name__)
register_pickle_by_value(InputError.__module__)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    A depth of 5 allows up to 32 leaves. One in ``holdout_every`` training rows is held out for validation. Boosting
    stops once ``patience`` consecutive trees fail to reduce the validation MSE by ``tolerance``, and those trees are
    dropped.
    """

    max_trees: int = 400
    learning_rate: float = 0.08
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    holdout_every: int = 10
    tolerance: float = 1e-7
    patience: int = 10
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.learning_rate <= 2 and 0 <= self.max_depth <= 30):
            raise InputError(
                "The trees need a learning rate above 0 and up to 2, and a depth between 0 and 30"
            )
        if self.max_trees < 1 or self.min_leaf_rows < 1 or self.max_bins < 2:
            raise InputError(
                "Boosting needs at least one tree, one row per leaf and two bins"
            )

    def estimator(self, n_trees: int) -> GBTRegressor:
        """Build an MLlib regressor that trains ``n_trees`` trees with these hyperparameters."""
        return GBTRegressor(
            featuresCol=FEATURES_COL,
            predictionCol=LOG_PRICE_COL,
            lossType="squared",
            maxIter=n_trees,
            # MLlib fits each tree to twice the residual, so halve the step size to get the configured learning rate.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def best_round(self, losses: Sequence[float]) -> int:
        """Return the number of trees with the lowest validation loss before early stopping triggers."""
        best_index = 0
        for index, loss in enumerate(losses):
            if index - best_index > self.patience:
                break
            if loss < losses[best_index] - self.tolerance:
                best_index = index
        return best_index + 1


@dataclass(frozen=True)
class Binning:
    """The bin ``edges`` of each feature, plus the training and validation row counts."""

    edges: list[np.ndarray]
    n_fitted: int
    n_held_out: int

    @property
    def shape(self) -> tuple[int, int]:
        """The histogram shape, as (number of features, number of bins)."""
        return len(self.edges), max(map(len, self.edges)) + 1

    @property
    def unit(self) -> float:
        """The residual quantization step. Sums are exact in any order as long as residuals average under 32."""
        return 2.0 ** (self.n_fitted.bit_length() - 48)


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset, cached as ``blocks`` that can be reused across fits."""

    spark: SparkSession
    binning: Binning
    blocks: RDD


def fit_boosted_trees(
    split: TemporalSplit, scaler: Scaler, settings: Boosting = Boosting()
) -> GBTRegressionModel:
    """Fit ln(1 + price) on the scaled features of the training rows, pooled over all series."""
    rows = build_labelled_rows(split.train, scaler, settings.seed)
    # Offset by the minimum hash so that at least that row stays in the training set.
    min_hash = rows.agg(F.min("draw")).collect()[0][0]
    is_held_out = (F.col("draw") - min_hash) % settings.holdout_every == 1
    with binned_rows(
        rows.withColumn("is_held_out", is_held_out), settings.max_bins
    ) as binned:
        return fit_with_early_stopping(binned, settings)


def fit_with_early_stopping(rows: BinnedRows, settings: Boosting) -> GBTRegressionModel:
    """Fit on the output of ``binned_rows``. Validation rows are only used to choose the number of trees."""
    if rows.blocks.getNumPartitions() == 1:
        # A single partition needs no cross-partition aggregation, so train in one task instead of one job per level.
        trees = rows.blocks.mapPartitions(
            partial(_boost_partition, rows.binning, settings)
        ).collect()
    else:
        with closing(_CachedResiduals(rows.blocks)) as residuals:
            trees = _boost(residuals.scan, rows.binning, settings)
    return mllib_model(
        rows.spark, trees, rows.binning.edges, settings.estimator(len(trees))
    )


def build_labelled_rows(
    rows: DataFrame, scaler: Scaler, seed: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the scaled ``features`` array, the ``label`` and a seeded row hash (``draw``) used for sampling."""
    features = F.expr(f"array({', '.join(scaler.scaled_sql())})")
    row_hash = F.xxhash64(
        F.lit(seed), "id", "date", TARGET_COL, *map(column, scaler.features)
    )
    sampling_key = F.shiftrightunsigned(row_hash, 1).alias("draw")
    return rows.select(
        features.alias("features"), log_target().alias("label"), sampling_key, *keep
    )


def build_mllib_rows(
    rows: DataFrame, n_rows: int, scaler: Scaler, seed: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the output of ``build_labelled_rows`` with MLlib feature vectors, evenly repartitioned."""
    vector = array_to_vector(F.col("features")).alias(FEATURES_COL)
    labelled = build_labelled_rows(rows, scaler, seed, keep).select(
        vector, "label", "draw", *keep
    )
    return labelled.repartition(_task_count(rows.sparkSession, n_rows))


def _task_count(spark: SparkSession, n_rows: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / MAX_ROWS_PER_TASK / n_cores)
    return max(
        min(
            math.ceil(n_rows / min(MIN_ROWS_PER_TASK, max_group_rows(spark))),
            n_waves * n_cores,
            MAX_TASKS,
        ),
        1,
    )


@contextmanager
def binned_rows(rows: DataFrame, max_bins: int) -> Iterator[BinnedRows]:
    """Bin the output of ``build_labelled_rows`` and keep it cached until the context exits.

    ``rows`` must have an ``is_held_out`` column. Binning is map-side, so only the bins and labels are shuffled.
    """
    binning = _fit_binning(rows, max_bins)
    n_rows = binning.n_fitted + binning.n_held_out
    n_tasks = _task_count(rows.sparkSession, n_rows)
    bin_batches = partial(
        binned_batches, binning.edges, math.ceil(n_rows / n_tasks / PACKS_PER_TASK)
    )
    batches = rows.select("is_held_out", "features", "label").mapInArrow(
        bin_batches, "flags binary, bins binary, labels binary"
    )
    bins_dir = new_mounted_run_dir(rows.sparkSession, "bins") if n_tasks > 1 else None
    blocks = batches.repartition(n_tasks).rdd.mapPartitions(
        partial(blocks_of, binning.edges, binning.unit, bins_dir)
    )
    blocks.persist(BLOCK_STORAGE_LEVEL)
    try:
        blocks.count()
        yield BinnedRows(rows.sparkSession, binning, blocks)
    finally:
        blocks.unpersist()


def _fit_binning(rows: DataFrame, max_bins: int) -> Binning:
    """Compute bin edges from a sample of about ``max_bins`` squared rows, as MLlib does.

    Rows are sampled by hash, so the result does not depend on partitioning.
    """
    is_train = ~F.col("is_held_out")
    counts = (
        F.count_if(is_train),
        F.count_if("is_held_out"),
        F.approx_count_distinct(F.when(is_train, F.col("draw"))),
    )
    n_train, n_held_out, n_distinct_hashes = rows.agg(*counts).collect()[0]
    hash_threshold = min(
        2**63 * max(max_bins**2, 10_000) // min(n_train, n_distinct_hashes), 2**63 - 1
    )
    n_bins = min(max_bins, n_train)
    edges = (
        rows.filter(is_train & (F.col("draw") <= hash_threshold))
        # A non-outer explode would repeat all features in a filter, making the generated code too large for the JVM.
        .select(F.posexplode_outer("features").alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .applyInArrow(
            lambda value_counts: bin_edges(n_bins, value_counts),
            "position int, edges array<double>",
        )
    )
    return Binning(
        [np.array(row.edges) for row in sorted(edges.collect())], n_train, n_held_out
    )


class _CachedResiduals:
    """The cached blocks of one fit, with the first ``n_applied`` trees subtracted from their residuals.

    Defining an RDD takes about as long as running it, so the RDDs in ``sums`` are reused between cache refreshes and
    each job only passes new arguments.
    """

    def __init__(self, labels: RDD):
        self.labels = labels
        self.blocks = labels
        self.n_applied = 0
        self.sums = {}
        self.are_few = labels.getNumPartitions() <= MAX_TASKS_TO_DRIVER

    def scan(
        self, corrections: Sequence[Correction], sums_of: Callable[..., Sums], *args
    ) -> Sums:
        """Apply all ``corrections`` and aggregate ``sums_of`` over all blocks in a single job."""
        previous_blocks = self.blocks
        if len(corrections) - self.n_applied >= TREES_PER_RENEWAL:
            is_new_stage = (
                len(corrections) // FIRST_ATTEMPT > self.n_applied // FIRST_ATTEMPT
            )
            source, start = (
                (self.labels, 0) if is_new_stage else (self.blocks, self.n_applied)
            )
            self.blocks = source.map(partial(corrected, corrections[start:])).persist(
                BLOCK_STORAGE_LEVEL
            )
            self.sums, self.n_applied = {}, len(corrections)
        if sums_of not in self.sums:
            self.sums[sums_of] = self.blocks.mapPartitions(
                partial(_sum_partition, sums_of)
            )
        sums_rdd = self.sums[sums_of]
        pickled_args = pickle.dumps([*args, corrections[self.n_applied :]])
        sums_rdd.context.setLocalProperty(
            SCAN_ARGUMENTS_KEY, b64encode(pickled_args).decode()
        )
        try:
            return (
                reduce(add_sums, sums_rdd.collect())
                if self.are_few
                else sums_rdd.treeReduce(add_sums)
            )
        finally:
            if previous_blocks not in (self.blocks, self.labels):
                previous_blocks.unpersist()

    def close(self) -> None:
        """Unpersist this fit's residuals and clear the scan arguments so that later jobs do not inherit them."""
        self.labels.context.setLocalProperty(SCAN_ARGUMENTS_KEY, None)
        if self.blocks is not self.labels:
            self.blocks.unpersist()


def _sum_partition(sums_of: Callable[..., Sums], blocks: Iterable[Block]) -> list[Sums]:
    # Spark runs Python's GC after every task, and traversing the worker's modules takes as long as a scan, so freeze
    # them. Count the unfrozen objects, because counting the frozen ones would traverse them too.
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    args = pickle.loads(
        b64decode(TaskContext.get().getLocalProperty(SCAN_ARGUMENTS_KEY))
    )
    return [sums_of(*args, blocks)]


def _boost_partition(
    binning: Binning, settings: Boosting, blocks: Iterable[Block]
) -> list[Tree]:
    n_applied = 0

    def scan(
        corrections: Sequence[Correction], sums_of: Callable[..., Sums], *args
    ) -> Sums:
        nonlocal blocks, n_applied
        blocks, n_applied = [
            corrected(corrections[n_applied:], block) for block in blocks
        ], len(corrections)
        return sums_of(*args, [], blocks)

    return _boost(scan, binning, settings)


def _boost(
    scan: Callable[..., Sums], binning: Binning, settings: Boosting
) -> list[Tree]:
    """Run the boosting loop and return the trees up to the best round.

    The root histogram is aggregated once, then updated incrementally by subtracting each tree's contribution.
    """
    trees, corrections, losses = [], [], []

    def compute_histograms(splits: Splits, nodes: list[int]) -> np.ndarray:
        return np.stack(
            scan(corrections, node_sums, binning.shape, splits, nodes), axis=1
        ).astype(np.int64)

    (root,) = compute_histograms({}, [ROOT])
    while True:
        tree = _TreeBuilder(root, settings.learning_rate if trees else 1.0)
        tree.grow(compute_histograms, settings)
        trees.append((tree.splits, np.array(tree.totals) * [1, binning.unit]))
        if not binning.n_held_out:
            return trees
        corrections.append((tree.splits, np.array(tree.amounts, np.int64)))
        excess, squared_error = scan(
            corrections, closing_sums, binning.shape, tree.splits, tree.excess
        )
        root[1] -= tree.taken + excess
        losses.append(squared_error * binning.unit**2 / binning.n_held_out)
        best_n_trees = settings.best_round(losses)
        if (
            best_n_trees + settings.patience <= len(trees)
            or len(trees) == settings.max_trees
        ):
            return trees[:best_n_trees]


class _TreeBuilder:
    """Builds one tree, tracking its ``splits`` and each node's ``totals`` and residual update (``amounts``).

    ``taken`` is the update to subtract from the root histogram's residual sums, by feature and bin. Leaves at maximum
    depth have no histograms, so both siblings are counted with the larger sibling's update. The smaller sibling's
    difference from it is recorded in ``excess`` and is not included in ``taken``.
    """

    def __init__(self, root: np.ndarray, learning_rate: float):
        self.root = root
        self.rate = learning_rate
        self.taken = np.zeros_like(root[0])
        self.splits = {}
        self.totals = []
        self.amounts = []
        self.excess = {}
        self._add_node(root[:, 0].sum(axis=1).astype(float))

    def grow(
        self,
        compute_histograms: Callable[[Splits, list[int]], np.ndarray],
        settings: Boosting,
    ) -> None:
        """Split leaves until no split has positive gain or the maximum depth is reached."""
        pending = [(ROOT, 0, self.root)]
        while pending:
            batch, pending, parents = (
                pending[-NODES_PER_SCAN:],
                pending[:-NODES_PER_SCAN],
                [],
            )
            for node, depth, histogram in batch:
                split = (
                    best_split(histogram, settings.min_leaf_rows)
                    if settings.max_depth
                    else None
                )
                if split is None:
                    self.taken += self.amounts[node] * histogram[0]
                    continue
                smaller, larger = self._split(node, *split)
                if depth + 1 < settings.max_depth:
                    parents.append((smaller, larger, depth + 1, histogram))
                else:
                    self.taken += self.amounts[larger] * histogram[0]
                    self.excess[smaller] = self.amounts[smaller] - self.amounts[larger]
            if parents:
                child_histograms = compute_histograms(
                    self.splits, [smaller for smaller, *_ in parents]
                )
                for (smaller, larger, depth, histogram), child_histogram in zip(
                    parents, child_histograms
                ):
                    pending += [
                        (smaller, depth, child_histogram),
                        (larger, depth, histogram - child_histogram),
                    ]

    def _split(
        self, node: int, feature: int, last_bin: int, left_totals: np.ndarray
    ) -> list[int]:
        """Split ``node`` and return its two children, the one with fewer rows first."""
        children = [
            self._add_node(left_totals),
            self._add_node(self.totals[node] - left_totals),
        ]
        self.splits[node] = feature, last_bin, children[0]
        return sorted(children, key=lambda child: self.totals[child][0])

    def _add_node(self, totals: np.ndarray) -> int:
        self.totals.append(totals)
        self.amounts.append(round(self.rate * totals[1] / totals[0]))
        return len(self.totals) - 1

"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing, trained on a trusted corpus.

Each word is predicted from the previous two. There is no vocabulary cutoff: every training word appears in the
n-grams, however rare it is. Only out-of-vocabulary words are scored by their word shape.

Counts are partitioned by middle word across a square grid of shards. Hot words are further partitioned by first word
across a grid row, and their bigrams are replicated to every shard in that row, so a context never spans shards. Only
the common words are broadcast, to give them compact keys. For scoring, each task sends its documents' trigrams and
rare words to their shards, where they are joined to the counts, and the results are summed per document. The text
itself is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quadra.llm.batches import (
    lengths_to_offsets,
    release_memory,
    iter_text_slices,
    split_words,
)
from quadra.llm.ngrams import (
    FIRST_WORD,
    N_SHAPES,
    ShardGrid,
    trailing_bigrams,
    hash_of,
    encode_words,
    pack_ngrams,
    extract_trigrams,
    unpack_ngrams,
    word_ids,
)
from quadra.llm.smoothing import (
    NgramTable,
    NgramOrder,
    UnigramModel,
    unique_with_inverse,
    estimate_discounts,
    count_of_counts,
)
from quadra.runtime import (
    get_max_broadcast_bytes,
    session_settings,
    get_shuffle_partitions,
)
from quadra.schema import InputError
from quadra.sources.tables import materialize_table

COUNT_SCHEMA = "kind int, shard int, grams binary"
MIN_GRID_SIDE = 4

# Spark copies each row several times, so a shard's counts are split into rows of at most this many n-grams.
GRAMS_PER_ROW = 2**14

# Parquet buffers a whole page and row group in memory, and by default checks their size only every 100 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**21,
    "parquet.page.size": 2**16,
    "parquet.page.size.row.check.min": 1,
}

# Number of packed trigram rows whose bigrams are counted together.
ROWS_PER_COUNT = 32

# Partial counts are buffered until they exceed this fraction of the counts already merged.
MAX_UNMERGED_RATIO = 0.4

# A word that would fill more than this fraction of an average shard is partitioned across a grid row.
HOT_WORD_RATIO = 0.25

# Grid columns are scored in this many passes, so each pass's shuffle data can be released before the next.
N_PASSES = 4

# Large inputs are scored in this many parts. Each part reshuffles the counts, but tokenizes only its own texts.
N_PARTS = 2

# Large counts are replicated to more tasks only if each replica scores this many times the training corpus size.
TEXT_PER_COPY = 4

# Packed row types, in the order a scoring task receives them.
BIGRAM_SPECTRUM, BIGRAM_COUNTS, TRIGRAM_COUNTS, UNIGRAM_COUNTS, POSTINGS = range(5)


@dataclass(frozen=True)
class GlobalEstimates:
    """Corpus-wide statistics needed by every shard. Their size is independent of the corpus size."""

    unigrams: UnigramModel
    common_counts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model. ``unigrams``, ``bigrams`` and ``trigrams`` hold each shard's packed counts in bounded-size rows.

    Each bigram stores the unigram count of its last word as a third key.
    """

    vocabulary: Broadcast
    grid: ShardGrid
    trusted_bytes: int
    shard_words: np.ndarray
    unigrams: DataFrame
    bigrams: DataFrame
    trigrams: DataFrame
    shared: GlobalEstimates

    def log_perplexities(self, texts: DataFrame) -> DataFrame:
        """Return the mean surprisal in nats as ``log_perplexity`` for each ``key`` in ``texts`` (key bigint, text).

        The end-of-text token is also predicted, so null and empty texts get a score. Rows with the same key are
        averaged together.
        """
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
        n_parts = (
            N_PARTS if text_bytes > get_max_broadcast_bytes(texts.sparkSession) else 1
        )
        n_tasks = self.tasks_per_shard(text_bytes / n_parts)
        part_dfs = [
            texts.filter(F.pmod(F.xxhash64("key"), n_parts) == part_idx)
            for part_idx in range(n_parts)
        ]
        pass_dfs = [
            self._surprisals(part_df, n_tasks, pass_idx)
            for part_df in part_dfs
            for pass_idx in range(N_PASSES)
        ]
        surprisals_df = reduce(
            DataFrame.unionByName,
            [materialize_table(pass_df, "surprisals") for pass_df in pass_dfs],
        )
        return surprisals_df.groupBy("key").agg(
            (F.sum("millinats") / F.sum("n") / 1000).alias("log_perplexity")
        )

    def tasks_per_shard(self, text_bytes: float) -> np.ndarray:
        """Return each shard's task count for scoring ``text_bytes`` of text, proportional to its share of the words.

        The shard's counts are shuffled to each of its tasks, so replication is kept small relative to the text.
        """
        spark = self.trigrams.sparkSession
        n_replicas = max(
            text_bytes / TEXT_PER_COPY, get_max_broadcast_bytes(spark)
        ) / max(self.trusted_bytes, 1)
        n_tasks = min(n_replicas * len(self.shard_words), get_shuffle_partitions(spark))
        return np.maximum(
            np.rint(self.shard_words / max(self.shard_words.sum(), 1) * n_tasks), 1
        ).astype(np.int64)

    def _surprisals(
        self, texts: DataFrame, n_tasks: np.ndarray, pass_idx: int
    ) -> DataFrame:
        """Return partial sums of surprisal (``millinats``) and predictions (``n``) per ``key`` for one pass."""
        is_due = np.arange(self.grid.side**2) // self.grid.side % N_PASSES == pass_idx
        task_offsets = lengths_to_offsets(n_tasks * is_due).tolist()
        start_task, end_task = (
            F.expr(f"array({', '.join(map(str, task_offsets))})[shard + {step}]")
            for step in (0, 1)
        )

        build_postings = partial(_build_postings, self.vocabulary, self.grid, is_due)
        postings_df = texts.mapInArrow(build_postings, f"{COUNT_SCHEMA}, keys binary")
        postings_df = postings_df.withColumn(
            "task", start_task + F.spark_partition_id() % (end_task - start_task)
        )
        counts_df = (
            reduce(DataFrame.unionByName, [self.bigrams, self.trigrams, self.unigrams])
            .select("kind", "shard", "grams")
            .filter(F.col("shard").isin(np.flatnonzero(is_due).tolist()))
            .withColumn("task", F.explode(F.sequence(start_task, end_task - 1)))
        )
        combined_df = postings_df.unionByName(counts_df, allowMissingColumns=True)
        combined_df = combined_df.repartitionById(
            task_offsets[-1], "task"
        ).sortWithinPartitions("kind")
        scores_df = combined_df.mapInArrow(
            partial(_score_shard, self.shared), "key bigint, millinats bigint, n bigint"
        )
        return scores_df.groupBy("key").agg(
            F.sum("millinats").alias("millinats"), F.sum("n").alias("n")
        )


def fit_trigram_model(
    trusted_df: DataFrame, n_words: int = 8192, words_per_shard: int = 4_000_000
) -> TrigramModel:
    """Fit a model on ``trusted_df.text``. The ``n_words`` most frequent words get compact keys, only to save space.

    The grid scales with the corpus so that each shard covers about ``words_per_shard`` words. An empty corpus
    gives all words equal probability.
    """
    if n_words < 0:
        raise InputError("The number of common words cannot be negative")
    texts = trusted_df.select("text")
    word_counts_df = (
        texts.mapInArrow(_count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts_df = materialize_table(word_counts_df, "words")
    top_words = dict(
        word_counts_df.orderBy(F.desc("n"), "word").limit(n_words).collect()
    )
    vocabulary = trusted_df.sparkSession.sparkContext.broadcast(
        pa.array(list(top_words), pa.large_string())
    )
    corpus_sizes = word_counts_df.agg(
        F.sum("n"), F.sum((F.octet_length("word") + 1) * F.col("n"))
    ).collect()[0]
    total_words, trusted_bytes = (size or 0 for size in corpus_sizes)
    grid_side = max(math.ceil(math.sqrt(total_words / words_per_shard)), MIN_GRID_SIDE)
    grid = ShardGrid(
        grid_side,
        FIRST_WORD
        + sum(
            n > HOT_WORD_RATIO * total_words / grid_side**2 for n in top_words.values()
        ),
    )

    trigrams_df = _sum_counts(
        texts.mapInArrow(partial(_count_trigrams, vocabulary, grid), COUNT_SCHEMA)
    )
    with session_settings(trusted_df.sparkSession, SMALL_ROW_GROUP_OPTIONS):
        trigrams_df = materialize_table(trigrams_df, "trigrams")
        lower_orders_df = materialize_table(
            _compute_lower_order_counts(trigrams_df, grid), "lower-orders"
        )
    bigrams_df, unigrams_df, spectrum_df = (
        lower_orders_df.filter(F.col("kind") == kind)
        for kind in (BIGRAM_COUNTS, UNIGRAM_COUNTS, BIGRAM_SPECTRUM)
    )
    spectrum_df = spectrum_df.mapInArrow(
        partial(_extract_common_word_counts, 4), "word bigint, n bigint"
    )
    shape_counts_df = (
        word_counts_df.mapInArrow(_count_word_shapes, "shape bigint, n bigint")
        .groupBy("shape")
        .sum("n")
    )
    n_ids = FIRST_WORD + len(top_words)
    global_estimates = GlobalEstimates(
        unigrams=_estimate_unigrams(
            unigrams_df, _collect_dense_counts(shape_counts_df, N_SHAPES)
        ),
        common_counts=_collect_dense_counts(
            unigrams_df.mapInArrow(
                partial(_extract_common_word_counts, n_ids), "word bigint, n bigint"
            ),
            n_ids,
        ),
        bigram_discounts=estimate_discounts(
            _collect_dense_counts(spectrum_df, 4).tolist()
        ),
        trigram_discounts=_compute_discounts(trigrams_df),
    )
    shard_words = _collect_dense_counts(
        trigrams_df.groupBy("shard").sum("total"), grid_side**2
    )
    return TrigramModel(
        vocabulary,
        grid,
        trusted_bytes,
        shard_words,
        unigrams_df,
        bigrams_df,
        trigrams_df,
        global_estimates,
    )


def _collect_dense_counts(counts_df: DataFrame, size: int) -> np.ndarray:
    """Collect up to ``size`` (index, count) rows into a dense array."""
    values = np.zeros(size, np.int64)
    for index, count in counts_df.collect():
        values[index] = count
    return values


def _compute_discounts(counts_df: DataFrame) -> np.ndarray:
    totals = counts_df.agg(
        *[F.sum(F.col("spectrum")[index]) for index in range(4)]
    ).collect()[0]
    return estimate_discounts([total or 0 for total in totals])


def _estimate_unigrams(unigrams: DataFrame, shape_counts: np.ndarray) -> UnigramModel:
    sums = unigrams.agg(
        *map(F.sum, ["total", "size", F.col("spectrum")[0], F.col("spectrum")[1]])
    ).collect()[0]
    total, n_distinct, n_once, n_twice = (value or 0 for value in sums)
    discounts = _compute_discounts(unigrams)
    backoff_mass = (
        discounts @ [0, n_once, n_twice, n_distinct - n_once - n_twice] / total
        if total
        else 1.0
    )
    # The three extra symbols are END, STUTTER and the unknown word.
    n_symbols = shape_counts.sum() + 3
    return UnigramModel(
        discounts,
        total,
        backoff_mass / n_symbols,
        (shape_counts + 1) / (shape_counts + 1).sum(),
    )


def _compute_lower_order_counts(trigrams_df: DataFrame, grid: ShardGrid) -> DataFrame:
    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _aggregate_lower_orders(grid, key[1].as_py(), batches)

    continuations_df = trigrams_df.mapInArrow(
        partial(_count_bigram_continuations, grid), COUNT_SCHEMA
    )
    return _sum_counts(
        _group_by_shard(continuations_df).applyInArrow(aggregate_shard, COUNT_SCHEMA)
    )


def _group_by_shard(counts_df: DataFrame) -> GroupedData:
    return counts_df.repartitionById(
        get_shuffle_partitions(counts_df.sparkSession), "shard"
    ).groupBy("kind", "shard")


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    def sum_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _sum_shard_counts(key, batches, GRAMS_PER_ROW)

    schema = f"{COUNT_SCHEMA}, spectrum array<bigint>, total bigint, size bigint"
    return _group_by_shard(counts_df).applyInArrow(sum_shard, schema)


def _sum_shard_counts(
    key: tuple[pa.Scalar, ...],
    batches: Iterator[pa.RecordBatch],
    max_grams: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's counts into rows of up to ``max_grams``. N-grams are clustered by word for better compression."""
    grams, counts = _sum_partial_counts(batches)
    release_memory()
    order = np.argsort((grams[0] << 32 | grams[-1].astype(np.uint32)).view(np.uint64))
    for values in (*grams, counts):
        values[:] = values[order]
    del order
    n_rows = math.ceil(len(counts) / (max_grams or len(counts)))
    for row_grams, row_counts in zip(
        np.array_split(grams, n_rows, axis=1), np.array_split(counts, n_rows)
    ):
        summary = {
            "spectrum": [count_of_counts(row_counts)],
            "total": [row_counts.sum()],
            "size": [len(row_counts)],
        }
        yield _build_shard_batch(
            key[0].as_py(),
            [key[1].as_py()],
            grams=[pack_ngrams(row_grams, row_counts)],
            **summary,
        )


def _sum_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum one shard's partial counts, merging incrementally to keep memory proportional to the result."""
    release_memory()
    parts, n_unmerged, merge_threshold = [], 0, 0
    for part in _unpack_batches(batches):
        parts.append(part)
        n_unmerged += len(part[1])
        if n_unmerged > merge_threshold:
            parts = [_merge_partial_counts(parts)]
            n_unmerged = 0
            merge_threshold = MAX_UNMERGED_RATIO * len(parts[0][1])
    return _merge_partial_counts(parts) if n_unmerged else parts[0]


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_ngrams(_as_memoryview(packed))
        for batch in batches
        for packed in batch["grams"]
    )


def _as_memoryview(packed: pa.BinaryScalar) -> memoryview:
    return memoryview(packed.as_buffer()).cast("B")


def _merge_partial_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the partial counts and clear ``parts``. Keys are concatenated one row at a time to avoid a full copy."""
    grams, counts = zip(*parts)
    parts.clear()
    indices, sums = _sum_by_hash(np.concatenate(list(map(hash_of, grams))), counts)
    del counts
    release_memory()
    merged = np.empty((len(grams[0]), len(indices)), np.int64)
    for row, keys in zip(merged, zip(*grams)):
        np.concatenate(keys).take(indices, out=row, mode="clip")
    return merged, sums


def _count_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts."""
    indices, counts = _sum_by_hash(hash_of(grams))
    return grams.take(indices, axis=1), counts


def _sum_by_hash(
    hashes: np.ndarray, counts: Sequence[np.ndarray] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash and the sum of its ``counts``, which are given in chunks or default to 1."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    del hashes
    sums = (
        np.add.reduceat(np.concatenate(counts)[order], starts)
        if counts
        else np.diff(starts, append=len(order))
    )
    return order[starts], sums


def _build_shard_batch(
    kind: int, shards: Sequence[int], **columns: list
) -> pa.RecordBatch:
    key_columns = {
        "kind": pa.array([kind] * len(shards), pa.int32()),
        "shard": pa.array(shards, pa.int32()),
    }
    return pa.record_batch({**key_columns, **columns})


def _group_indices_by_shard(shards: np.ndarray) -> dict[int, np.ndarray]:
    """Map each shard id to the indices where it occurs in ``shards``."""
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    groups = np.split(order, np.cumsum(np.bincount(shards))[:-1])
    return {shard: indices for shard, indices in enumerate(groups) if len(indices)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        word_counts = pc.value_counts(split_words(texts)[0])
        yield pa.record_batch(
            {
                "word": word_counts.field("values").cast(pa.string()),
                "n": word_counts.field("counts"),
            }
        )


def _count_word_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].cast(pa.large_string())
        shapes, counts = np.unique(
            word_ids(words, np.arange(len(words)), words[:0]), return_counts=True
        )
        yield pa.record_batch({"shape": shapes, "n": counts})


def _build_count_batch(
    kind: int,
    grams: np.ndarray,
    counts: np.ndarray,
    indices_by_shard: dict[int, np.ndarray],
) -> pa.RecordBatch:
    packed = [
        pack_ngrams(grams.take(indices, axis=1), counts[indices])
        for indices in indices_by_shard.values()
    ]
    return _build_shard_batch(kind, list(indices_by_shard), grams=packed)


def _count_trigrams(
    vocabulary: Broadcast, grid: ShardGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        words, doc_indices = split_words(texts)
        _, word_keys = encode_words(words, doc_indices, vocabulary.value)
        grams, counts = _count_ngrams(
            extract_trigrams(word_keys, doc_indices, len(texts))[0]
        )
        yield _build_count_batch(
            TRIGRAM_COUNTS,
            grams,
            counts,
            _group_indices_by_shard(grid.of_trigrams(grams)),
        )


def _count_bigram_continuations(
    grid: ShardGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the distinct words preceding each bigram, per chunk of trigrams, and shard the counts by last word."""
    bigram_rows = (
        trailing_bigrams(trigrams) for trigrams, _ in _unpack_batches(batches)
    )
    while chunk := list(islice(bigram_rows, ROWS_PER_COUNT)):
        grams, counts = _count_ngrams(np.hstack(chunk))
        del chunk
        yield _build_count_batch(
            BIGRAM_COUNTS,
            grams,
            counts,
            _group_indices_by_shard(grid.of_words(grams[-1])),
        )
        del grams, counts


def _aggregate_lower_orders(
    grid: ShardGrid, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Derive all lower-order statistics from one last-word shard of bigrams, so that it need not be persisted.

    The bigram count-of-counts (spectrum) is keyed by array index and sent to a single shard to be summed.
    """
    grams, counts = _sum_partial_counts(batches)
    yield _reshard_bigrams_by_context(grid, grams, counts)
    yield _count_word_continuations(shard, grams)
    yield _build_shard_batch(
        BIGRAM_SPECTRUM,
        [0],
        grams=[pack_ngrams(np.arange(4)[None], np.array(count_of_counts(counts)))],
    )


def _reshard_bigrams_by_context(
    grid: ShardGrid, grams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Reshard bigrams from last word to context, attaching the last word's unigram count to each."""
    _, last_word_idx = unique_with_inverse(grams[-1])
    indices, shards = grid.of_bigrams(grams)
    indices_by_shard = {
        shard: indices[selected]
        for shard, selected in _group_indices_by_shard(shards).items()
    }
    del indices, shards
    return _build_count_batch(
        BIGRAM_COUNTS,
        np.vstack([grams, np.bincount(last_word_idx)[last_word_idx]]),
        counts,
        indices_by_shard,
    )


def _count_word_continuations(shard: int, grams: np.ndarray) -> pa.RecordBatch:
    """Count the distinct words preceding each word in a last-word shard."""
    return _build_shard_batch(
        UNIGRAM_COUNTS, [shard], grams=[pack_ngrams(*_count_ngrams(grams[-1:]))]
    )


def _extract_common_word_counts(
    n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (words,), counts in _unpack_batches(batches):
        is_common = words.view(np.uint64) < n_ids
        yield pa.record_batch({"word": words[is_common], "n": counts[is_common]})


def _extract_trigrams_and_rare_words(
    texts: pa.Array, vocabulary: pa.Array, grid: ShardGrid
) -> tuple[np.ndarray, ...]:
    """Return the n-grams to look up, with their document indices and shards. A rare word is (shape, shape, key)."""
    words, word_doc_indices = split_words(texts)
    ids, word_keys = encode_words(words, word_doc_indices, vocabulary)
    rare_idx = np.flatnonzero(ids < N_SHAPES)
    trigrams, doc_indices = extract_trigrams(word_keys, word_doc_indices, len(texts))
    shards = np.append(grid.of_trigrams(trigrams), grid.of_words(word_keys[rare_idx]))
    return (
        np.hstack([trigrams, [ids[rare_idx], ids[rare_idx], word_keys[rare_idx]]]),
        np.append(doc_indices, word_doc_indices[rare_idx]),
        shards,
    )


def _build_postings(
    vocabulary: Broadcast,
    grid: ShardGrid,
    is_due: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text slice and active shard: document keys, plus trigrams and rare words indexing those keys."""
    for batch, texts in iter_text_slices(batches):
        grams, doc_indices, shards = _extract_trigrams_and_rare_words(
            texts, vocabulary.value, grid
        )
        doc_keys = batch["key"].to_numpy()
        packed = []
        shard_doc_keys = []
        active_shards = {
            shard: indices
            for shard, indices in _group_indices_by_shard(shards).items()
            if is_due[shard]
        }
        for indices in active_shards.values():
            is_present = np.bincount(doc_indices[indices], minlength=len(doc_keys)) > 0
            packed.append(
                pack_ngrams(
                    grams.take(indices, axis=1),
                    (np.cumsum(is_present) - 1)[doc_indices[indices]],
                )
            )
            shard_doc_keys.append(doc_keys[is_present].astype("<i8").tobytes())
        if active_shards:
            yield _build_shard_batch(
                POSTINGS, list(active_shards), grams=packed, keys=shard_doc_keys
            )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))


def _build_hash_columns(
    kind: int, grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hash and count columns for a shard's lookup table of the given ``kind``."""
    if kind == UNIGRAM_COUNTS:
        return hash_of(grams), _downcast_counts(counts)
    if kind == BIGRAM_COUNTS:
        return (
            hash_of(grams[:1]),
            hash_of(grams[:2]),
            _downcast_counts(counts),
            _downcast_counts(grams[2]),
        )
    return hash_of(grams[:2]), hash_of(grams), _downcast_counts(counts)


class _ModelShard:
    """In-memory count tables for one shard. Each table is empty until loaded."""

    def __init__(self, shared: GlobalEstimates):
        self.shared = shared
        for kind in (BIGRAM_COUNTS, TRIGRAM_COUNTS, UNIGRAM_COUNTS):
            self.read(
                kind, [pack_ngrams(np.empty((3, 0), np.int64), np.empty(0, np.int64))]
            )

    def read(self, kind: int, rows: Iterable[bytes | memoryview]) -> None:
        """Load all counts of one kind. Keys dominate memory usage, so they are hashed one row at a time."""
        columns = list(
            map(
                np.concatenate,
                zip(
                    *[
                        _build_hash_columns(kind, *unpack_ngrams(packed))
                        for packed in rows
                    ]
                ),
            )
        )
        release_memory()
        if kind == UNIGRAM_COUNTS:
            self.word_counts = NgramTable(*columns)
        elif kind == BIGRAM_COUNTS:
            self.bigrams = NgramOrder(self.shared.bigram_discounts, columns)
        else:
            self.trigrams = NgramOrder(self.shared.trigram_discounts, columns)

    def in_context(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each last word's conditional probability, divided by its unigram probability if the word is rare.

        The rare word's own shard supplies that factor through ``alone``. For an unseen bigram the factor cancels
        out, so the word's count is not needed here.
        """
        bigrams = trailing_bigrams(trigrams)
        common_counts = self.shared.common_counts
        is_rare = trigrams[-1].view(np.uint64) >= len(common_counts)
        bigram_counts, last_word_counts = self.bigrams.counts.find(bigrams)
        unigram_counts = np.where(
            is_rare, last_word_counts, common_counts[np.where(is_rare, 0, trigrams[-1])]
        )
        unigram_probs = self.shared.unigrams.of_counts(unigram_counts)
        (trigram_counts,) = self.trigrams.counts.find(trigrams)
        bigram_probs = self.bigrams.interpolate(bigrams, bigram_counts, unigram_probs)
        trigram_probs = self.trigrams.interpolate(
            trigrams, trigram_counts, bigram_probs
        )
        return trigram_probs / np.where(is_rare, unigram_probs, 1.0)

    def alone(self, rare_words: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each rare word."""
        return self.shared.unigrams.of_words(
            *self.word_counts.find(rare_words[-1:]), rare_words[0]
        )


def _score_shard(
    shared: GlobalEstimates, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard's counts, which arrive first, then score the streamed postings against them."""
    release_memory()
    shard = _ModelShard(shared)
    rows = (
        row
        for batch in batches
        for row in zip(batch["kind"].to_pylist(), batch["grams"], batch["keys"])
    )
    for kind, kind_rows in groupby(rows, itemgetter(0)):
        if kind != POSTINGS:
            shard.read(kind, (_as_memoryview(packed) for _, packed, _ in kind_rows))
            release_memory()
            continue
        for _, packed, packed_keys in kind_rows:
            grams, doc_indices = unpack_ngrams(packed.as_py())
            # Shapes have the lowest ids, so packing sorts the rare words first.
            n_rare = np.count_nonzero(grams[0].view(np.uint64) < N_SHAPES)
            probs = np.append(
                shard.alone(grams[:, :n_rare]), shard.in_context(grams[:, n_rare:])
            )
            # Round to integers so the total does not depend on summation order.
            millinats = np.rint(np.bincount(doc_indices, -1000 * np.log(probs))).astype(
                np.int64
            )
            doc_keys = np.frombuffer(packed_keys.as_py(), "<i8")
            n_predicted = np.bincount(doc_indices[n_rare:], minlength=len(doc_keys))
            yield pa.record_batch(
                {"key": doc_keys, "millinats": millinats, "n": n_predicted}
            )

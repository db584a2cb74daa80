"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list, a permutation of the slots of a prime-sized lookup table. In round-robin order,
each shard takes the first unassigned slot on its list. This balances the table as evenly as whole slots allow,
and adding or removing a shard reassigns few slots among the remaining shards.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quadra.functions.names import column
from quadra.schema import InputError
from quadra.sources.tables import create_small_dataframe

# Shard ids, or a mapping from shard id to weight (slots assigned per round) if capacities differ.
Shards = Iterable[int] | Mapping[int, int]

TABLE_SIZE = 65537

# The table is broadcast, so its size is capped. This allows 100 slots per shard for 20,000 shards.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Keep ``size`` fixed when the shards change, or every document is remapped."""
    weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    fill_order = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise InputError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(fill_order) <= size:
        raise InputError(f"There must be from 1 to {size} shards, counted by weight")

    preferences = {shard: _slot_permutation(shard, size) for shard in weights}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(fill_order), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(docs: DataFrame, shards: Shards, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    The shard key is ``doc_id``, so a document keeps its shard when its text is edited and duplicate rows go to the
    same shard. Rows with a null id are sharded by their text, which may also be null or empty.
    """
    lookup = create_small_dataframe(
        docs.sparkSession,
        enumerate(build_lookup_table(shards, size)),
        "slot int, shard int",
    )
    docs = docs.drop("slot", "shard")
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(_placement_hash(), F.lit(size)).cast("int")
    )
    return docs_with_slot.join(F.broadcast(lookup), "slot", "left").select(
        *map(column, docs.columns), "slot", "shard"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to ``path``, which must not exist, and return the written rows.

    Large shards are split across tasks. Rows in each file are in a deterministic pseudo-random order for training.
    """
    sharded_docs.hint("rebalance", "shard").sortWithinPartitions(
        "shard", _placement_hash()
    ).write.parquet(path, partitionBy="shard")
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return the shard's slot preference order. Any nonzero step visits every slot because ``size`` is prime."""
    offset = xxh64_intdigest(f"offset {shard}".encode())
    step = xxh64_intdigest(f"step {shard}".encode())
    return (slot % size for slot in count(offset % size, step % (size - 1) + 1))


def _placement_hash() -> Column:
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("string"))
    )

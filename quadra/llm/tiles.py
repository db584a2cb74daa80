"""Tiling for exact all-pairs comparison within buckets, keeping task size bounded regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.operators.skew import lookup_join
from quadra.runtime import materialize

TILE_KEYS = ("low_block", "high_block")


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Split each bucket into blocks of about ``block_rows`` distinct nodes, and create a tile per pair of blocks.

    Each member is assigned a ``block`` and replicated to every tile ``(low_block, high_block)`` containing that
    block, so any two members of a bucket share a tile. A bucket with at most ``block_rows`` rows is a single tile.
    """
    large_buckets = materialize(
        members.groupBy(*bucket_cols).count().filter(F.col("count") > block_rows)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    return (
        lookup_join(members, large_buckets, bucket_cols, sizes=large_buckets)
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("count", "other")
    )

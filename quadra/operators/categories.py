"""Dictionary encoding of names as dense integer ids. Names are compared exactly, and null maps to id -1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.operators.ordering import with_row_index, with_rank
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import UNKNOWN_ID


def build_sorted_dictionary(df: DataFrame, key: str = "bairro") -> DataFrame:
    """Return ``id``, name and ``n_rows`` for each distinct name, with ids assigned from 0 in code point order."""
    counts_df = df.groupBy(column(key)).agg(F.count("*").alias("n_rows"))
    # Null sorts last, so it leaves no gap in the id sequence.
    indexed_df = with_row_index(counts_df, [key], "id")
    known_id = F.when(column(key).isNotNull(), F.col("id"))
    return indexed_df.select(
        _coalesce_unknown_id(known_id).alias("id"), column(key), "n_rows"
    )


def build_first_seen_dictionary(
    df: DataFrame, key: str, line_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return name, ``id`` and ``n_rows`` for each distinct name, with ids assigned from 0 in first-seen order.

    ``line_col`` defines the row order. With ``partition_by``, ids restart in each group.
    """
    has_name = column(key).isNotNull()
    # Null sorts last, so it leaves no gap in the id sequence.
    first_line = F.struct(
        ~has_name, F.min(column(line_col)).isNull(), F.min(column(line_col))
    ).alias("_first_line")
    counts_df = df.groupBy(*partition_by, column(key)).agg(
        first_line, F.count("*").alias("n_rows")
    )
    if not partition_by:
        indexed_df = with_row_index(counts_df, ["_first_line"], "id")
    else:
        ranked_df = with_rank(
            materialize(counts_df), partition_by, ["_first_line"], "id"
        )
        indexed_df = materialize(ranked_df.withColumn("id", F.col("id") - 1))
    return indexed_df.select(
        *partition_by,
        column(key),
        _coalesce_unknown_id(F.when(has_name, F.col("id"))).alias("id"),
        "n_rows"
    )


def with_ids(
    df: DataFrame, dictionary_df: DataFrame, keys: Sequence[str] = ("bairro",)
) -> DataFrame:
    """Append the dictionary's ``id`` to every row, replacing any existing ``id`` column.

    Skewed join keys are detected from the dictionary's ``n_rows``, so ``df`` is scanned only once.
    """
    input_df = df.drop("id")
    key_cols = [column(key) for key in keys]
    key_counts_df = (
        dictionary_df.select(*key_cols, F.col("n_rows").alias("count"))
        if "n_rows" in dictionary_df.columns
        else None
    )
    joined_df = lookup_join(
        input_df, dictionary_df.select(*key_cols, "id"), keys, sizes=key_counts_df
    )
    return joined_df.select(
        *map(column, input_df.columns), _coalesce_unknown_id(F.col("id")).alias("id")
    )


def with_first_seen_ids(
    df: DataFrame, key: str, line_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append an ``id`` assigned in first-seen order. Existing ids stay stable when later lines are appended."""
    return with_ids(
        df,
        build_first_seen_dictionary(df, key, line_col, partition_by),
        [*partition_by, key],
    )


def _coalesce_unknown_id(known_id: Column) -> Column:
    return F.coalesce(known_id, F.lit(UNKNOWN_ID))

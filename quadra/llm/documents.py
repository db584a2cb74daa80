"""Shared helpers for document tables: word counts, document keys and label joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.operators.skew import broadcast_if_small
from quadra.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as zero."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def document_key() -> Column:
    """Return a non-null composite key that identifies a document even if ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_hash_fraction(seed: int) -> Column:
    """Hash the text to a number in [0, 1), so that exact duplicates always fall in the same split."""
    return F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**32)) / 2**32


def as_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document_key`` in the single-column ``keys_df``.

    Rows are deduplicated within each task before the shuffle, so duplicates do not create a hot key.
    """
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_number")
    metadata_hash = F.xxhash64(
        *[column(name).cast("string") for name in docs.columns if name != "text"]
    )
    # Cast both join keys to string so their types match exactly and the join reuses the window's shuffle.
    join_keys_df = keys_df.select(keys_df[0].cast("string").alias(key_col))
    ranked_df = docs.withColumn(key_col, document_key().cast("string")).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(metadata_hash)),
    )
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(join_keys_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def join_labels(df: DataFrame, labels_df: DataFrame, is_good: Column) -> DataFrame:
    """Return the labeled rows of ``df`` with a ``good`` column: whether all labels of the ``doc_id`` satisfy ``is_good``.

    Labels for which ``is_good`` is null are ignored.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id").agg(F.bool_and(is_good).alias("good")).dropna()
    )
    return df.join(broadcast_if_small(materialize(doc_labels_df)), "doc_id")

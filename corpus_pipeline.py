"""From raw documents to packed training sequences: filter, deduplicate, pseudonymize, mix and pack.

Each stage takes ``(spark, docs, folder)``. All but the last preserve the columns of ``docs``, including extra ones.
Nulls, empty texts and duplicate rows are handled as documented by each operator. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quadra.functions.names import column
from quadra.llm.documents import unique_column_name
from quadra.llm.mixing import cyclic_weights, fit_mixture
from quadra.llm.perplexity_filter import drop_high_perplexity_documents
from quadra.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    build_packing_plan,
    with_pseudonyms,
)
from quadra.llm.simhash import drop_near_duplicates
from quadra.runtime import session_builder
from quadra.sources.tables import (
    load_table,
    materialize_table,
    require_safe_overwrite,
    write_table,
)


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop high-perplexity documents, using a model trained on those marked as trusted in the ``labels`` table."""
    return drop_high_perplexity_documents(docs, load_table(spark, folder, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped."""
    return with_pseudonyms(docs, report=unique_column_name(docs, "pseudonyms")).select(
        *map(column, docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample and upsample rows to match the target source weights. Repeated rows keep their ``doc_id``."""
    return fit_mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the chunks of every row, including duplicates, to training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, tables_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="table of the placed pieces")
    args = parser.parse_args()
    spark = session_builder("quadra corpus pipeline").getOrCreate()
    require_safe_overwrite(spark, args.output)
    write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()

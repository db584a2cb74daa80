"""Queries that run the corpus operators with default settings on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm.embedding_dedup import CosineJoinConfig, cluster_embeddings
from quadra.llm.mixing import cyclic_weights, fit_mixture
from quadra.llm.packing import pack_pieces, tokenize_into_pieces
from quadra.llm.perplexity_filter import classify_by_perplexity
from quadra.llm.pseudonyms import pseudonymize
from quadra.llm.quality_rules import apply_quality_rules
from quadra.llm.sharding import assign_shards, write_shards
from quadra.llm.simhash import cluster_by_simhash
from quadra.llm.tokenizer import resolve_tokenizer_path
from quadra.runtime import new_run_dir
from quadra.sources.tables import load_table

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 64

PSEUDONYM_SECRET_CONF = "spark.quadra.pseudonymSecret"
PUBLIC_DEMO_KEY = "quadra trial key"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(load_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count within its label and its near-duplicate cluster."""
    return cluster_embeddings(
        load_table(spark, data_dir, "embeddings"), CosineJoinConfig(threshold=0.98)
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it passes."""
    return classify_by_perplexity(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the source mixture."""
    return fit_mixture(
        load_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).decisions()


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules certified for its language."""
    return apply_quality_rules(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return the written rows."""
    sharded_docs = assign_shards(
        load_table(spark, data_dir, "documents"), range(N_SHARDS)
    )
    return write_shards(sharded_docs, new_run_dir(spark, "shards"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with personal data replaced by pseudonyms."""
    return with_pseudonyms(load_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def with_pseudonyms(docs: DataFrame, report: str = "pseudonyms") -> DataFrame:
    """Pseudonymize ``docs`` with the session's secret key and recompute ``n_chars`` for modified texts."""
    key = docs.sparkSession.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    n_chars = F.when(F.size(report) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return pseudonymize(docs, key or PUBLIC_DEMO_KEY, report).withColumn(
        "n_chars", n_chars
    )

"""Turn raw documents into token ids for training: language, copies, near copies, mix, tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
stored as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, exact, jobs, langid, mixing, simhash
from txnrisk.llm.common import keeper
from txnrisk.sources.tables import scan_table

#: A document stays if its predicted language has at least this share of the posterior.
LEAST_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """``docs`` less the listed ids. Their stored size tells Spark whether to broadcast them."""
    dropped = keeper(docs.sparkSession, stage)(dropped.select(F.col("id").alias("doc_id")), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is uncertain."""
    found = langid.identify_languages(docs, langid.fit_language_model(docs))
    return _without(docs, found.where((F.col("lang_pred") == langid.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)), "keep_known_languages")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact.exact_duplicates(docs).where(~F.col("kept")), "drop_exact_copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.simhash_groups(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE)
    return _without(docs, groups.where(F.col("id") != F.col("component_id")), "drop_near_copies")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut the sources to their target weights; a document taken twice is there twice."""
    return mixing.mixed_documents(docs, jobs.mix_cuts(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of each document of the mix, and a digest of the text that they decode to."""
    encoded = bpe.encode_documents(docs, jobs.default_tokenizer())
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    keep = keeper(spark, "corpus_pipeline")
    docs = scan_table(spark, "documents", data_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs

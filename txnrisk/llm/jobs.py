"""Ready-to-run jobs over landed tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, exact, langid, lm, merkle, mixing, neighbours, quality, repeats, sharding, simhash, urls
from txnrisk.sources.tables import scan_table

#: Weights of the sources in code-point order, dealt in turn, and the size of the mix relative to all words.
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = [5.0, 2.0, 1.0], 1.5, 2.0
SHARD_BYTES = 64 * 2**20
REPEAT_BYTES = 50
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2
VECTOR_COSINE = 0.9
#: Host and path rules of the crawl.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, "documents", data_dir)


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_cuts(docs: DataFrame) -> DataFrame:
    """Where the production mix cuts each source of ``docs``."""
    return mixing.source_cuts(docs, mixing.cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, and its source's target."""
    docs = _documents(spark, data_dir)
    return mixing.taken_words(docs, mix_cuts(docs)).withColumnRenamed("id", "doc_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model log probability of each document, learned from six of seven folds."""
    return lm.score_texts(_documents(spark, data_dir), _fold(7) == 2).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it is in."""
    groups = simhash.simhash_groups(_documents(spark, data_dir), SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier one holds."""
    cut = repeats.remove_repeats(_documents(spark, data_dir), REPEAT_BYTES)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, none above 64 MiB of text."""
    return sharding.assign_shards(_documents(spark, data_dir), SHARD_BYTES).withColumnRenamed("id", "doc_id")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_documents(spark, data_dir), default_tokenizer())
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the labels of three of four folds."""
    docs = _documents(spark, data_dir)
    model = langid.fit_language_model(docs.where(_fold(4) != 2))
    found = langid.identify_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rule cascade keeps it.

    A document with under 50 words, or with over half its words in repeated
    three-word windows, fails before the cascade, which then is not run on it.
    """
    docs = _documents(spark, data_dir)
    order, text = quality.order_rules(docs), F.col("text")
    counted = docs.select(
        "doc_id", "text", quality.word_count(text).alias("n_words"), quality.word_chars(text).alias("word_chars"), quality.symbol_count(text).alias("n_symbols"),
        quality.repeated_lines(text).alias("n_dup_lines"), quality.repeated_words(text).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), False).otherwise(quality.first_failure(text, order).isNull())
    return counted.withColumn("base_failed", failed).withColumn("kept", kept).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for each document among its exact copies."""
    docs = _documents(spark, data_dir)
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).dropDuplicates(["doc_id"])
    return exact.exact_duplicates(docs).withColumnRenamed("id", "doc_id").join(digests, "doc_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document and of the whole table, with a digest of the proof that links them."""
    docs = _documents(spark, data_dir)
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf"))
    proved = merkle.prove_rows(leaves)
    return proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to near copies, and the one that stays of each group."""
    groups = neighbours.near_vectors(scan_table(spark, "embeddings", data_dir), VECTOR_COSINE)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page by its address and its aliases."""
    pages = scan_table(spark, "pages", data_dir)
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = urls.judge_urls(pages, rules, urls.page_links(pages)).withColumnRenamed("url", "judged")
    return pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("judged"))).drop("url", "judged")

"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper

#: Characters hashed in the second step.
PREFIX_CHARS = 128


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and keep the row with the largest id of each group.

    Returns ``id, keep_id, group_size, kept`` with one row per input row.
    Texts sharing a length are compared by the hash of their first characters;
    only those that still tie have their whole content hashed.  Groups are stored
    before rows are joined to them: their size then decides whether they are
    broadcast, and a group with very many rows is split over tasks.

    A null text counts as empty, and empty texts are equal.  Rows repeated with
    the same id are one group and share its verdict.  An empty table gives an
    empty result; other columns are ignored.
    """
    keep = keeper(docs.sparkSession, "exact_duplicates")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", "text", F.octet_length("text").alias("n_bytes"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("start")
    )
    sizes = keep(rows.drop("text"), "sizes")
    starts = sizes.groupBy("n_bytes", "start").count()
    lengths = starts.groupBy("n_bytes").agg(F.sum("count").alias("n")).where("n > 1")
    tied = starts.join(lengths, "n_bytes", "left_semi").where("count > 1")
    tied = keep(tied.select("n_bytes", "start"), "tied")

    again = rows.join(tied, ["n_bytes", "start"]).select("id", F.unhex(F.sha2("text", 256)).alias("digest"))
    again = keep(again, "digests")
    groups = keep(again.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    alone = sizes.join(tied, ["n_bytes", "start"], "left_anti").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    found = again.join(groups, "digest").select("id", "keep_id", "group_size").unionByName(alone)
    return found.withColumn("kept", F.col("id") == F.col("keep_id"))

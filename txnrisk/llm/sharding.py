"""Split documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper

#: Hash bits by which the directory can grow in one pass over the open buckets.
BITS_PER_PASS = 8
HASH_BITS = 63


def _prefix(bits: str, depth) -> F.Column:
    """The first ``depth`` of a column's 63 hash bits, as a number."""
    return F.expr(f"shiftright({bits}, {HASH_BITS} - ({depth}))")


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard whose texts add up to at most ``max_bytes`` of UTF-8.

    Documents are hashed by id and text.  The directory starts with one bucket;
    a bucket over the limit is split on its next hash bit, and no other is, so a
    shard is named by the bits that lead to it.  Each pass sums the open buckets
    for several bits at once and settles the shortest prefixes that fit.

    Returns ``id, n_bytes, shard, depth, shard_bytes`` with one row per input row.
    A null text has no bytes.  A bucket whose rows all share one hash (a single
    text over the limit, or one row repeated) cannot be split and may exceed the
    limit.  An empty table gives an empty result; other columns are ignored.
    """
    keep = keeper(docs.sparkSession, "assign_shards")
    hashed = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1)
    rows = keep(docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), hashed.alias("bits")), "rows")
    shards, depth = None, 0
    while True:
        deep = min(depth + BITS_PER_PASS, HASH_BITS)
        rows = rows.withColumn("cell", _prefix("bits", deep))
        cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("held"), F.min("bits").alias("lo"), F.max("bits").alias("hi"))
        cells = keep(cells, f"cells-{depth}")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep)))).withColumn("prefix", _prefix("lo", "depth"))
        buckets = levels.groupBy("depth", "prefix").agg(F.sum("held").alias("shard_bytes"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        fitting = buckets.where((F.col("shard_bytes") <= max_bytes) | (F.col("lo") == F.col("hi"))).select("depth", "prefix", "shard_bytes")
        settled = levels.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf"))
        settled = keep(settled, f"settled-{depth}")
        name = F.concat(F.lit("b"), F.when(F.col("leaf.depth") == 0, "").otherwise(F.lpad(F.bin("leaf.prefix"), F.col("leaf.depth"), F.lit("0"))))
        done = rows.join(settled, "cell").select("id", "n_bytes", name.alias("shard"), "leaf.depth", "leaf.shard_bytes")
        shards = done if shards is None else shards.unionByName(done)
        if settled.count() == cells.count():
            return shards
        rows = keep(rows.join(settled, "cell", "left_anti").drop("cell"), f"open-{deep}")
        depth = deep


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents under ``path`` with one folder per shard."""
    named = docs.join(shards.select(F.col("id").alias(id_col), "shard"), id_col)
    named.repartition("shard").write.partitionBy("shard").parquet(path)

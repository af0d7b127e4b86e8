"""Merkle manifest of a table: one digest for all rows, and a proof for each row that it belongs there.

Rows are numbered within their group.  At every level the first node of each
run finds its siblings by an equijoin on their computed positions and emits the
parent, so a level costs one join however the rows are spread over groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper

PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when hashed with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def _siblings(index: Column, arity: int) -> Column:
    """Positions that share a parent with the first node of a run."""
    if arity == 2:
        return F.array(index.bitwiseXOR(F.lit(1).cast("long")))
    return F.sequence(index + 1, index + (arity - 1))


def _numbered(rows: DataFrame, order: list[str], keep) -> DataFrame:
    """``rows`` with their ``index`` in their ``group`` from 0, and the group's ``size``.

    Rows are sorted over all tasks by group and ``order``; the position in each
    range plus the rows of the group in earlier ranges is the index, so a large
    group is spread over many tasks.  Equal rows are told apart by a number.
    """
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("group", *order, "tie").sortWithinPartitions("group", *order, "tie")
    ranged = keep(ranged.drop("tie").withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)), "ranges")
    ranges = ranged.groupBy("group", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range")) - F.col("n")
    ranges = keep(ranges.select("group", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size")), "shifts")
    return ranged.join(ranges, ["group", "range"]).withColumn("index", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _levels(nodes: DataFrame, arity: int, keep) -> list[DataFrame]:
    """The levels of every group's tree from its leaves up, each ``group, index, size, node`` and from the second on ``members``."""
    levels, left = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while left > 1:
        live = levels[-1].where("size > 1").select("group", "index", "size", "node")
        first = live.where(F.col("index") % arity == 0).withColumn("sibling", F.explode(_siblings(F.col("index"), arity)))
        others = live.select("group", F.col("index").alias("sibling"), F.col("node").alias("other"))
        met = first.join(others, ["group", "sibling"], "left").groupBy("group", "index", "size", "node").agg(
            F.sort_array(F.collect_list(F.when(F.col("other").isNotNull(), F.struct("sibling", "other")))).alias("others")
        )
        members = F.concat(F.array("node"), F.transform("others", lambda o: o.other))
        parents = met.select(
            "group", F.expr(f"index div {arity}").alias("index"), F.ceil(F.col("size") / arity).alias("size"), F.sha2(F.array_join(members, ""), 256).alias("node"), members.alias("members")
        )
        levels.append(keep(parents, f"level-{len(levels)}"))
        left = -(-left // arity)
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int, keep) -> DataFrame:
    """The leaves beside their ``proof``; ``tops`` has ``group, subroot, root, proof`` for the last node of each group."""
    above = None
    for depth in range(len(levels) - 1, -1, -1):
        nodes = levels[depth]
        found = nodes.where("size = 1").join(tops, "group")
        if above is not None:
            up = above.select("group", F.col("index").alias("run"), F.col("members").alias("met"), "subroot", "root", F.col("proof").alias("rest"))
            slot = (F.col("index") % arity).cast("int")
            step = F.struct(F.array_join(F.slice("met", F.lit(1), slot), "").alias("before"), F.array_join(F.slice("met", slot + 2, F.lit(arity)), "").alias("after"))
            below = nodes.where("size > 1").withColumn("run", F.expr(f"index div {arity}")).join(up, ["group", "run"])
            found = found.unionByName(below.withColumn("proof", F.concat(F.array(step), "rest").cast(PATH)).drop("run", "met", "rest"))
        above = keep(found, f"proofs-{depth}") if depth else found
    return above


def prove_rows(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", arity: int = 8) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the table, and the ``proof`` that leads there.

    ``leaf_col`` holds each row's digest in hex.  In a group, leaves ascend by id
    (null first); while several nodes are left, every ``arity`` of them become
    the SHA-256 of their joined digests, the last run being shorter.  A group's
    last node is its subroot.  The subroots, ordered by group (null first,
    bytewise), are joined the same way into the root.  A proof lists for each
    level the digests before and after the own one, as :func:`fold` takes them.

    Repeated rows are leaves of their own; those with the same id follow the
    order of their digests.  An empty table gives no rows.  All columns of
    ``rows`` are returned, whatever their names, except ``subroot``, ``root`` and
    ``proof``, which are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("subroot", "root", "proof")
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    keep = keeper(spark, "merkle_rows")
    levels = _levels(keep(_numbered(keep(leaves, "leaves"), ["id", "node"], keep), "numbered"), arity, keep)

    keep_tops = keeper(spark, "merkle_groups")
    tops = [level.where("size = 1").select(F.lit("").alias("group"), F.col("group").alias("of"), "node") for level in levels]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    top_levels = _levels(keep_tops(_numbered(tops[0], ["of"], keep_tops), "numbered"), arity, keep_tops)
    root = top_levels[-1].where("size = 1").select("group", F.lit("").alias("subroot"), F.col("node").alias("root"), F.array().cast(PATH).alias("proof"))
    groups = _proofs(top_levels, root, arity, keep_tops).select(F.col("of").alias("group"), F.col("node").alias("subroot"), "root", "proof")
    return _proofs(levels, keep_tops(groups, "groups"), arity, keep).select("row.*", "subroot", "root", "proof")

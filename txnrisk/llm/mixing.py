"""Mix sources to target weights by cutting each source's hash-random order at its word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD, keeper

#: Rows that share one slice of the random order; a slice is the most that one window sorts.
SLICE_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the weights dealt in turn to the sources in code-point order, null last.

    The window runs over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sources.select(F.col(source_col).alias("source")).distinct()
    return listed.select("source", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1).alias("weight"))


def _share_out(sources: DataFrame, total: float) -> float:
    """Words per unit of weight such that ``min(cap, level * weight)`` adds up to ``total``.

    Each pass reshares what capped sources leave over; only sums reach the driver.
    """
    level, capped = 0.0, F.lit(False)
    while True:
        row = sources.agg(F.sum(F.when(capped, F.col("cap"))).alias("full"), F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if not row.open:
            return level
        raised = (total - (row.full or 0.0)) / row.open
        if raised <= level:
            return level
        level, capped = raised, F.col("cap") <= F.lit(raised) * F.col("weight")


def _order(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_col), F.lit(seed))


def source_cuts(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row per source: how often it is taken whole, and where its last pass is cut.

    ``weights`` holds ``source, weight``.  The sources share ``share`` times all
    words by weight, none taking more than ``max_epochs`` times its own.  Documents
    of a source are ordered by a hash of their id; running word totals over slices
    of that order find the slice, and then the document, at which the budget ends.

    Returns ``source, source_size, target, passes, cut_key, cut_id, cut_words``:
    documents before ``(cut_key, cut_id)`` are taken ``passes + 1`` times, and
    ``cut_words`` words of the document at the cut are.  A null source is a source
    of its own; sources without words, or without a weight, have target 0; rows
    repeated with the same id are counted each.  An empty table gives no rows.
    """
    keep = keeper(docs.sparkSession, "source_cuts")
    sizes = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("name"), word_count(F.col(text_col)).alias("size"), _order(id_col, seed).alias("key")), "sizes")
    totals = sizes.groupBy("name").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = totals.join(weights, F.col("name").eqNullSafe(F.col("source")), "left").select(
        "name", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
        F.when(F.col("source_size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).cast("double").alias("weight"),
        F.ceil(F.col("n") / SLICE_ROWS).alias("slices"),
    )
    sources = keep(sources, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(F.col("cap"), F.lit(_share_out(sources, share * total)) * F.col("weight"))
    passes = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    planned = sources.select("name", "source_size", "slices", target.alias("target"), passes.cast("long").alias("passes")).withColumn(
        "rest", F.floor("target") - F.col("passes") * F.col("source_size")
    )
    planned = keep(planned, "planned")

    # The hash is uniform, so equal slices of its range hold about SLICE_ROWS rows each.
    at = ((F.col("key") / F.lit(2.0**64) + F.lit(0.5)) * F.col("slices")).cast("long")
    placed = sizes.join(planned.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of"))).where("rest > 0").withColumn("slice", at)
    slices = placed.groupBy("of", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("slice"))
    cut_slice = slices.withColumn("before", upto - F.col("words")).where("before < rest AND rest <= before + words")
    cut_slice = cut_slice.select(F.col("of").alias("cut_of"), F.col("slice").alias("cut_slice"), "before")

    inside = placed.join(cut_slice, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
    upto = F.sum("size").over(Window.partitionBy("of", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("rest") - F.col("before") - (F.col("upto") - F.col("size"))
    cut = inside.withColumn("upto", upto).withColumn("left", left).where("left > 0 AND left <= size")
    cut = cut.select("of", F.col("key").alias("cut_key"), F.col("id").alias("cut_id"), F.col("left").alias("cut_words"))
    found = planned.join(cut, F.col("name").eqNullSafe(F.col("of")), "left")
    return keep(found.select(F.col("name").alias("source"), "source_size", "target", "passes", "cut_key", "cut_id", "cut_words"), "cuts")


def _with_cuts(docs: DataFrame, cuts: DataFrame, id_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` beside a struct ``_cut`` of their source and their own ``_side`` of it: -1 before, 0 at, 1 after."""
    cut = cuts.select(F.struct(*cuts.columns).alias("_cut"))
    joined = docs.join(cut, F.col(source_col).eqNullSafe(F.col("_cut.source")))
    key = _order(id_col, seed)
    at, here = F.col("_cut.cut_key"), F.col(id_col) == F.col("_cut.cut_id")
    before = (key < at) | ((key == at) & (F.col(id_col) < F.col("_cut.cut_id")))
    return joined.withColumn("_side", F.when(before, -1).when((key == at) & here, 0).otherwise(1))


def taken_words(docs: DataFrame, cuts: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``id, size, source_size, target, taken``: the words that the mix takes of each document, repeats counted."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("name"), word_count(F.col(text_col)).alias("size"))
    last = F.when(F.col("_side") < 0, F.col("size")).when(F.col("_side") == 0, F.least("size", "_cut.cut_words")).otherwise(0)
    taken = F.col("_cut.passes") * F.col("size") + last
    return _with_cuts(rows, cuts, "id", "name", seed).select("id", "size", "_cut.source_size", "_cut.target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, cuts: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as its source's passes take it, with all its columns.

    Documents stay whole: the one at the cut is taken once more in full, so a
    source exceeds its target by less than one document.
    """
    joined = _with_cuts(docs, cuts, id_col, source_col, seed)
    times = F.col("_cut.passes") + F.when(F.col("_side") <= 0, 1).otherwise(0)
    return joined.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), times))).select(*docs.columns)

"""Dashboard figures that change after they were first shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY
from txnrisk.functions import truncate_micros, utc_date
from txnrisk.operators.marts import latest_per_key
from txnrisk.schemas import MONEY_SUM

FIGURES = ("transactions", "flagged", "flagged_amount_usd")


def daily_figures(silver: DataFrame) -> DataFrame:
    """The dashboard after each daily load: its figures for every payment day that the load may have changed.

    A payment sent again in a later load replaces its earlier version.  Each version is
    therefore counted when it is loaded and taken off when the next one is, and running
    totals of those changes are the figures.
    """
    rows = silver.withColumn("load_date", utc_date("ingested_at"))
    rows = rows.withColumn("_key", F.struct("transaction_id", "load_date"))
    versions = latest_per_key(rows.drop("transaction_id"), "_key").select(
        F.col("_key.transaction_id").alias("transaction_id"), "load_date",
        truncate_micros(F.col("transaction_ts"), MICROS_PER_DAY).alias("transaction_date"),
        F.coalesce("is_suspicious", F.lit(False)).alias("hit"), "amount_usd",
    )
    replaced = F.lead("load_date").over(Window.partitionBy("transaction_id").orderBy("load_date"))
    steps = F.array(F.struct(F.col("load_date").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))
    steps = versions.withColumn("replaced", replaced).select("transaction_date", "hit", "amount_usd", F.inline(steps)).where(F.col("at").isNotNull())
    hits = F.when(F.col("hit"), F.col("sign")).otherwise(0)
    changes = steps.groupBy(F.col("at").alias("load_date"), "transaction_date").agg(
        F.sum("sign").alias("transactions"), F.sum(hits).alias("flagged"), F.sum(hits * F.col("amount_usd")).alias("flagged_amount_usd")
    )
    # One row per payment day and load.
    upto = Window.partitionBy("transaction_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(upto).cast(MONEY_SUM if c == "flagged_amount_usd" else "long").alias(c) for c in FIGURES]
    return changes.select("load_date", "transaction_date", *totals)


def restated_days(figures: DataFrame) -> DataFrame:
    """Days whose figures a load changed after they had been shown, with old and new values."""
    order = Window.partitionBy("transaction_date").orderBy("load_date")
    old = figures.withColumn("old", F.lag(F.struct(*FIGURES)).over(order)).where("old IS NOT NULL")
    changed = old.where(F.struct(*FIGURES) != F.col("old"))
    return changed.select("load_date", "transaction_date", *[c for f in FIGURES for c in (F.col(f"old.{f}").alias(f"old_{f}"), F.col(f).alias(f"new_{f}"))])

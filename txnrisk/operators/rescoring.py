"""Keep scored Bronze right while payments land late.

A payment that lands late changes the statistics of its customer's window, and with them
the verdicts of payments that were scored before.  Only windows that a load touches
can change, so only those are scored again.  There are two forms:

* :func:`rescore_load` runs one load.  Bronze is append-only: a load adds all
  rows of the windows it touches, and a window's rows are those of the newest load
  that holds it.
* :func:`revisions` finds in one pass what a whole series of such loads revises.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import bucket_index, epoch_micros, utc_date
from txnrisk.operators.scoring import apply_rules, score_transactions, valid_payments, with_window_stats
from txnrisk.schemas import BRONZE, BRONZE_COLUMNS, EVENT_COLUMNS

REVISION_COLUMNS = (
    "load_start", "transaction_id", "customer_id", "transaction_ts", "ingested_at", "old_rules", "new_rules", "old_score", "new_score",
)
#: Bronze with an id for each row, its window, and (as folders) the load that scored it and the window's day.
STORED = T.StructType([*BRONZE.fields, T.StructField("row_id", T.StringType()), T.StructField("window", T.LongType()), T.StructField("load", T.LongType()), T.StructField("day", T.DateType())])


def _window(cfg: RiskConfig) -> Column:
    return bucket_index(epoch_micros("transaction_ts"), cfg.outer_us)


def revisions(txns: DataFrame, load_us: int, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per stored payment and load that changes the rules it fires.

    Loads are the slots of ``load_us`` microseconds of ``ingested_at``.  Windows that a
    single load fills cannot be revised and are set aside first; the rows of the
    others are scored once for each load that touches their window.
    """
    load = bucket_index(epoch_micros("ingested_at"), load_us)
    rows = valid_payments(txns).withColumns({"_load": load, "_window": _window(cfg), "_row": F.monotonically_increasing_id()})
    touched = rows.groupBy("customer_id", "_window").agg(F.collect_set("_load").alias("_loads")).where(F.size("_loads") > 1)
    later = F.explode(F.filter("_loads", lambda seen: seen >= F.col("_load"))).alias("_as_of")
    states = rows.join(touched, ["customer_id", "_window"]).select(*EVENT_COLUMNS, "ingested_at", "_row", later)
    scored = apply_rules(with_window_stats(states, cfg, ("customer_id", "_as_of")), cfg, ("_row", "_as_of"))
    # A row has one state per load that touched its window.
    order = Window.partitionBy("_row").orderBy("_as_of")
    before = F.lag(F.struct(F.col("fraud_rules_fired").alias("rules"), F.col("fraud_score").alias("score"))).over(order)
    changed = scored.withColumn("_before", before).where(F.col("_before").isNotNull() & ~F.col("fraud_rules_fired").eqNullSafe(F.col("_before.rules")))
    return _as_revisions(changed, F.timestamp_micros(F.col("_as_of") * F.lit(load_us)), F.col("_before.rules"), F.col("_before.score"))


def _as_revisions(changed: DataFrame, start: Column, rules: Column, score: Column) -> DataFrame:
    return changed.select(
        start.alias("load_start"), "transaction_id", "customer_id", "transaction_ts", "ingested_at",
        rules.alias("old_rules"), F.col("fraud_rules_fired").alias("new_rules"), score.alias("old_score"), F.col("fraud_score").alias("new_score"),
    )


def _newest(stored: DataFrame) -> DataFrame:
    """The rows of each window as the newest load that holds it left them."""
    newest = stored.groupBy("customer_id", "window").agg(F.max("load").alias("load"))
    return stored.join(newest, ["customer_id", "window", "load"], "left_semi")


def _stored(spark: SparkSession, path: str, loads: list[int]) -> DataFrame:
    """Bronze as the given loads stored it; loads that never ran hold nothing."""
    folders = [os.path.join(path, f"load={n}") for n in loads]
    return spark.read.schema(STORED).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def read_rescored(spark: SparkSession, path: str, loads: list[int]) -> DataFrame:
    """Bronze after the given loads."""
    return _newest(_stored(spark, path, loads)).select(*BRONZE_COLUMNS)


def rescore_load(spark: SparkSession, path: str, new: DataFrame, load: int, earlier: list[int], cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the payments of one load to Bronze at ``path``, and return the earlier ones whose rules it revises.

    ``earlier`` lists the loads that ran before.  Of their rows only the days and windows
    that the new payments fall into are read and scored.  The load writes a folder of its
    own, so running it again replaces what it wrote and changes nothing else.
    """
    new = valid_payments(new).select(*EVENT_COLUMNS, "ingested_at").withColumn("window", _window(cfg))
    new = new.withColumn("row_id", F.concat_ws("-", F.lit(load), F.monotonically_increasing_id()))
    windows = new.select("customer_id", "window").distinct()
    # A load's payments are of a few days; their names keep the scan to those folders.
    days = [r[0] for r in new.select(_day(cfg)).distinct().collect()]
    old = _newest(_stored(spark, path, earlier).where(F.col("day").isin(days)).join(windows, ["customer_id", "window"], "left_semi"))
    rows = old.select(*new.columns).unionByName(new)
    scored = score_transactions(rows, cfg, ("row_id", "window")).withColumn("day", _day(cfg))
    folder = os.path.join(path, f"load={load}")
    scored.write.mode("overwrite").partitionBy("day").parquet(folder)
    before = old.select("row_id", F.col("fraud_rules_fired").alias("_rules"), F.col("fraud_score").alias("_score"))
    changed = _stored(spark, path, [load]).join(before, "row_id").where(~F.col("fraud_rules_fired").eqNullSafe(F.col("_rules")))
    return _as_revisions(changed, F.lit(load), F.col("_rules"), F.col("_score")).withColumnRenamed("load_start", "load")


def _day(cfg: RiskConfig) -> Column:
    return utc_date(F.timestamp_micros(F.col("window") * F.lit(cfg.outer_us))).alias("day")

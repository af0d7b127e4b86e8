"""Incremental fact loading by ingestion day.

Two forms of the same load schedule:

* :func:`load_fact_increment` is the operational job: it selects Silver
  rows above the stored fact's high-water mark, adds them to the totals that
  are kept per customer, from which the dimension follows, and logs the new
  fact rows in the stored, day-partitioned table.  So a load costs its new
  rows and the customers, not the history.  Rerunning a load finds nothing
  above the mark and changes nothing.
* :func:`fact_from_daily_loads` computes the table those loads leave behind
  in one declarative pass (a backfill): the winning version of each key is
  the same ``max`` the upsert takes, and the dimension each load would have
  seen is a running total per customer and day.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY
from txnrisk.functions import bucket_index, customer_segment, epoch_micros, risk_tier_from_count, utc_date
from txnrisk.operators.marts import add_lifetimes, customer_lifetime, dim_from_lifetime, fact_columns, fct_fraud_events, latest_per_key
from txnrisk.operators.merge import log_updates, remove_folder, stored_note, stored_table
from txnrisk.operators.quality import ContractViolation, schema_mismatches
from txnrisk.schemas import DIM_CUSTOMERS, FACT, FACT_COLUMNS, SILVER, SILVER_COLUMNS

PARTITION = "fact_day"
#: Day of landing (UTC) by which stored Silver may be partitioned.
LANDED = "landed_on"


def fact_from_loads(silver: DataFrame, load_us: int = MICROS_PER_DAY, tz: str = "UTC") -> DataFrame:
    """The fact table after loading each epoch-aligned slot of ``ingested_at`` in order.

    Load ``k`` covers ``[k * load_us, (k + 1) * load_us)`` and runs at its end:
    it takes the Silver rows above the stored high-water mark, which are
    exactly the rows of its slot, rebuilds the dimension from every row seen
    so far and upserts.  So the surviving version of a key is the overall
    ``max`` the upsert takes, and the tier it carries is the customer's
    suspicious count accumulated up to that version's load: a running sum
    over at most one row per customer and load.
    """
    load = bucket_index(epoch_micros("ingested_at"), load_us)
    rows = silver.select(*SILVER_COLUMNS).withColumn("_load", load)
    per_load = rows.groupBy("customer_id", "_load").agg(F.count_if(F.col("is_suspicious")).alias("_n"))
    upto = Window.partitionBy("customer_id").orderBy("_load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tiers = per_load.select(
        "customer_id", "_load", risk_tier_from_count(F.sum("_n").over(upto)).alias("customer_risk_tier")
    )
    winners = latest_per_key(silver.select(*SILVER_COLUMNS)).withColumn("_load", load)
    enriched = winners.join(tiers, ["customer_id", "_load"], "left").withColumn(
        "customer_segment", customer_segment("customer_id")
    )
    load_end = F.timestamp_micros((F.col("_load") + 1) * F.lit(load_us))
    return fact_columns(enriched, load_end, tz)


def fact_from_daily_loads(silver: DataFrame, tz: str = "UTC") -> DataFrame:
    """The fact table after loading each UTC day of ``ingested_at`` in order."""
    return fact_from_loads(silver, MICROS_PER_DAY, tz)


def _unloaded(silver: DataFrame, totals: DataFrame | None, cutoff: Column) -> DataFrame:
    """Silver rows above the high-water mark of the loaded ones and before ``cutoff``.

    Where Silver is partitioned by its day of landing, other days are not read.
    """
    new = silver.where(F.col("ingested_at") < cutoff)
    day = utc_date if LANDED in silver.columns else None
    if day:
        new = new.where(F.col(LANDED) <= day(cutoff))
    # One value: the literal lets the scan skip files and row groups.
    mark = totals.agg(F.unix_micros(F.max("last_ingested_at"))).first()[0] if totals is not None else None
    if mark is None:
        return new
    new = new.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    return new.where(F.col(LANDED) >= day(F.timestamp_micros(F.lit(mark)))) if day else new


def customer_totals(spark: SparkSession, fact_path: str) -> DataFrame | None:
    """Lifetime activity per customer over all loaded Silver rows; None before the first load."""
    folder = stored_note(spark, fact_path)
    return spark.read.parquet(os.path.join(fact_path, folder)) if folder else None


def load_rows(
    spark: SparkSession, new: DataFrame, fact_path: str, now: datetime, tz: str = "UTC", build: Callable[..., DataFrame] = fct_fraud_events
) -> None:
    """Add Silver rows that were not loaded before to the customers' totals and the stored fact.

    The totals are stored beside the fact and named by the version that the load adds, so
    both take effect at once or not at all.  A load in which Silver, the dimension or the
    fact that ``build`` makes of them departs from its contract is refused with a
    :class:`ContractViolation` that names the columns.
    """
    cutoff = F.lit(now).cast("timestamp")
    totals, life = customer_totals(spark, fact_path), customer_lifetime(new)
    folder = os.path.join("customers", uuid.uuid4().hex)
    place = os.path.join(fact_path, folder)
    (life if totals is None else add_lifetimes(totals, life)).write.parquet(place)
    dim = dim_from_lifetime(spark.read.parquet(place), cutoff)
    fact = build(new, dim, cutoff, tz)
    built = {"silver": (new.drop(LANDED), SILVER), "dimension": (dim, DIM_CUSTOMERS), "fact": (fact, FACT)}
    problems = [(name, *m) for name, (df, contract) in built.items() for m in schema_mismatches(df.schema, contract)]
    if problems:
        remove_folder(spark, place)
        raise ContractViolation(f"load at {now} refused", problems)
    log_updates(spark, fact_path, fact.withColumn(PARTITION, utc_date("transaction_ts")), "transaction_id", "ingested_at", PARTITION, folder)


def load_fact_increment(
    spark: SparkSession, silver: DataFrame, fact_path: str, now: datetime, tz: str = "UTC", build: Callable[..., DataFrame] = fct_fraud_events
) -> DataFrame:
    """Run one load at ``now``: new Silver rows, dimension as of ``now``, upsert into the stored fact."""
    new = _unloaded(silver, customer_totals(spark, fact_path), F.lit(now).cast("timestamp"))
    load_rows(spark, new, fact_path, now, tz, build)
    return stored_table(spark, fact_path).select(*FACT_COLUMNS)


def load_days(silver: DataFrame) -> list[datetime]:
    """End of every UTC day of ``ingested_at`` holding rows, in order (one value per day)."""
    days = silver.select(utc_date("ingested_at").alias("d")).distinct().orderBy("d").collect()
    return [
        datetime(r["d"].year, r["d"].month, r["d"].day, tzinfo=timezone.utc) + timedelta(days=1) for r in days if r["d"]
    ]


def run_daily_loads(spark: SparkSession, silver: DataFrame, fact_path: str, tz: str = "UTC") -> DataFrame:
    """Load every ingestion day in order into the stored fact; return the stored table."""
    for now in load_days(silver):
        load_rows(spark, _unloaded(silver, customer_totals(spark, fact_path), F.lit(now).cast("timestamp")), fact_path, now, tz)
    stored = stored_table(spark, fact_path)
    return stored.select(*FACT_COLUMNS) if stored is not None else spark.createDataFrame([], FACT)

"""Gold marts: the customer dimension and the fraud fact table.

The dimension is one grouped aggregate over Silver (partial aggregation
keeps busy customers cheap).  The fact keeps one row per transaction id,
chosen with a ``max`` over a struct ordered by ``ingested_at`` and then by
the remaining columns, which is an associative, partially aggregated choice
rather than a sort of each key's rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import RULE_NAMES
from txnrisk.functions import (
    customer_segment,
    day_of_week,
    hour_of_day,
    off_hours,
    risk_tier_from_count,
    rule_triggered,
    surrogate_key,
    truncate_micros,
)
from txnrisk.config import MICROS_PER_DAY, MICROS_PER_HOUR
from txnrisk.schemas import DIM_COLUMNS, FACT_COLUMNS, MONEY_SUM, SILVER_COLUMNS


#: A customer with more than one in this many payments is dealt over several tasks.
HOT_SHARE = 200


def _ts(now: datetime | Column | None) -> Column:
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def latest_per_key(df: DataFrame, key: str = "transaction_id", order_first: str = "ingested_at") -> DataFrame:
    """One row per key: the latest ``order_first``, ties to the greatest other columns.

    Columns after ``order_first`` are compared in their table order with
    NULL lowest, so the choice is deterministic and does not depend on
    partitioning, batch split or arrival order.
    """
    others = [c for c in df.columns if c not in (key, order_first)]
    packed = F.struct(F.col(order_first).alias("_o"), *[F.col(c) for c in others])
    return df.groupBy(key).agg(F.max(packed).alias("_w")).select(
        key, F.col(f"_w._o").alias(order_first), *[F.col(f"_w.{c}").alias(c) for c in others]
    ).select(*df.columns)


def customer_lifetime(silver: DataFrame) -> DataFrame:
    """First and last payment time, payment count, spend, suspicious count and last landing time per customer."""
    return silver.groupBy("customer_id").agg(
        F.min("transaction_ts").alias("first_seen_at"),
        F.max("transaction_ts").alias("last_seen_at"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_spend_usd"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def add_lifetimes(some: DataFrame, more: DataFrame) -> DataFrame:
    """Lifetime activity over the payments of both tables, which hold at most one row per customer each."""
    return some.select(*more.columns).unionByName(more).groupBy("customer_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_spend_usd").cast(MONEY_SUM).alias("total_spend_usd"),
        F.sum("suspicious_count").alias("suspicious_count"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def dim_customers(silver: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Rebuild the customer dimension: one current row per customer."""
    return dim_from_lifetime(customer_lifetime(silver), now)


def dim_from_lifetime(life: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """The customer dimension from each customer's lifetime activity."""
    seg = customer_segment("customer_id")
    tier = risk_tier_from_count("suspicious_count")
    return life.select(
        "customer_id",
        seg.alias("customer_segment"),
        tier.alias("risk_tier"),
        "first_seen_at",
        "last_seen_at",
        "total_transactions",
        "total_spend_usd",
    ).select(
        surrogate_key(["customer_id", "customer_segment", "risk_tier"]).alias("customer_sk"),
        "customer_id",
        "customer_segment",
        "risk_tier",
        F.col("first_seen_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        "first_seen_at",
        "last_seen_at",
        "total_transactions",
        "total_spend_usd",
        _ts(now).alias("dbt_loaded_at"),
    ).select(*DIM_COLUMNS)


def fact_columns(enriched: DataFrame, now: datetime | Column | None = None, tz: str = "UTC") -> DataFrame:
    """Project Silver rows that carry segment and tier into the 31 fact columns."""
    ts = F.col("transaction_ts")
    rules = F.col("fraud_rules_fired")
    stamp = _ts(now)
    trig = [rule_triggered(rules, n) for n in RULE_NAMES]
    return enriched.select(
        "transaction_id",
        "customer_id",
        "account_id",
        "customer_segment",
        "customer_risk_tier",
        "amount_usd",
        "merchant_id",
        "merchant_category",
        "merchant_country_code",
        "card_present",
        "transaction_ts",
        truncate_micros(ts, MICROS_PER_HOUR).alias("transaction_hour"),
        truncate_micros(ts, MICROS_PER_DAY).alias("transaction_date"),
        day_of_week(ts, tz).alias("day_of_week"),
        hour_of_day(ts, tz).alias("hour_of_day"),
        "z_score",
        "fraud_score",
        "is_suspicious",
        "fraud_rules_fired",
        trig[0].alias("z_score_triggered"),
        trig[1].alias("high_risk_country_triggered"),
        trig[2].alias("velocity_triggered"),
        trig[3].alias("threshold_triggered"),
        off_hours(ts, tz).alias("is_off_hours"),
        "ip_address",
        "device_fingerprint",
        "latitude",
        "longitude",
        "ingested_at",
        stamp.alias("dbt_loaded_at"),
        stamp.alias("mart_updated_at"),
    ).select(*FACT_COLUMNS)


def join_current_customer(silver: DataFrame, dim: DataFrame, spread: bool = False) -> DataFrame:
    """Left join to the current dimension row; unknown customers keep NULL segment and tier.

    The dimension grows with the customer base, so the planner decides whether it is
    broadcast.  Where it is not, all payments of a customer meet in one task.  With
    ``spread``, customers who made more than one in ``HOT_SHARE`` of all payments are
    dealt over several tasks, and their dimension row is copied to each of them.  The
    dimension is then read three times, so it should be a stored table.
    """
    current = dim.where(F.col("is_current")).select(
        "customer_id", "customer_segment", F.col("risk_tier").alias("customer_risk_tier"), "total_transactions"
    )
    if not spread:
        return silver.join(current.drop("total_transactions"), "customer_id", "left")
    share = F.lit(HOT_SHARE) * F.col("total_transactions") / current.agg(F.sum("total_transactions")).scalar()
    # At most HOT_SHARE rows, as each holds more than that part of all payments.
    hot = F.broadcast(current.select("customer_id", F.ceil(share).alias("_parts")).where(share > 1))
    deal = F.coalesce(F.pmod(F.xxhash64("transaction_id"), "_parts"), F.lit(0)).alias("_part")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1).cast("long")) - 1)).alias("_part")
    dealt = silver.join(hot, "customer_id", "left").select(*silver.columns, deal)
    copied = current.join(hot, "customer_id", "left").select("customer_id", "customer_segment", "customer_risk_tier", copies)
    return dealt.join(copied, ["customer_id", "_part"], "left").drop("_part")


def fct_fraud_events(
    silver: DataFrame, dim: DataFrame, now: datetime | Column | None = None, tz: str = "UTC", spread: bool = False
) -> DataFrame:
    """The fraud fact table: latest Silver row per transaction, enriched and calendarised.

    ``spread`` deals busy customers over many tasks (see :func:`join_current_customer`).
    """
    latest = latest_per_key(silver.select(*SILVER_COLUMNS))
    return fact_columns(join_current_customer(latest, dim, spread), now, tz)

"""Silver: scored Bronze cleaned into typed, trimmed rows.

Staging is a projection and a filter, so it stays lazy (a view): every read
recomputes it from Bronze and Catalyst folds it into the reader's plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import clean_code, default_rules
from txnrisk.schemas import MONEY, SILVER_COLUMNS


def to_money(amount: Column) -> Column:
    """Round half-up to cents, as ``decimal(18,2)``; out-of-range values become NULL."""
    return F.round(amount, 2).try_cast(MONEY)


def stage_transactions(bronze: DataFrame, now: datetime | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, cast and clean Bronze into the 19 Silver columns, dropping corrupt rows.

    Kept rows have both ids, a rounded amount above zero and a trimmed
    country code of exactly two characters; unknown categories are kept.
    ``keep`` names other columns to carry along.
    """
    loaded = now if isinstance(now, Column) else (F.lit(now).cast("timestamp") if now else F.current_timestamp())
    staged = bronze.select(
        "transaction_id",
        "customer_id",
        "account_id",
        to_money(F.col("amount")).alias("amount_usd"),
        "merchant_id",
        clean_code("merchant_category").alias("merchant_category"),
        clean_code("merchant_country").alias("merchant_country_code"),
        "card_present",
        F.col("transaction_ts").cast("timestamp").alias("transaction_ts"),
        "ip_address",
        "device_fingerprint",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("z_score").cast("double").alias("z_score"),
        F.col("fraud_score").cast("int").alias("fraud_score"),
        "is_suspicious",
        default_rules("fraud_rules_fired").alias("fraud_rules_fired"),
        "ingested_at",
        loaded.alias("dbt_loaded_at"),
        *keep,
    )
    return filter_corrupt(staged).select(*SILVER_COLUMNS, *keep)


def filter_corrupt(staged: DataFrame) -> DataFrame:
    """Keep rows with both ids, a positive rounded amount and a two-letter country."""
    return staged.where(
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("amount_usd") > 0)
        & (F.length("merchant_country_code") == 2)
    )


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view, recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

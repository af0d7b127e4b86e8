"""Strict event-contract validation and normalisation before publishing.

Every row gets the ordered list of contract rules it breaks; accepted and
quarantined rows are the two sides of ``size(violations) == 0``.  All of it
is column expressions, evaluated in one projection.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import MERCHANT_CATEGORIES

# Fields the event contract requires, in the order their violations are listed.
REQUIRED_FIELDS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "merchant_id",
    "merchant_category",
    "merchant_country",
    "card_present",
    "transaction_ts",
)


def contract_violations(categories=MERCHANT_CATEGORIES) -> Column:
    """Names of the broken contract rules, in a fixed order; empty when none."""
    amount, cat, country = F.col("amount"), F.col("merchant_category"), F.col("merchant_country")
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = [F.when(F.col(f).isNull(), F.lit(f"missing_{f}")) for f in REQUIRED_FIELDS]
    checks += [
        F.when(amount.isNotNull() & (~(amount > 0) | F.isnan(amount)), F.lit("amount_not_positive")),
        F.when(cat.isNotNull() & ~cat.isin(*categories), F.lit("unknown_category")),
        F.when(country.isNotNull() & (F.length(country) != 2), F.lit("country_length")),
        F.when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude_range")),
        F.when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("longitude_range")),
    ]
    return F.array_compact(F.array(*checks))


def validate_event_contract(txns: DataFrame) -> DataFrame:
    """Add ``violations`` (ordered rule names) and ``is_valid`` to every row."""
    return txns.withColumn("violations", contract_violations()).withColumn(
        "is_valid", F.size("violations") == 0
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the violation columns, quarantined rows with them)."""
    ok = validated.where("is_valid").drop("violations", "is_valid")
    bad = validated.where(~F.col("is_valid"))
    return ok, bad


def normalize_event(txns: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Upper-case the country, give a missing id a fresh UUID and a missing time ``now``."""
    n = now if isinstance(now, Column) else (F.lit(now).cast("timestamp") if now else F.current_timestamp())
    return (
        txns.withColumn("merchant_country", F.upper("merchant_country"))
        .withColumn("transaction_id", F.coalesce(F.col("transaction_id"), F.uuid()))
        .withColumn("transaction_ts", F.coalesce(F.col("transaction_ts"), n))
    )

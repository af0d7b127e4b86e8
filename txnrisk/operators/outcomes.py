"""Account for every landed payment: loaded into the fact table, or the first reason why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import clean_code, is_finite_positive
from txnrisk.operators.scoring import score_transactions
from txnrisk.operators.staging import stage_transactions, to_money
from txnrisk.schemas import SILVER_COLUMNS


def landed_outcomes(txns: DataFrame, row_id: str = "row_id") -> DataFrame:
    """The landed rows with their ``outcome``; ``row_id`` tells equal rows apart and must be stored.

    The fact holds the greatest Silver row of each transaction id.  That choice is made
    here with the row's id as its last column, so of equal rows exactly one is loaded.
    """
    silver = stage_transactions(score_transactions(txns, keep=(row_id,)), F.lit(None).cast("timestamp"), keep=(row_id,))
    others = [c for c in SILVER_COLUMNS if c not in ("transaction_id", "ingested_at")]
    best = silver.groupBy("transaction_id").agg(F.max(F.struct("ingested_at", *others, row_id)).alias("best"))
    loaded = best.select(F.col(f"best.{row_id}").alias("_loaded"))
    amount, country = F.col("amount"), clean_code("merchant_country")
    outcome = (
        F.when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(amount.isNull(), "missing_amount")
        .when(~is_finite_positive(amount), "invalid_amount")
        .when(F.col("transaction_ts").isNull(), "missing_timestamp")
        .when(~F.coalesce(to_money(amount) > 0, F.lit(False)), "silver_amount")
        .when(~F.coalesce(F.length(country) == 2, F.lit(False)), "silver_country")
        .when(F.col("_loaded").isNull(), "superseded")
        .otherwise("loaded")
    )
    return txns.join(loaded, F.col(row_id) == F.col("_loaded"), "left").withColumn("outcome", outcome).drop("_loaded")

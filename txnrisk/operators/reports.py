"""Dashboard and compliance reports over the scored and modelled tables.

Reports are grouped aggregates (partially aggregated before the shuffle)
or bounded top-k selections; nothing is ranked or collected in one task
unless its size is bounded by the report itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_HOUR, MICROS_PER_MINUTE, RULE_NAMES
from txnrisk.functions import bucket_start, epoch_micros, utc_date
from txnrisk.schemas import MONEY_SUM, TXN_COLUMNS


def flagged_counts(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Payments, flagged payments, flagged amount and flagged share per group.

    NULL forms its own group; a NULL verdict counts as not flagged.
    """
    flagged = F.coalesce(F.col("is_suspicious"), F.lit(False))
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged).alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount_usd"))), F.lit(0)).cast(MONEY_SUM).alias("flagged_amount_usd"),
    ).select(*by, "transactions", "flagged", "flagged_amount_usd", (F.col("flagged") / F.col("transactions")).alias("flagged_rate"))


def _rule_list(rules: Column) -> Column:
    return F.array_remove(F.split(rules, ","), "")


def rule_breakdown(fact: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """How often each rule fires, within suspicious verdicts and alone.

    One aggregate pass with a counter per rule, then unpivoted: every rule
    appears even when it never fired.
    """
    lst = _rule_list(F.col("fraud_rules_fired"))
    aggs = []
    for i, r in enumerate(rules):
        has = F.array_contains(lst, r)
        aggs += [
            F.count_if(has).alias(f"f{i}"),
            F.count_if(has & F.coalesce(F.col("is_suspicious"), F.lit(False))).alias(f"s{i}"),
            F.count_if(has & (F.size(lst) == 1)).alias(f"a{i}"),
        ]
    totals = fact.agg(*aggs)
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(f"f{i}").alias("fired"), F.col(f"s{i}").alias("fired_suspicious"), F.col(f"a{i}").alias("fired_alone"))
        for i, r in enumerate(rules)
    ]
    return totals.select(F.inline(F.array(*rows)))


def rule_cooccurrence(fact: DataFrame) -> DataFrame:
    """Payments, suspicious payments and mean score per exact combination of fired rules."""
    return fact.groupBy("fraud_rules_fired").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"),
        F.avg("fraud_score").alias("avg_fraud_score"),
    )


def score_distribution(bronze: DataFrame) -> DataFrame:
    """Payments per score and the share of scored payments at or above each score.

    The cumulative share runs over the per-score counts, whose number is
    bounded by the score range (0 to 100), so one task handles it.
    """
    counts = bronze.groupBy("fraud_score").agg(F.count(F.lit(1)).alias("payments"))
    scored = F.when(F.col("fraud_score").isNotNull(), F.col("payments"))
    total = F.sum(scored).over(Window.partitionBy())
    at_or_above = F.sum(scored).over(
        Window.partitionBy().orderBy(F.desc("fraud_score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.select(
        "fraud_score",
        "payments",
        F.when(F.col("fraud_score").isNotNull(), at_or_above / total).alias("cumulative_share"),
    )


def audit_order() -> tuple[Column, Column]:
    """Newest payment first, ties by transaction id."""
    return (F.desc("transaction_ts"), F.asc("transaction_id"))


def rank_newest_first(df: DataFrame, name: str = "rank") -> DataFrame:
    """Add a 1-based rank in :func:`audit_order` without moving all rows to one task.

    Rows are numbered inside their UTC hour and shifted by the number of rows in
    later hours.  The hour is a property of the row, so a task that runs again
    gives the same ranks.  The running total has one row per hour.
    """
    hour = F.coalesce(F.floor(epoch_micros("transaction_ts") / F.lit(MICROS_PER_HOUR)), F.lit(-(2**62)))
    rows = df.withColumn("_hour", hour)
    local = F.row_number().over(Window.partitionBy("_hour").orderBy(*audit_order()))
    later = F.sum("_n").over(Window.orderBy(F.desc("_hour"))) - F.col("_n")
    offsets = rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n")).select("_hour", later.alias("_later"))
    return rows.withColumn("_local", local).join(offsets, "_hour").select((F.col("_local") + F.col("_later")).cast("int").alias(name), *df.columns)


def audit_trail(fact: DataFrame, customer_id: str | None = None, limit: int | None = None) -> DataFrame:
    """Suspicious payments newest first, ranked, optionally for one customer and capped at ``limit``."""
    rows = fact.where(F.col("is_suspicious"))
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id)
    order = audit_order()
    if limit is not None:
        top = rows.orderBy(*order).limit(limit)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *rows.columns)
    return rank_newest_first(rows)


def approx_distinct_customers_daily(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct paying and distinct flagged customers per UTC day."""
    return bronze.groupBy(utc_date("transaction_ts").alias("txn_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct(F.when(F.col("is_suspicious"), F.col("customer_id")), rsd)
        .cast("double")
        .alias("approx_flagged_customers"),
    )


def approx_amount_quantiles(
    silver: DataFrame, by: str = "merchant_category", quantiles: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate amount percentiles per group (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("amount_usd").cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return silver.groupBy(by).agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        by, "payments", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "transaction_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the same seed and
    input give the same sample whatever the partitioning or retries.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit("sample")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < fraction)


def country_code_defects(txns: DataFrame) -> DataFrame:
    """Raw country values that are not two characters long (or NULL), and whether cleaning repairs them."""
    c = F.col("merchant_country")
    bad = txns.where(c.isNull() | (F.length(c) != 2))
    return bad.groupBy("merchant_country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).select(
        "merchant_country",
        "rows",
        "first_ingested_at",
        "last_ingested_at",
        F.coalesce(F.length(F.upper(F.trim(c))) == 2, F.lit(False)).alias("repaired"),
    )


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Transaction ids landed more than once: copies, distinct versions and whether the amount changed.

    Exact copies collapse in a first aggregate over the whole row (grouping
    treats NULLs as equal and NaN as equal to NaN), so a key repeated
    millions of times shrinks map-side before the per-id aggregate.
    """
    rows = txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = rows.groupBy("transaction_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("amount").alias("_lo"),
        F.max("amount").alias("_hi"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        F.col("copies").cast("long").alias("copies"),
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("amount_changed"),
    )


def dead_letter_reasons_daily(parsed: DataFrame) -> DataFrame:
    """Rejected messages per UTC day of arrival and reason, with distinct payloads."""
    dead = parsed.where(F.col("dl_reason").isNotNull())
    return dead.groupBy(utc_date("enqueued_at").alias("arrival_date"), "dl_reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("raw_body").alias("distinct_bodies"),
    )


def ingest_metrics_by_minute(parsed: DataFrame) -> DataFrame:
    """Per minute of arrival: messages, accepted, dead, events per second, dead-letter rate, mean lag."""
    ok = F.col("dl_reason").isNull()
    lag_ms = (epoch_micros("enqueued_at") - epoch_micros("transaction_ts")) / F.lit(1000.0)
    minute = bucket_start(epoch_micros("enqueued_at"), MICROS_PER_MINUTE)
    return parsed.groupBy(minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("dead"),
        F.avg(F.when(ok, lag_ms)).alias("avg_lag_ms"),
    ).select(
        "minute_start",
        "messages",
        "accepted",
        "dead",
        (F.col("messages") / F.lit(60.0)).alias("events_per_sec"),
        (F.col("dead") / F.col("messages")).alias("dead_letter_rate"),
        "avg_lag_ms",
    )


def rule_counts_by_window(bronze: DataFrame, window_us: int = 10 * MICROS_PER_MINUTE) -> DataFrame:
    """Scored payments, suspicious ones and each rule's firings per epoch-aligned window."""
    lst = _rule_list(F.col("fraud_rules_fired"))
    start = bucket_start(epoch_micros("transaction_ts"), window_us)
    return bronze.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"),
        *[F.count_if(F.array_contains(lst, r)).alias(r) for r in RULE_NAMES],
    )



def merchant_risk_profile(fact: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """Payments, suspicious share and fired rules per merchant and UTC day, beside the share of all its earlier days.

    The window runs over one row per merchant and day.
    """
    lst = _rule_list(F.col("fraud_rules_fired"))
    days = fact.groupBy("merchant_id", utc_date("transaction_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.coalesce(F.col("is_suspicious"), F.lit(False))).alias("suspicious"),
        *[F.count_if(F.array_contains(lst, r)).alias(r) for r in rules],
    )
    earlier = Window.partitionBy("merchant_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "merchant_id", "txn_date", "payments", "suspicious",
        (F.col("suspicious") / F.col("payments")).alias("suspicious_share"),
        (F.sum("suspicious").over(earlier) / F.sum("payments").over(earlier)).alias("prior_share"),
        *rules,
    )


def dead_letter_samples(parsed: DataFrame) -> DataFrame:
    """Every distinct rejected payload with its reason, its count and the count of its reason."""
    dead = parsed.where(F.col("dl_reason").isNotNull())
    bodies = dead.groupBy("dl_reason", "raw_body").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )
    reasons = dead.groupBy("dl_reason").agg(F.count(F.lit(1)).alias("reason_messages"))
    return bodies.join(reasons, "dl_reason").select("dl_reason", "raw_body", "reason_messages", "messages", "first_enqueued_at", "last_enqueued_at")

"""Ready-to-run jobs over the landed tables, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  A job reads them,
runs the operators and returns its result as a DataFrame; jobs that publish
tables write them under a fresh folder of the shared checkpoint root (see
:mod:`txnrisk.sources.workspace`) and return what they wrote, read back.

Timestamps are UTC.  Jobs that stamp audit columns take ``now`` with the
defaults below, so reruns give the same rows.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, MICROS_PER_MINUTE, RiskConfig
from txnrisk.functions import utc_date
from txnrisk.operators import history, incremental, marts, merge, quality, reports, scoring, staging, validate
from txnrisk.schemas import DIM_CUSTOMERS, FACT, FACT_COLUMNS, SILVER, TXN
from txnrisk.sources import messages, sinks, tables, workspace

# Audit time of a mart refresh, and the clock of the freshness checks.
DEFAULT_NOW = datetime(2026, 4, 4, tzinfo=timezone.utc)
DEFAULT_CHECK_TIME = datetime(2026, 4, 4, 0, 45, tzinfo=timezone.utc)
# Bronze as it stood at this time, for the point-in-time view.
DEFAULT_AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)
# Ends of the weekly loads whose rebuilt dimensions form the customer history.
WEEKLY_LOAD_ENDS = tuple(
    datetime(2026, m, d, tzinfo=timezone.utc) for m, d in ((3, 9), (3, 16), (3, 23), (3, 30), (4, 6))
)
# The customer whose audit trail is shown by default (the busiest account).
DEFAULT_AUDIT_CUSTOMER = "CUST_00000007"
GATE_SLOT_MINUTES = 30


def _ts(value: datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- Bronze


def scored(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid landed payment scored with the four weighted rules (not written)."""
    return scoring.score_transactions(tables.read_txn_events(spark, data_dir), cfg)


def batch_score_backfill(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score all landed payments and write them as one Bronze batch.

    The batch is written with a static overwrite of ``batch_id=0``
    partitioned by ``merchant_category``, so rerunning it replaces its own
    output; the stored table is returned.
    """
    root = os.path.join(workspace.run_dir(spark, "bronze"), "bronze")
    sinks.write_bronze(scored(spark, data_dir, cfg), root, 0)
    return sinks.read_bronze(spark, root)


def suspicious_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed payments are suspicious, and why: Bronze rows with a suspicious verdict."""
    return scoring.suspicious(scored(spark, data_dir))


def score_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze scored with trailing windows ending at each payment."""
    return scoring.score_trailing(tables.read_txn_events(spark, data_dir))


def window_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics per customer and 5-minute tumbling window."""
    valid = scoring.valid_payments(tables.read_txn_events(spark, data_dir))
    return scoring.window_amount_stats(valid)


def bronze_as_of_time(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bronze as a backfill at ``as_of`` would have scored it: later rows are absent."""
    txns = tables.ingested_upto(tables.read_txn_events(spark, data_dir), as_of)
    return scoring.score_transactions(txns)


# ---------------------------------------------------------------- Silver and marts


def silver(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Silver over a Bronze scored from the landed payments (lazy)."""
    return staging.stage_transactions(scored(spark, data_dir), now)


def stage_transactions(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Silver published as a view, recomputed from Bronze on every read."""
    return staging.materialize_view(silver(spark, data_dir, now), "stg_transactions")


def dim_customers_rebuild(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild the customer dimension from all Silver rows, replacing the stored table."""
    path = os.path.join(workspace.run_dir(spark, "dim_customers"), "dim_customers")
    return sinks.materialize_table(marts.dim_customers(silver(spark, data_dir, now), now), path)


def refresh_marts(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """Full mart refresh: Bronze, Silver view, dimension, then the fact table.

    Bronze is written once and Silver is a view over the stored Bronze, so
    the dimension and the fact read the scored rows instead of rescoring.
    A model that does not match its declared contract is refused before it is written.
    The fact is written partitioned by UTC day of the payment.
    """
    base = workspace.run_dir(spark, "marts")
    bronze_root = os.path.join(base, "bronze")
    sinks.write_bronze(scored(spark, data_dir), bronze_root, 0)
    bronze = sinks.read_bronze(spark, bronze_root)
    stg = staging.materialize_view(quality.enforce_contract(staging.stage_transactions(bronze, now), SILVER), "stg_transactions")
    dim = sinks.materialize_table(quality.enforce_contract(marts.dim_customers(stg, now), DIM_CUSTOMERS), os.path.join(base, "dim_customers"))
    fact_path = os.path.join(base, "fct_fraud_events")
    fact = quality.enforce_contract(marts.fct_fraud_events(stg, dim, now, spread=True), FACT).withColumn(incremental.PARTITION, F.to_date("transaction_date"))
    fact.write.mode("overwrite").partitionBy(incremental.PARTITION).parquet(fact_path)
    stored = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
    return {"base": base, "bronze": bronze, "silver": stg, "dimension": dim, "fact": stored}


def mart_refresh_fact(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The fraud fact table of a full refresh, after its model tests and freshness check ran."""
    t = refresh_marts(spark, data_dir, now)
    results = quality.run_model_tests({k: t[k] for k in ("bronze", "silver", "fact", "dimension")})
    results.write.mode("overwrite").parquet(os.path.join(t["base"], "model_test_results"))
    quality.gold_freshness(t["fact"], now).write.mode("overwrite").parquet(os.path.join(t["base"], "gold_freshness"))
    return t["fact"]


def fact_table(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The fact table of a full refresh, computed without writing (for reports)."""
    stg = silver(spark, data_dir, now)
    return marts.fct_fraud_events(stg, marts.dim_customers(stg, now), now)


def model_test_results(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run the 32 column tests over the four layers; failing rows are stored per test."""
    t = refresh_marts(spark, data_dir, now)
    layers = {k: t[k] for k in ("bronze", "silver", "fact", "dimension")}
    tests = quality.model_tests()
    for name, df in layers.items():
        quality.store_failures(df, tests[name], os.path.join(t["base"], "test_failures", name))
    results = quality.run_model_tests(layers, tests)
    path = os.path.join(t["base"], "model_test_results")
    results.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gold_freshness_status(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, check_time: datetime = DEFAULT_CHECK_TIME
) -> DataFrame:
    """Freshness of the fact table built at ``now``, checked at ``check_time``."""
    return quality.gold_freshness(fact_table(spark, data_dir, now), check_time)


def source_freshness_status(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Age of the newest landed row against the warn and error limits."""
    return quality.source_freshness(tables.read_txn_events(spark, data_dir).select("ingested_at"), now)


# ---------------------------------------------------------------- quality


def bronze_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-check suite on the latest 15 minutes of Bronze, plus the verdict row."""
    return quality.run_bronze_suite(scored(spark, data_dir))


# The latest 15 minutes of Bronze, as the quality suite reads it from the warehouse.
LATEST_BRONZE_QUERY = """
SELECT * FROM bronze_transactions
WHERE ingested_at >= (SELECT max(ingested_at) FROM bronze_transactions) - INTERVAL 15 MINUTES
"""


def scan_sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = LATEST_BRONZE_QUERY,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    ranges: dict | None = None,
) -> DataFrame:
    """The Bronze suite on a query result read from the SQL warehouse.

    With ``url`` the query runs in an external warehouse over JDBC and must
    return Bronze columns; ``ranges`` names the column and bounds by which it is
    read in parallel (see :func:`tables.read_sql_query`).  Without it, scored Bronze is the session view
    ``bronze_transactions`` and Spark SQL answers the query, so the suite
    sees exactly the rows a warehouse holding Bronze would return.
    """
    if url is None:
        scored(spark, data_dir).createOrReplaceTempView("bronze_transactions")
    return quality.run_bronze_suite(tables.read_sql_query(spark, query, url, properties, **(ranges or {})))


def store_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing each row check, written partitioned by the failed check."""
    checks = [c for c in quality.bronze_suite(F.current_timestamp()) if c.kind not in ("row_age", "row_count")]
    path = os.path.join(workspace.run_dir(spark, "check_failures"), "failures")
    return quality.store_failures(scored(spark, data_dir), checks, path)


def validate_event_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed payment with its contract violations; accepted and quarantined rows written apart."""
    checked = validate.validate_event_contract(tables.read_txn_events(spark, data_dir))
    base = workspace.run_dir(spark, "event_contract")
    checked.write.mode("overwrite").partitionBy("is_valid").parquet(os.path.join(base, "checked"))
    stored = spark.read.parquet(os.path.join(base, "checked"))
    return stored.select(*TXN.fieldNames(), "violations", F.col("is_valid").cast("boolean").alias("is_valid"))


def check_schema_contract(spark: SparkSession, actual: DataFrame, expected=TXN) -> DataFrame:
    """Land ``actual`` only if it keeps its contract, and list every mismatch."""
    mismatches = quality.check_schema_contract(spark, actual, expected)
    if mismatches.isEmpty():
        actual.write.parquet(os.path.join(workspace.run_dir(spark, "landed"), "table"))
    return mismatches


def gated_incremental_loads(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Gate each 30-minute load of Bronze, and load the admitted ones into the fact.

    Returns one verdict row per load; the fact built from the admitted
    loads is upserted beside them.
    """
    bronze = scored(spark, data_dir)
    slot = f"{GATE_SLOT_MINUTES} minutes"
    verdicts = quality.gate_slots(bronze, slot)
    base = workspace.run_dir(spark, "gated_loads")
    verdict_path = os.path.join(base, "verdicts")
    verdicts.write.mode("overwrite").parquet(verdict_path)
    stored = spark.read.parquet(verdict_path)
    admitted = quality.admitted_rows(bronze, stored, slot)
    fact = incremental.fact_from_loads(staging.stage_transactions(admitted, now), GATE_SLOT_MINUTES * MICROS_PER_MINUTE)
    merge.upsert_table(spark, os.path.join(base, "fct_fraud_events"), fact)
    return stored


# ---------------------------------------------------------------- incremental loads and merges


def incremental_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact day by day by high-water mark and upsert; return the fact after the last load."""
    base = workspace.run_dir(spark, "incremental_fact")
    stg = staging.stage_transactions(scored(spark, data_dir)).withColumn(incremental.LANDED, utc_date("ingested_at"))
    stg = sinks.materialize_table(stg, os.path.join(base, "stg_transactions"), incremental.LANDED)
    return incremental.run_daily_loads(spark, stg, os.path.join(base, "fct_fraud_events"))


def merge_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed payments into an empty keyed table: one row per transaction id."""
    path = os.path.join(workspace.run_dir(spark, "keyed_payments"), "payments")
    return merge.upsert_table(spark, path, tables.read_txn_events(spark, data_dir))


def sync_fact_schema(spark: SparkSession, target: DataFrame, updates: DataFrame) -> DataFrame:
    """Bring a stored fact into the updates' schema, then upsert the updates on ``transaction_id``."""
    path = os.path.join(workspace.run_dir(spark, "fact_schema_sync"), "fct_fraud_events")
    merge.upsert_table(spark, path, target)
    return merge.upsert_table(spark, path, updates)


# ---------------------------------------------------------------- customer history


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history from the periodic snapshots, folded in one load at a time.

    The history is stored after every load, so a long series of loads never
    builds an ever-growing plan.
    """
    snaps = history.clean_snapshots(tables.read_tier_snapshots(spark, data_dir))
    times = [r["snapshot_at"] for r in snaps.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    path = os.path.join(workspace.run_dir(spark, "customer_history"), "history")
    hist = spark.createDataFrame([], history.HISTORY_SCHEMA)
    for t in times:
        hist = history.load_snapshot(spark, path, snaps.where(F.col("snapshot_at") == F.lit(t)).drop("snapshot_at"), t)
    return hist


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history from the snapshots in one declarative pass (same result as the fold)."""
    return history.scd2_from_snapshots(tables.read_tier_snapshots(spark, data_dir))


def customer_history_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the dimension rebuilt after each weekly load, folded load by load."""
    base = workspace.run_dir(spark, "history_from_loads")
    bronze_root = os.path.join(base, "bronze")
    sinks.write_bronze(scored(spark, data_dir), bronze_root, 0)
    stg = staging.stage_transactions(sinks.read_bronze(spark, bronze_root))
    path = os.path.join(base, "history")
    for t in WEEKLY_LOAD_ENDS:
        seen = stg.where(F.col("ingested_at") < _ts(t))
        snap = marts.dim_customers(seen, t).select("customer_id", "customer_segment", "risk_tier", "first_seen_at")
        hist = history.load_snapshot(spark, path, snap, t, first_from="first_seen_at")
    return hist


def payments_with_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed payment with the history version its customer had at payment time."""
    pays = tables.read_txn_events(spark, data_dir).select("transaction_id", "customer_id", "transaction_ts", "ingested_at")
    joined = history.join_as_of(pays, customer_history(spark, data_dir))
    return joined.select(
        "transaction_id", "customer_id", "transaction_ts", "ingested_at", "customer_sk", "customer_segment", "risk_tier"
    )


def customer_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of tier or segment in the snapshot history, with before and after values."""
    return history.tier_changes(customer_history(spark, data_dir))


# ---------------------------------------------------------------- reports


def flagged_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["transaction_date"])


def flagged_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["merchant_category"])


def flagged_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["merchant_country_code"])


def flagged_counts_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["customer_risk_tier"])


def flagged_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["day_of_week", "hour_of_day"])


def flagged_counts_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_counts(fact_table(spark, data_dir), ["merchant_id"])


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rule_breakdown(fact_table(spark, data_dir))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rule_cooccurrence(fact_table(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_distribution(scored(spark, data_dir))


def audit_trail_latest(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The ``limit`` most recent suspicious payments, ranked newest first."""
    trail = reports.audit_trail(fact_table(spark, data_dir), limit=limit)
    return trail.select(
        "rank",
        "transaction_id",
        "customer_id",
        "transaction_ts",
        "amount_usd",
        "merchant_country_code",
        "fraud_score",
        "fraud_rules_fired",
        "customer_risk_tier",
        "ingested_at",
    )


def customer_audit_trail(spark: SparkSession, data_dir: str, customer_id: str = DEFAULT_AUDIT_CUSTOMER) -> DataFrame:
    """Every suspicious payment of one customer, ranked newest first."""
    trail = reports.audit_trail(fact_table(spark, data_dir), customer_id=customer_id)
    return trail.select(
        "rank",
        "transaction_id",
        "transaction_ts",
        "amount_usd",
        "merchant_category",
        "merchant_country_code",
        "fraud_score",
        "fraud_rules_fired",
        "customer_risk_tier",
    )


def sample_suspicious_for_review(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A reproducible random sample of suspicious payments for manual review."""
    rows = fact_table(spark, data_dir).where(F.col("is_suspicious"))
    return reports.sample_rows(rows, fraction, seed).select(
        "transaction_id", "customer_id", "transaction_ts", "amount_usd", "fraud_score", "fraud_rules_fired", "customer_risk_tier"
    )


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_daily(scored(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(silver(spark, data_dir))


def country_code_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_code_defects(tables.read_txn_events(spark, data_dir))


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_transactions(tables.read_txn_events(spark, data_dir))


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchants' traffic turns risky: suspicious share per day against their earlier days."""
    return reports.merchant_risk_profile(fact_table(spark, data_dir))


def customer_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of payments by one customer within two minutes, for case review."""
    return scoring.velocity_bursts(scoring.valid_payments(tables.read_txn_events(spark, data_dir)))


# ---------------------------------------------------------------- message log (batch)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log decoded, with its rejection reason (NULL when accepted)."""
    return messages.parse_messages(tables.read_messages(spark, data_dir))


def dead_letter_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dead_letter_reasons_daily(parsed_messages(spark, data_dir))


def dead_letter_samples_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payloads behind each rejection reason, so that a producer team can fix its encoder."""
    return reports.dead_letter_samples(parsed_messages(spark, data_dir))


def ingest_metrics_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_metrics_by_minute(parsed_messages(spark, data_dir))


def batch_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the whole message log in one batch into Bronze, with dead letters beside it.

    Redelivered transaction ids keep their first message in log order;
    scoring then runs over every kept row, with nothing dropped as late.
    """
    base = workspace.run_dir(spark, "batch_ingest")
    # Stored, as decoding costs more than reading the result twice.
    parsed = sinks.materialize_table(parsed_messages(spark, data_dir), os.path.join(base, "parsed"))
    sinks.write_dead_letters(messages.dead_letters(parsed), os.path.join(base, "dead_letters"), 0)
    kept = messages.first_per_transaction(messages.accepted(parsed)).withColumn("ingested_at", F.current_timestamp())
    bronze_root = os.path.join(base, "bronze")
    sinks.write_bronze(scoring.score_transactions(kept), bronze_root, 0)
    return sinks.read_bronze(spark, bronze_root)


def publish_events_to_log(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Normalize, validate and publish landed payments as JSON messages keyed by customer.

    Rejected rows are kept with their violations beside the published log.
    """
    base = workspace.run_dir(spark, "publish")
    normal = validate.normalize_event(tables.read_txn_events(spark, data_dir))
    ok, bad = validate.split_valid(validate.validate_event_contract(normal))
    bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    log = os.path.join(base, "log")
    sinks.publish_messages(messages.partition_messages(messages.encode_events(ok), partitions), log)
    return sinks.read_published(spark, log)

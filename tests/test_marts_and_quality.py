"""Hand-derived answers for staging, the marts, the checks and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rows import T0, frame, payment, secs
from txnrisk.functions import customer_segment, day_of_week, off_hours, surrogate_key
from txnrisk.operators import marts, quality, scoring, staging

NOW = datetime(2026, 4, 4, tzinfo=timezone.utc)


def test_rounding_and_corrupt_rows(spark):
    rows = [payment(0, amount=0.004), payment(1, amount=1.005, at=T0 + secs(600)), payment(2, country=" us", at=T0 + secs(1200)),
            payment(3, country="USA", at=T0 + secs(1800)), payment(4, country=None, at=T0 + secs(2400))]
    silver = {r["transaction_id"]: r for r in staging.stage_transactions(scoring.score_transactions(frame(spark, rows)), NOW).collect()}
    assert sorted(silver) == ["T000001", "T000002"]
    assert str(silver["T000001"]["amount_usd"]) == "1.01"
    assert silver["T000002"]["merchant_country_code"] == "US"


def test_segments(spark):
    ids = ["CUST_000003", "CUST_000001", "CUST_000002", "CUST_000100", "CUST_0000AB"]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = [r[0] for r in df.select(customer_segment("customer_id")).collect()]
    assert got == ["PREMIUM", "STANDARD", "BASIC", "PREMIUM", "BASIC"]


def test_tiers_from_suspicious_counts(spark):
    rows = []
    for c, n in (("CUST_000010", 0), ("CUST_000011", 1), ("CUST_000012", 2), ("CUST_000013", 3)):
        for k in range(4):
            # A suspicious row: risky country without card plus an amount over the limit (40 points).
            rows.append(payment(len(rows), customer=c, amount=2500.0 if k < n else 20.0, country="NG" if k < n else "US",
                                card=not (k < n), at=T0 + secs(900 * k)))
    silver = staging.stage_transactions(scoring.score_transactions(frame(spark, rows)), NOW)
    dim = {r["customer_id"]: r["risk_tier"] for r in marts.dim_customers(silver, NOW).collect()}
    assert dim == {"CUST_000010": "LOW", "CUST_000011": "MEDIUM", "CUST_000012": "MEDIUM", "CUST_000013": "HIGH"}


def test_surrogate_key(spark):
    df = spark.createDataFrame([("CUST_000003", "PREMIUM", "LOW")], "a string, b string, c string")
    assert df.select(surrogate_key(["a", "b", "c"])).first()[0] == "07b5837d4bd6c16619c42c8472815655"


def test_calendar(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 7, 4, 59, 59, tzinfo=timezone.utc),), (datetime(2024, 1, 7, 5, 0, 0, tzinfo=timezone.utc),), (None,)],
        "ts timestamp",
    )
    got = [tuple(r) for r in df.select(day_of_week("ts"), off_hours("ts")).collect()]
    assert got == [(0, True), (0, False), (None, False)]


def test_row_count_check(spark):
    for n, ok in ((99, False), (100, True)):
        df = frame(spark, [payment(i, at=T0 + secs(i)) for i in range(n)])
        res = quality.run_checks(df, [quality.row_count(100)]).first()
        assert res["success"] is ok and res["failed_rows"] == 0


def test_every_check_fails_on_a_bad_row(spark):
    rows = [payment(0, amount=None), payment(0, amount=5_000_000.0, category="CRYPTO", country="USA")]
    bronze = frame(spark, rows).withColumn("fraud_score", F.lit(150))
    now = F.lit(T0 + timedelta(hours=3)).cast("timestamp")
    res = {(r["check"], r["column"]): r for r in quality.run_checks(bronze, quality.bronze_suite(now), suite_row=True).collect()}
    for key in [("not_null", "amount"), ("unique", "transaction_id"), ("between", "amount"), ("in_set", "merchant_category"),
                ("length", "merchant_country"), ("between", "fraud_score"), ("row_age", "ingested_at"), ("row_count", "*")]:
        assert res[key]["success"] is False, key
    assert res[("unique", "transaction_id")]["failed_rows"] == 2
    assert res[("suite", "*")]["failed_rows"] == 8


def test_source_freshness_limits(spark):
    for minutes, status in ((30, "pass"), (31, "warn"), (60, "warn"), (61, "error")):
        df = spark.createDataFrame([(NOW - timedelta(minutes=minutes),)], "ingested_at timestamp")
        assert quality.source_freshness(df, NOW).first()["status"] == status
    empty = spark.createDataFrame([], "ingested_at timestamp")
    assert quality.source_freshness(empty, NOW).first()["status"] == "error"


def test_gold_freshness(spark):
    def breached(minutes):
        df = spark.createDataFrame([(NOW,)], "mart_updated_at timestamp")
        return quality.gold_freshness(df, NOW + timedelta(minutes=minutes)).first()["breached"]

    assert breached(60) is False and breached(61) is True
    empty = spark.createDataFrame([], "mart_updated_at timestamp")
    assert quality.gold_freshness(empty, NOW).first()["breached"] is True


def test_lag_counts_minute_boundaries(spark):
    start = datetime(2026, 4, 4, 0, 0, 59, tzinfo=timezone.utc)
    df = spark.createDataFrame([(start,)], "mart_updated_at timestamp")
    assert quality.gold_freshness(df, start + timedelta(seconds=1)).first()["lag_minutes"] == 1


def test_schema_contract_refuses_mismatches(spark, sf0001):
    from txnrisk.schemas import TXN
    from txnrisk.sources import tables

    t = tables.read_txn_events(spark, sf0001)
    drifted = t.select(*[F.col(c).cast("string") if c == "amount" else F.col(c) for c in t.columns if c != "latitude"],
                       F.lit("web").alias("channel"))
    got = sorted((r["column"], r["problem"]) for r in quality.check_schema_contract(spark, drifted, TXN).collect())
    assert got == [("amount", "type"), ("channel", "extra"), ("latitude", "missing")]
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(drifted, TXN)
    assert quality.enforce_contract(t, TXN).columns == TXN.fieldNames()

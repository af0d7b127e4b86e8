"""Strict decoding of message bodies, exact ranks and deviations, and the reports on bursts, merchants and payloads."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from txnrisk.config import RiskConfig
from txnrisk.operators import reports, scoring
from txnrisk.plans import jobs
from txnrisk.sources import sinks

GOOD = '{"transaction_id":"x","customer_id":"c","amount":1.5,"transaction_ts":"2026-03-02T00:00:00Z"%s}'


def _payments(spark, rows):
    """(id, customer, seconds, amount) as landed payments made up for the test."""
    start = datetime(2026, 3, 2)
    typed = spark.createDataFrame([(i, c, start + timedelta(seconds=s), float(a)) for i, c, s, a in rows], "transaction_id string, customer_id string, transaction_ts timestamp, amount double")
    text = ("account_id", "merchant_id", "merchant_country", "ip_address", "device_fingerprint")
    return typed.withColumns({c: F.lit("x") for c in text} | {"merchant_category": F.lit(""), "card_present": F.lit(True), "latitude": F.lit(0.0), "longitude": F.lit(0.0), "ingested_at": F.col("transaction_ts")})


def test_equal_amounts_have_no_z_score(spark):
    rows = [(f"{c}-{i}", str(c), i * 3, 10.1 + c * 0.37) for c in range(60) for i in range(14)]
    scored = scoring.score_transactions(_payments(spark, rows).repartition(7))
    assert [r[0] for r in scored.select("z_score").distinct().collect()] == [0.0]


def test_any_pair_of_windows_is_scored(spark):
    rows = [(str(i), "c", i * 11, i % 5 + 1) for i in range(80)]
    cfg = RiskConfig(stats_window_s=30, velocity_window_s=29).validate()
    stats = {int(r.transaction_id): r for r in scoring.with_window_stats(_payments(spark, rows), cfg).collect()}
    epoch = int(datetime(2026, 3, 2).timestamp())
    for i in range(80):
        assert stats[i].txn_count_window == sum((epoch + j * 11) // 30 == (epoch + i * 11) // 30 for j in range(80))
        assert stats[i].velocity_count == sum((epoch + j * 11) // 29 == (epoch + i * 11) // 29 for j in range(80))


def test_ranks_run_from_one_without_gaps(spark):
    rows = spark.range(0, 300_000, 1, 40).select(F.col("id").cast("string").alias("transaction_id"), F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 90_001 * 7).alias("transaction_ts"))
    ranked = reports.rank_newest_first(rows)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 1, 300_000)
    first = [r.transaction_id for r in ranked.orderBy("rank").limit(50).collect()]
    assert first == [r.transaction_id for r in rows.orderBy(F.desc("transaction_ts"), "transaction_id").limit(50).collect()]


def test_an_empty_category_is_stored_as_such(spark, tmp_path):
    scored = scoring.score_transactions(_payments(spark, [("1", "c", 0, 1)]))
    both = scored.unionByName(scored.withColumn("merchant_category", F.lit(None).cast("string")))
    sinks.write_bronze(both, str(tmp_path), 0)
    for stored in (sinks.read_bronze(spark, str(tmp_path)), sinks.read_bronze_batch(spark, str(tmp_path), 0)):
        assert {r.merchant_category for r in stored.collect()} == {"", None}


def test_bursts_list_every_window_over_the_limit(spark):
    times = [0, 10, 20, 30, 30, 119, 120, 130, 3590, 3592, 3594, 3596, 3598, 3601, 3710]
    rows = [(f"t{i:02}", "c", s, 1) for i, s in enumerate(times)]
    found = {(r.window_end - datetime(2026, 3, 2)).seconds: r for r in scoring.velocity_bursts(_payments(spark, rows)).collect()}
    expected = {t: [i for i, s in enumerate(times) if t - 120 < s <= t] for t in times}
    assert set(found) == {t for t, inside in expected.items() if len(inside) > 5}
    for t, r in found.items():
        inside = expected[t]
        assert (r.payments, r.transactions, r.first_transaction_id, r.last_transaction_id) == (len(inside), len(inside), f"t{inside[0]:02}", f"t{inside[-1]:02}")


def test_merchant_days_add_up_to_merchant_counts(spark, sf0001):
    days = jobs.merchant_risk_profile(spark, sf0001).groupBy("merchant_id").agg(F.sum("payments"), F.sum("suspicious"))
    whole = jobs.flagged_counts_by_merchant(spark, sf0001).select("merchant_id", "transactions", "flagged")
    assert {tuple(r) for r in days.collect()} == {tuple(r) for r in whole.collect()}

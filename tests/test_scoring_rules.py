"""Hand-derived answers for the scoring rules, windows and verdicts."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from rows import T0, frame, payment, secs
from txnrisk.operators import scoring


def score(spark, rows):
    return {r["transaction_id"]: r for r in scoring.score_transactions(frame(spark, rows)).collect()}


def test_smallest_z_score_hit(spark):
    rows = [payment(i, amount=10.0, at=T0 + secs(i)) for i in range(10)] + [payment(10, amount=1000.0, at=T0 + secs(20))]
    out = score(spark, rows)["T000010"]
    assert out["z_score"] == pytest.approx(3.015113, abs=1e-6)
    assert out["z_score_flag"] is True


def test_one_row_too_few(spark):
    rows = [payment(i, amount=10.0, at=T0 + secs(i)) for i in range(9)] + [payment(9, amount=1000.0, at=T0 + secs(20))]
    out = score(spark, rows)["T000009"]
    assert out["z_score"] == pytest.approx(2.846050, abs=1e-6)
    assert out["z_score_flag"] is False


def test_low_outlier_is_not_flagged(spark):
    rows = [payment(i, amount=1000.0, at=T0 + secs(i)) for i in range(10)] + [payment(10, amount=10.0, at=T0 + secs(20))]
    out = score(spark, rows)["T000010"]
    assert out["z_score"] == pytest.approx(-3.015113, abs=1e-6)
    assert out["z_score_flag"] is False


def test_no_spread_gives_zero(spark):
    single = score(spark, [payment(0, amount=50.0)])["T000000"]
    equal = score(spark, [payment(i, amount=5.0, at=T0 + secs(i)) for i in range(4)])
    assert single["z_score"] == 0.0
    assert all(r["z_score"] == 0.0 for r in equal.values())


def test_velocity_edge(spark):
    five = score(spark, [payment(i, at=T0 + secs(10 * i)) for i in range(5)])
    six = score(spark, [payment(i, at=T0 + secs(10 * i)) for i in range(6)])
    assert not any(r["velocity_flag"] for r in five.values())
    assert all(r["velocity_flag"] for r in six.values())


def test_split_burst_across_a_window_edge(spark):
    rows = [payment(i, at=T0 + secs(119) + secs(i / 10)) for i in range(3)]
    rows += [payment(3 + i, at=T0 + secs(121) + secs(i / 10)) for i in range(3)]
    tumbling = score(spark, rows)
    assert not any(r["velocity_flag"] for r in tumbling.values())
    trailing = {r["transaction_id"]: r for r in scoring.score_trailing(frame(spark, rows)).collect()}
    assert [trailing[f"T{i:06d}"]["velocity_flag"] for i in range(6)] == [False] * 5 + [True]


def test_window_boundary_gives_one_row_per_row(spark):
    rows = [payment(0, at=T0 + secs(540)), payment(1, at=T0 + secs(600))]
    assert scoring.score_transactions(frame(spark, rows)).count() == 2


def test_amount_threshold_edge(spark):
    out = score(spark, [payment(0, amount=2000.00, card=False), payment(1, amount=2000.01, card=False, at=T0 + secs(900))])
    assert out["T000000"]["fraud_score"] == 0
    assert out["T000001"]["fraud_score"] == 10


def test_country_rule_is_exact_and_card_not_present(spark):
    rows = [
        payment(0, country="NG", card=True),
        payment(1, country="NG", card=False, at=T0 + secs(900)),
        payment(2, country="ng", card=False, at=T0 + secs(1800)),
    ]
    out = score(spark, rows)
    assert [out[f"T{i:06d}"]["fraud_score"] for i in range(3)] == [0, 30, 0]


def test_cutoff_over_all_flag_combinations(spark):
    from txnrisk.config import DEFAULT_CONFIG

    combos = list(product([False, True], repeat=4))
    df = spark.createDataFrame(combos, "z_score_flag boolean, high_risk_flag boolean, velocity_flag boolean, threshold_flag boolean")
    s = scoring.fraud_score(DEFAULT_CONFIG)
    got = {tuple(r[:4]): r["s"] for r in df.select("*", s.alias("s")).collect()}
    suspicious = [k for k, v in got.items() if v >= 40]
    assert len(suspicious) == 11
    assert got[(False, True, False, True)] == 40
    assert got[(False, False, True, True)] == 30


def test_null_card_makes_null_score(spark):
    out = score(spark, [payment(0, amount=50.0, card=None), payment(1, amount=50.0, country="NG", card=None, at=T0 + secs(900))])
    assert out["T000000"]["fraud_score"] == 0
    assert out["T000001"]["fraud_score"] is None
    assert out["T000001"]["fraud_rules_fired"] == ""
    assert out["T000001"]["is_suspicious"] is None


def test_invalid_rows_are_left_out(spark):
    rows = [
        payment(0, amount=float("nan")),
        payment(1, amount=-5.0),
        payment(2, amount=0.0),
        payment(3, amount=None),
        payment(4, customer=None),
        payment(5, at=None),
        payment(6, amount=float("inf")),
        payment(7, amount=12.5),
    ]
    assert sorted(score(spark, rows)) == ["T000007"]


def test_repeated_rows_stay_and_count(spark):
    rows = [payment(0, at=T0 + secs(1))] * 6
    out = scoring.score_transactions(frame(spark, rows)).collect()
    assert len(out) == 6 and all(r["velocity_flag"] for r in out)


def test_hot_customer_windows_match_exact_statistics(spark):
    # One customer with many rows spread over two outer windows.
    rows = [payment(i, amount=float(i % 17 + 1), at=T0 + secs(3 * i)) for i in range(400)]
    bronze = scoring.score_transactions(frame(spark, rows))
    stats = scoring.window_amount_stats(scoring.valid_payments(frame(spark, rows)))
    joined = bronze.join(
        stats, (bronze.customer_id == stats.customer_id) & (bronze.transaction_ts >= stats.window_start)
        & (bronze.transaction_ts < stats.window_end)
    )
    expected = F.when(F.col("std_amount") > 0, (F.col("amount") - F.col("avg_amount")) / F.col("std_amount")).otherwise(0.0)
    bad = joined.where(F.abs(F.col("z_score") - expected) > 1e-9).count()
    assert joined.count() == 400 and bad == 0

"""Revised verdicts, rule limits, repaired messages and published models."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import compare
from rows import T0, frame, payment, secs
from txnrisk.config import DEFAULT_CONFIG, MICROS_PER_MINUTE
from txnrisk.operators import backtest, history, marts, merge, quality, rescoring, scoring
from txnrisk.plans import jobs
from txnrisk.schemas import BRONZE_COLUMNS

SLOT = 30 * MICROS_PER_MINUTE


def rows_of(df):
    return compare.normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def late(spark):
    """Payments of two customers in half an hour that land over three hours, some of them twice."""
    rng = np.random.default_rng(5)
    rows = [
        payment(i, customer=f"CUST_0000000{i % 2}", amount=float(rng.choice([10, 11, 12, 4000])), at=T0 + secs(int(rng.integers(0, 1800))), card=bool(i % 3),
                country=["US", "NG", None][i % 3], ingested=T0 + timedelta(minutes=int(rng.integers(30, 200))))
        for i in range(160)
    ]
    return frame(spark, [*rows, *rows[:12]])


def _slots(txns):
    slot = F.floor(F.unix_micros("ingested_at") / SLOT)
    return [r[0] for r in txns.select(slot.alias("s")).distinct().orderBy("s").collect()], slot


def test_revisions_are_what_changes_between_backfills(late):
    """Bronze is backfilled after every load; equal rows have equal verdicts, so they are compared by their content."""
    slots, slot = _slots(late)
    key, before, expected = ["transaction_id", "ingested_at"], {}, []
    for n in slots:
        after = {}
        for r in scoring.score_transactions(late.where(slot <= n)).collect():
            after.setdefault(tuple(r[k] for k in key), []).append(r)
        for k, rows in after.items():
            for old, new in zip(before.get(k, []), rows):
                if old.fraud_rules_fired != new.fraud_rules_fired:
                    start = datetime.fromtimestamp(n * SLOT / 1e6, timezone.utc).replace(tzinfo=None)
                    expected.append((start, new.transaction_id, new.customer_id, new.transaction_ts, new.ingested_at, old.fraud_rules_fired, new.fraud_rules_fired, old.fraud_score, new.fraud_score))
        before = after
    assert len(expected) > 10
    assert rows_of(rescoring.revisions(late, SLOT)) == compare.normalise(expected)


def test_single_loads_revise_the_same_rows_and_leave_a_full_backfill(spark, late, tmp_path):
    slots, slot = _slots(late)
    revised = []
    for i, n in enumerate(slots):
        new = late.where(slot == n)
        found = rescoring.rescore_load(spark, str(tmp_path), new, n, slots[:i])
        revised += [tuple(r)[1:] for r in found.collect()]
    assert compare.normalise(revised) == compare.normalise([tuple(r)[1:] for r in rescoring.revisions(late, SLOT).collect()])
    stored = rows_of(rescoring.read_rescored(spark, str(tmp_path), slots))
    assert stored == rows_of(scoring.score_transactions(late).select(*BRONZE_COLUMNS))
    rescoring.rescore_load(spark, str(tmp_path), new, n, slots[:-1])
    assert rows_of(rescoring.read_rescored(spark, str(tmp_path), slots)) == stored


def test_a_load_scores_only_the_windows_it_touches(spark, tmp_path):
    far = [payment(i, at=T0 + secs(3600 * i)) for i in range(5)]
    rescoring.rescore_load(spark, str(tmp_path), frame(spark, far), 1, [])
    rescoring.rescore_load(spark, str(tmp_path), frame(spark, [payment(9, at=T0 + secs(5))]), 2, [1])
    assert {r.transaction_id for r in spark.read.parquet(f"{tmp_path}/load=2").collect()} == {"T000000", "T000009"}


def test_backtest_agrees_with_scoring_under_each_setting(late):
    settings = [(3.0, 5, 2000.0, 40), (0.5, 2, 11.0, 30), (0.5, 5, 5000.0, 50), (3.0, 2, 11.0, 20)]
    now = {(r.transaction_id, r.ingested_at): r.is_suspicious for r in scoring.score_transactions(late).collect()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in backtest.backtest_limits(late, settings).collect()}
    for z, v, a, cutoff in settings:
        cfg = replace(DEFAULT_CONFIG, z_threshold=z, velocity_max=v, amount_limit=a, cutoff=cutoff)
        rows = [(bool(r.is_suspicious), bool(now[r.transaction_id, r.ingested_at])) for r in scoring.score_transactions(late, cfg).collect()]
        assert found[z, v, a, cutoff] == (sum(t for t, _ in rows), rows.count((True, False)), rows.count((False, True)))
    assert found[settings[0]][1:] == (0, 0)


def test_backtest_of_no_payments_lists_every_setting(late):
    assert {tuple(r)[4:] for r in backtest.backtest_limits(late.limit(0)).collect()} == {(0, 0, 0)}


def test_a_drifted_model_changes_nothing_stored(spark, tmp_path):
    contract = T.StructType.fromDDL("a int, b string")
    path = str(tmp_path / "model")
    assert quality.publish_model(spark, path, spark.sql("SELECT 'x' AS B, 1 AS A"), contract).isEmpty()
    problems = quality.publish_model(spark, path, spark.sql("SELECT 2L AS a, 'y' AS c"), contract).collect()
    assert {(r.column, r.problem) for r in problems} == {("a", "type"), ("b", "missing"), ("c", "extra")}
    assert list(map(tuple, merge.stored_table(spark, path).collect())) == [(1, "x")]


def test_a_snapshot_must_be_later_than_the_last_one_even_if_that_changed_nothing(spark, tmp_path):
    snap = spark.createDataFrame([("C", "BASIC", "LOW")], "customer_id string, customer_segment string, risk_tier string")
    first, second = datetime(2026, 3, 6, tzinfo=timezone.utc), datetime(2026, 3, 10, tzinfo=timezone.utc)
    for at in (first, second):
        assert history.load_snapshot(spark, str(tmp_path), snap, at).count() == 1
    for at in (second, first + timedelta(days=1)):
        with pytest.raises(ValueError):
            history.load_snapshot(spark, str(tmp_path), snap, at)


def test_logged_updates_read_like_merged_ones(spark, tmp_path, monkeypatch):
    """Updates of stored keys, older versions, new keys and missing keys, logged one load at a time."""
    schema = "transaction_id string, ingested_at int, day string, amount long"
    loads = [[("a", 1, "x", 1), ("b", 5, "x", 2), (None, 1, "y", 3)], [("a", 2, "y", 4), ("c", 1, "x", 5)], [("b", 3, "x", 6), (None, 2, "y", 7)], [("c", 1, "x", 9)]]
    monkeypatch.setattr(merge, "MERGE_SHARE", 100)
    for load in loads:
        merge.log_updates(spark, str(tmp_path / "log"), spark.createDataFrame(load, schema), partition_by="day")
        merged = merge.upsert_table(spark, str(tmp_path / "merged"), spark.createDataFrame(load, schema), partition_by="day")
        assert rows_of(merge.stored_table(spark, str(tmp_path / "log"))) == rows_of(merged)
    monkeypatch.setattr(merge, "MERGE_SHARE", 0)
    merge.log_updates(spark, str(tmp_path / "log"), spark.createDataFrame([("d", 1, "x", 1)], schema), partition_by="day")
    assert rows_of(merge.stored_table(spark, str(tmp_path / "log"))) == rows_of(merged.union(spark.createDataFrame([("d", 1, "x", 1)], schema)))


def test_a_busy_customer_is_joined_in_many_tasks(spark, sf001):
    silver = jobs.silver(spark, sf001)
    busy = silver.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    dim = marts.dim_customers(silver)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for key, value in zip(old, ("-1", "false")):
            spark.conf.set(key, value)
        places = {spread: marts.join_current_customer(silver, dim, spread).select("customer_id", "customer_segment", F.spark_partition_id()).distinct().collect() for spread in (False, True)}
        assert [sum(r[0] == busy for r in places[spread]) > 1 for spread in (False, True)] == [False, True]
        assert rows_of(marts.join_current_customer(silver, dim, True).drop("dbt_loaded_at")) == rows_of(marts.join_current_customer(silver, dim).drop("dbt_loaded_at"))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)

"""Properties: merges, history, incremental loads and message coding."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

import compare
from txnrisk.operators import history, incremental, marts, merge, scoring, staging
from txnrisk.plans import jobs
from txnrisk.schemas import FACT_COLUMNS
from txnrisk.sources import tables, workspace


def rows_of(df):
    return compare.normalise([tuple(r) for r in df.collect()])


def test_merge_is_idempotent_and_order_free(spark, odd):
    t = tables.read_txn_events(spark, odd)
    a, b = t.where(F.hour("ingested_at") < 12), t.where(F.hour("ingested_at") >= 12)
    once = merge.merge_upsert(None, t)
    twice = merge.merge_upsert(once, t)
    split = merge.merge_upsert(merge.merge_upsert(None, b), a)
    assert rows_of(once) == rows_of(twice) == rows_of(split)
    assert once.count() == t.select("transaction_id").distinct().count()


def test_stored_upsert_in_batches_equals_one_merge(spark, odd):
    t = tables.read_txn_events(spark, odd)
    path = workspace.run_dir(spark, "test_upsert") + "/payments"
    day = F.to_date("ingested_at")
    for part in (t.where(F.dayofmonth("ingested_at") % 2 == 1), t.where(F.dayofmonth("ingested_at") % 2 == 0), t):
        stored = merge.upsert_table(spark, path, part.withColumn("d", day), partition_by="d")
    assert rows_of(stored.drop("d")) == rows_of(merge.merge_upsert(None, t))


def test_history_versions_are_contiguous(spark, odd):
    h = jobs.customer_history(spark, odd)
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = h.select("valid_to", F.lead("valid_from").over(w).alias("nxt")).where(
        F.col("nxt").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("nxt"))
    )
    assert gaps.count() == 0


def test_folded_history_equals_one_pass(spark, sf001):
    assert rows_of(jobs.customer_history_scd2(spark, sf001)) == rows_of(jobs.customer_history(spark, sf001))


def test_history_from_loads_fold_equals_one_pass(spark, sf001):
    silver = jobs.silver(spark, sf001)
    one_pass = history.history_from_loads(silver, jobs.WEEKLY_LOAD_ENDS)
    assert rows_of(jobs.customer_history_from_loads(spark, sf001)) == rows_of(one_pass)


def test_returning_tier_opens_a_new_version(spark):
    snaps = spark.createDataFrame(
        [("C1", datetime(2026, 3, d, tzinfo=timezone.utc), "BASIC", t) for d, t in ((6, "LOW"), (10, "MEDIUM"), (14, "LOW"))],
        "customer_id string, snapshot_at timestamp, customer_segment string, risk_tier string",
    )
    h = history.scd2_from_snapshots(snaps).orderBy("valid_from").collect()
    assert [r["risk_tier"] for r in h] == ["LOW", "MEDIUM", "LOW"]
    assert len({r["customer_sk"] for r in h}) == 3 and [r["is_current"] for r in h] == [False, False, True]


def test_folding_a_snapshot_sends_no_table_through_the_driver(spark):
    columns = "customer_id string, customer_segment string, risk_tier string"
    at = [datetime(2026, 3, d, tzinfo=timezone.utc) for d in (6, 10)]
    first = spark.createDataFrame([("same", "BASIC", "LOW"), ("moved", "BASIC", "LOW"), ("absent", "BASIC", "LOW")], columns)
    second = spark.createDataFrame([("same", "BASIC", "LOW"), ("moved", "BASIC", "HIGH"), ("new", "BASIC", "LOW")], columns)
    folded = history.apply_snapshot(history.apply_snapshot(None, first, at[0]), second, at[1])
    found = folded.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_if("is_current").alias("current"))
    assert {tuple(r) for r in found.collect()} == {("same", 1, 1), ("moved", 2, 1), ("absent", 1, 1), ("new", 1, 1)}
    # Tables as small as these are broadcast wherever the join allows it.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_daily_loads_equal_their_one_pass_form(spark, sf0001):
    bronze = jobs.scored(spark, sf0001)
    silver = staging.stage_transactions(bronze)
    path = workspace.run_dir(spark, "test_daily") + "/fact"
    loaded = incremental.run_daily_loads(spark, silver, path)
    assert rows_of(loaded) == rows_of(incremental.fact_from_daily_loads(silver).select(*FACT_COLUMNS))
    again = incremental.load_fact_increment(spark, silver, path, datetime(2026, 5, 1, tzinfo=timezone.utc))
    assert rows_of(again) == rows_of(loaded)


def test_published_partitions_follow_the_key(spark, sf0001):
    pub = jobs.publish_events_to_log(spark, sf0001)
    assert pub.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    assert pub.where((F.col("partition") < 0) | (F.col("partition") > 7)).count() == 0


def test_scoring_plan_stays_in_the_jvm(spark, sf001):
    plan = jobs.scored(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

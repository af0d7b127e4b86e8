"""Reading a query result as the input of the quality checks."""

from __future__ import annotations

import pytest

from txnrisk.operators import quality
from txnrisk.plans import jobs
from txnrisk.sources import tables


def test_query_without_url_runs_on_spark_sql(spark, sf0001):
    tables.read_txn_events(spark, sf0001).createOrReplaceTempView("landed")
    got = tables.read_sql_query(spark, "SELECT transaction_id FROM landed WHERE amount > 100")
    want = tables.read_txn_events(spark, sf0001).where("amount > 100").select("transaction_id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_partitioned_read_needs_its_bounds(spark):
    with pytest.raises(ValueError):
        tables.read_sql_query(spark, "SELECT 1 AS k", url="jdbc:none", partition_column="k", num_partitions=4)


def test_suite_on_query_result_equals_suite_on_latest_batch(spark, sf0001):
    got = jobs.scan_sql_query(spark, sf0001).collect()
    want = quality.run_bronze_suite(jobs.scored(spark, sf0001)).collect()
    assert sorted(got) == sorted(want)
    assert any(r["check"] == "suite" for r in got)


def test_custom_query_narrows_the_checked_rows(spark, sf0001):
    query = "SELECT * FROM bronze_transactions WHERE merchant_category = 'grocery'"
    rows = {r["check"]: r for r in jobs.scan_sql_query(spark, sf0001, query=query).collect() if r["column"] == "*"}
    assert rows["suite"]["evaluated_rows"] == 11

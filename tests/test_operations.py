"""Gated, released, compacted and erased tables, stored failures, and reads from outside systems."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

import compare
from rows import T0, frame, payment, secs
from txnrisk.operators import compaction, erasure, quality, scoring
from txnrisk.plans import jobs
from txnrisk.sources import tables


def rows_of(df):
    return compare.normalise([tuple(r) for r in df.collect()])


def _half_hour(first: int, n: int, slot: int, **fields):
    """``n`` sound payments, ten minutes apart in pairs of customers, that land in one slot."""
    return [payment(first + i, customer=f"CUST_{i:08}", at=T0 + secs(600 * slot), ingested=T0 + timedelta(minutes=30 * slot, seconds=i), **fields) for i in range(n)]


def test_a_slot_is_admitted_only_when_every_check_passes(spark):
    txns = frame(spark, [*_half_hour(0, 100, 0), *_half_hour(200, 99, 1), *_half_hour(400, 100, 2), payment(400, customer="CUST_9", at=T0, ingested=T0 + timedelta(minutes=65))])
    found = quality.gate_slots(scoring.score_transactions(txns)).orderBy("load_start").collect()
    assert [(r.rows, r.checks_failed, r.admitted) for r in found] == [(100, 0, True), (99, 1, False), (101, 1, False)]


def test_failing_rows_are_stored_once_for_each_check(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3), ("c", 4)], "k string, v int")
    stored = quality.store_failures(rows, [quality.unique("k"), quality.not_null("k"), quality.not_null("v")], str(tmp_path / "failed"))
    assert sorted(map(str, map(tuple, stored.collect()))) == sorted(map(str, [("a", 1, "unique:k"), ("a", 2, "unique:k"), ("b", None, "not_null:v"), (None, 3, "not_null:k")]))


def test_model_tests_count_failing_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v int")
    checks = [quality.unique("k"), quality.not_null("v"), quality.in_set("k", ["a", "b"], "accepted")]
    found = {(r.check, r.column): (r.failed_rows, r.success) for r in quality.run_model_tests({"t": rows}, {"t": checks}).collect()}
    assert found == {("unique", "k"): (2, False), ("not_null", "v"): (1, False), ("accepted", "k"): (0, True)}


def test_compaction_leaves_one_file_and_every_row(spark, tmp_path):
    path, rows = str(tmp_path), [(i, c) for i, c in enumerate(["A", "a", None, "", "B "] * 4)]
    for i in range(0, 20, 5):
        compaction.append_load(spark, path, spark.createDataFrame(rows[i : i + 5], "n int, c string").repartition(3), "c")
    before = rows_of(compaction.read_loads(spark, path))
    assert {r.files for r in compaction.files_by(compaction.read_loads(spark, path), "c").collect()} == {4}
    assert compaction.compact(spark, path) and not compaction.compact(spark, path)
    assert rows_of(compaction.read_loads(spark, path)) == before
    after = compaction.files_by(compaction.read_loads(spark, path), "c").collect()
    assert len(after) == 5 and {(r.rows, r.files) for r in after} == {(4, 1)}


def test_compaction_splits_files_above_twice_the_target(spark, tmp_path):
    compaction.append_load(spark, str(tmp_path), spark.range(0, 20_000, 1, 1).select("id", F.lit("x").alias("c"), F.sha2(F.col("id").cast("string"), 256).alias("t")), "c")
    size = spark.read.parquet(f"{tmp_path}/data/*").select("_metadata.file_size").first()[0]
    assert compaction.compact(spark, str(tmp_path), size // 4) == 1
    files = compaction.files_by(compaction.read_loads(spark, str(tmp_path)), "c").first()
    assert files.rows == 20_000 and files.files >= 4 and not compaction.compact(spark, str(tmp_path), size // 4)


def test_erasure_finds_ids_in_any_text_and_only_whole_ones(spark, tmp_path):
    """Payloads made up for the test."""
    rows = [("CUST_1", None, b"x"), (None, "ACC_CUST_1_2", b"x"), (None, None, b'{"id":"CUST_1"}'), ("CUST_12", "cust_1", b"CUST_1a"), ("CUST_", "1", b""), (None, None, None)]
    table = spark.createDataFrame(rows, "a string, b string, body binary")
    assert erasure.erase_customers(table, ["CUST_1"], str(tmp_path / "once")) == (6, 3)
    assert erasure.erase_customers(spark.read.parquet(str(tmp_path / "once")), ["CUST_1"], str(tmp_path / "twice")) == (3, 0)


def test_dashboard_figures_end_as_those_of_the_last_fact(spark, odd):
    from txnrisk.operators import restatements

    figures = restatements.daily_figures(jobs.silver(spark, odd))
    last = figures.groupBy("transaction_date").agg(F.max_by(F.struct("transactions", "flagged", "flagged_amount_usd"), "load_date").alias("f")).select("transaction_date", "f.*")
    assert rows_of(last.where("transactions > 0")) == rows_of(jobs.flagged_counts_daily(spark, odd).select(*last.columns))


class _Reader:
    """Stands in for a session's reader, so that no database is needed."""

    def __init__(self):
        self.options = {}

    @property
    def read(self):
        return self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.options


def test_a_warehouse_query_is_read_in_one_or_many_ranges():
    plain = tables.read_sql_query(_Reader(), "SELECT 1", "jdbc:x", {"user": "u"})
    assert plain == {"format": "jdbc", "url": "jdbc:x", "fetchsize": "10000", "user": "u", "query": "SELECT 1"}
    ranged = tables.read_sql_query(_Reader(), "SELECT n FROM t", "jdbc:x", None, "n", 0, 90, 3)
    assert ranged["dbtable"] == "(SELECT n FROM t) scanned" and "query" not in ranged
    assert [ranged[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")] == ["n", "0", "90", "3"]

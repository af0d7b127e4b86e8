"""Stored upserts: odd partitions, schema changes and loads that fail."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import merge

SCHEMA = "transaction_id string, ingested_at int, day string, amount long"


def _upsert(spark, path, rows, schema=SCHEMA):
    merge.upsert_table(spark, path, spark.createDataFrame(rows, schema), partition_by="day")
    return sorted((tuple(r) for r in merge.stored_table(spark, path).collect()), key=str)


@pytest.fixture
def path(spark, tmp_path):
    path = str(tmp_path / "fact")
    assert merge.stored_table(spark, path) is None
    _upsert(spark, path, [("a", 1, None, 1), ("b", 1, None, 2), ("c", 1, "2026-03-02", 3), ("d", 1, "", 4)])
    return path


def test_rows_without_a_day_are_kept_and_updated(spark, path):
    found = _upsert(spark, path, [("c", 2, "2026-03-02", 30), ("e", 2, None, 5)])
    assert found == [("a", 1, None, 1), ("b", 1, None, 2), ("c", 2, "2026-03-02", 30), ("d", 1, "", 4), ("e", 2, None, 5)]
    assert _upsert(spark, path, [("b", 3, None, 20)])[1] == ("b", 3, None, 20)
    assert len(_upsert(spark, path, [])) == 5


def test_a_row_that_changes_its_day_is_there_once(spark, path):
    found = _upsert(spark, path, [("c", 2, "2026-03-03", 3), ("a", 0, "2026-03-03", 9)])
    assert found == [("a", 1, None, 1), ("b", 1, None, 2), ("c", 2, "2026-03-03", 3), ("d", 1, "", 4)]


def test_new_dropped_and_retyped_columns(spark, path):
    found = _upsert(spark, path, [("e", 2, "x/y", 1.5, True)], "transaction_id string, ingested_at int, day string, share double, flag boolean")
    assert found == [("a", 1, None, None, None), ("b", 1, None, None, None), ("c", 1, "2026-03-02", None, None), ("d", 1, "", None, None), ("e", 2, "x/y", 1.5, True)]
    found = _upsert(spark, path, [("f", 3, "x/y", 2, False)], "transaction_id string, ingested_at int, day string, share int, flag boolean")
    assert found[-2:] == [("e", 2, "x/y", 1, True), ("f", 3, "x/y", 2, False)] and len(found) == 6


def test_a_load_that_fails_changes_nothing(spark, path):
    before = sorted(map(str, merge.stored_table(spark, path).collect()))
    broken = spark.createDataFrame([("a", 5, None, 7)], SCHEMA).withColumn("amount", F.raise_error(F.lit("made up for this test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        merge.upsert_table(spark, path, broken, partition_by="day")
    assert sorted(map(str, merge.stored_table(spark, path).collect())) == before


def test_an_unreadable_table_is_not_replaced(spark, path):
    for file in glob.glob(os.path.join(path, "data", "*", "_part=none", "*.parquet")):
        with open(file, "wb") as out:
            out.write(b"not a Parquet file; made up for this test")
        os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    versions = set(glob.glob(os.path.join(path, "versions", "*.parquet")))
    with pytest.raises(Exception):
        _upsert(spark, path, [("a", 2, None, 1)])
    assert set(glob.glob(os.path.join(path, "versions", "*.parquet"))) == versions

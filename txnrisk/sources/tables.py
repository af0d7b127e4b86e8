"""Batch reads of the landed tables.

Every read names its columns so Parquet scans prune to what a job uses and
filters on plain columns push down into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import MESSAGE, TXN_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, name_or_path: str, data_dir: str | None = None) -> DataFrame:
    """Read a Parquet table by path, or by name inside ``data_dir``."""
    path = table_path(data_dir, name_or_path) if data_dir else name_or_path
    return spark.read.parquet(path)


def read_txn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payments: the 13 event fields plus ``ingested_at``."""
    return scan_table(spark, "txn_events", data_dir).select(*TXN_COLUMNS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payment message log."""
    return scan_table(spark, "hub_messages", data_dir).select(*[f.name for f in MESSAGE.fields])


def read_tier_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic customer dimension snapshots."""
    return scan_table(spark, "tier_snapshots", data_dir).select(
        "customer_id", "snapshot_at", "customer_segment", "risk_tier"
    )


def ingested_upto(df: DataFrame, as_of) -> DataFrame:
    """Rows landed at or before ``as_of`` (pushed into the scan as a filter)."""
    return df.where(F.col("ingested_at") <= F.lit(as_of))


def read_sql_query(
    spark: SparkSession,
    query: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Result of a SQL query, as the input of the quality checks.

    With ``url`` the query runs in an external SQL warehouse over JDBC
    (driver, user and password go in ``properties``).  Given a numeric,
    date or timestamp ``partition_column`` of the result with its bounds
    and ``num_partitions``, Spark reads the result with that many parallel
    range queries over the subquery, one per task, rather than through a
    single connection; rows outside the bounds still land in the first or
    last range.  Without ``url`` the query runs on Spark SQL over the
    session's tables and views, so the scan, filters and pruning stay in
    Catalyst.
    """
    if url is None:
        return spark.sql(query)
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) scanned")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )

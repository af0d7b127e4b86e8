"""Writers for the layered tables.

Bronze is append-only and split into ``batch_id=<n>`` folders, each
partitioned by ``merchant_category``.  A batch is written with a static
overwrite of its own folder, so replaying a batch (after a failure or a
restart) replaces exactly its earlier output and nothing else.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schemas import BRONZE, BRONZE_COLUMNS, DEAD_LETTER

#: The category as a column of the Bronze files, besides their folder.
CATEGORY = "category_as_sent"


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows known to the driver as a DataFrame of one partition, made without a Python worker."""
    names = T.StructType.fromDDL(schema).fieldNames()
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def write_batch(df: DataFrame, root: str, batch_id, partition_by: str | None = None, fmt: str = "parquet") -> str:
    """Overwrite ``<root>/batch_id=<batch_id>`` with ``df``; return that folder."""
    path = os.path.join(root, f"batch_id={batch_id}")
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def read_batch(spark: SparkSession, root: str, batch_id, schema: T.StructType) -> DataFrame:
    """Read back what :func:`write_batch` wrote for one batch."""
    return spark.read.schema(schema).parquet(os.path.join(root, f"batch_id={batch_id}"))


def write_bronze(scored: DataFrame, root: str, batch_id) -> str:
    """Write one Bronze batch partitioned by ``merchant_category``.

    Empty and NULL categories share a folder, so the files hold the category too.
    """
    return write_batch(scored.select(*BRONZE_COLUMNS, F.col("merchant_category").alias(CATEGORY)), root, batch_id, "merchant_category")


def _with_partitions(schema: T.StructType, *names: str) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in names]
    fields += [T.StructField(n, T.StringType(), True) for n in names]
    return T.StructType(fields)


def _bronze_files(spark: SparkSession, path: str, *partitions: str) -> DataFrame:
    schema = _with_partitions(T.StructType([*BRONZE.fields, T.StructField(CATEGORY, T.StringType())]), *partitions)
    return spark.read.schema(schema).option("basePath", path).parquet(path).withColumn("merchant_category", F.col(CATEGORY))


def read_bronze_batches(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with the ``batch_id`` that wrote each row."""
    return _bronze_files(spark, root, "batch_id", "merchant_category")


def read_bronze(spark: SparkSession, root: str, upto_batch: int | None = None) -> DataFrame:
    """Read Bronze (all batches, or those up to ``upto_batch``) in contract column order.

    ``batch_id`` is a partition column, so a filter on it prunes folders.
    """
    df = read_bronze_batches(spark, root)
    if upto_batch is not None:
        df = df.where(F.col("batch_id").cast("long") <= upto_batch)
    return df.select(*BRONZE_COLUMNS)


def read_bronze_batch(spark: SparkSession, root: str, batch_id) -> DataFrame:
    """Read one Bronze batch folder (empty when the batch wrote no rows)."""
    return _bronze_files(spark, os.path.join(root, f"batch_id={batch_id}"), "merchant_category").select(*BRONZE_COLUMNS)


def write_dead_letters(dead: DataFrame, root: str, batch_id) -> str:
    """Write one batch of dead letters as JSON lines."""
    return write_batch(dead.select(*[f.name for f in DEAD_LETTER.fields]), root, batch_id, fmt="json")


def materialize_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace a table with a full rebuild and return it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published message folder back as ``key, value, partition``."""
    df = spark.read.schema("key string, value string, partition int").json(path)
    return df.select("key", "value", F.col("partition").cast("int").alias("partition"))


def publish_messages(messages: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Publish ``key, value, partition`` messages.

    ``fmt="json"`` writes one folder per log partition holding key/value
    lines; any other format (for example ``kafka`` with its
    ``kafka.bootstrap.servers`` and ``topic`` options) is passed through to
    Spark's writer with ``key`` and ``value`` columns.
    """
    if fmt == "json":
        messages.write.mode("overwrite").partitionBy("partition").json(path)
        return
    writer = messages.select("key", "value", "partition").write.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()

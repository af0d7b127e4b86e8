"""An append-only table in many loads, and its compaction into few large files.

The table is a list of folders, one or more per partition.  A load adds folders and a
compaction replaces some; either takes effect when the next version of the list is
written, so an interrupted run leaves the table as it was.
"""

from __future__ import annotations

import json
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators import merge


def append_load(spark: SparkSession, path: str, rows: DataFrame, partition_by: str) -> None:
    """Add one load to the table at ``path``, in files of its own for every partition."""
    folder = os.path.join("data", uuid.uuid4().hex)
    rows.withColumn("_part", merge.part_name(partition_by)).write.partitionBy("_part").parquet(os.path.join(path, folder))
    added = [(name.removeprefix("_part="), os.path.join(folder, name)) for name in merge.folder_names(spark, os.path.join(path, folder)) if name.startswith("_part=")]
    old = [(p.part, p.folder) for p in merge.latest_parts(spark, path) if p.folder]
    merge.add_version(spark, path, old + added, rows.schema.json())


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table, with Spark's ``_metadata`` of the files that hold them."""
    parts = merge.latest_parts(spark, path)
    return spark.read.schema(T.StructType.fromJson(json.loads(parts[0].columns))).parquet(*[os.path.join(path, p.folder) for p in parts])


def files_by(table: DataFrame, column: str) -> DataFrame:
    """Rows and data files of each value of ``column``, compared exactly."""
    files = table.groupBy(column, F.col("_metadata.file_path").alias("file")).count()
    return files.groupBy(column).agg(F.sum("count").alias("rows"), F.count("*").alias("files"))


def compact(spark: SparkSession, path: str, target_bytes: int = 128 * 2**20) -> int:
    """Rewrite partitions whose files are too small or too large, and return how many were.

    A partition is left alone if at most one of its files is below half of
    ``target_bytes`` and none above twice of it.
    """
    parts = merge.latest_parts(spark, path)
    folders: dict[str, list[str]] = {}
    for p in parts:
        folders.setdefault(p.part, []).append(p.folder)
    schema, run, kept, rewritten = parts[0].columns, uuid.uuid4().hex, [], 0
    # One small job per partition at fault; the rows stay with the executors.
    for part, own in folders.items():
        sizes = [size for folder in own for size in merge.file_sizes(spark, os.path.join(path, folder))]
        if sum(s < target_bytes / 2 for s in sizes) <= 1 and max(sizes, default=0) <= 2 * target_bytes:
            kept += [(part, folder) for folder in own]
            continue
        folder = os.path.join("data", run, f"_part={part}")
        rows = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*[os.path.join(path, f) for f in own])
        count = math.ceil(sum(sizes) / target_bytes)
        (rows.coalesce(1) if count == 1 else rows.repartition(count)).write.parquet(os.path.join(path, folder))
        kept.append((part, folder))
        rewritten += 1
    if rewritten:
        merge.add_version(spark, path, kept, schema)
    return rewritten

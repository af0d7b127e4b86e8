"""Incremental loading: high-water marks, upserts and schema alignment.

An upsert keeps, per key, the row with the latest ``ingested_at`` (ties to
the greatest remaining columns).  That choice is a ``max``, so merging is
associative, commutative and idempotent: the result never depends on how
updates were split into batches or in which order they arrived, and a
replayed batch changes nothing.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.marts import latest_per_key
from txnrisk.sources.sinks import few_rows

#: One row per partition of a stored table in a version, with the table's columns and the caller's note.
VERSION = "part string, folder string, columns string, note string"
#: Part name of updates that are stored but not merged yet; no partition has it.
LOGGED = "*"
_ALL = "all"
#: Logged updates are merged once they exceed this share of the merged table.
MERGE_SHARE = 1.0


def high_water_mark(df: DataFrame, column: str = "ingested_at") -> DataFrame:
    """One row holding the column's maximum; NULL on an empty table."""
    return df.agg(F.max(column).alias("high_water_mark"))


def filter_incremental(
    source: DataFrame, target: DataFrame | None, column: str = "ingested_at", strict: bool = True
) -> DataFrame:
    """Rows of ``source`` newer than the target's maximum; all rows when the target is absent or empty.

    The maximum is a scalar subquery, evaluated once and compared with the
    bare column so the filter can reach the scan.
    """
    if target is None:
        return source
    hwm = high_water_mark(target, column).scalar()
    newer = F.col(column) > hwm if strict else F.col(column) >= hwm
    return source.where(hwm.isNull() | newer)


def merge_upsert(
    target: DataFrame | None, updates: DataFrame, key: str = "transaction_id", order: str = "ingested_at"
) -> DataFrame:
    """Insert new keys and replace matched ones with the latest version; never delete."""
    combined = updates if target is None else target.select(*updates.columns).unionByName(updates)
    return latest_per_key(combined, key, order)


def sync_schema(target: DataFrame, updates_schema: T.StructType, case_sensitive: bool = False) -> DataFrame:
    """Bring a stored table into the updates' columns, order and types.

    New columns appear as typed NULLs, removed ones are dropped, and kept
    columns are cast to their new type (values that cannot be cast become
    NULL rather than failing the load).
    """
    norm = (lambda s: s) if case_sensitive else (lambda s: s.lower())
    existing = {norm(c): c for c in target.columns}
    cols = []
    for f in updates_schema.fields:
        src = existing.get(norm(f.name))
        col = F.col(src).try_cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return target.select(*cols)


def part_name(column: str | None) -> Column:
    """Folder name of a row's partition; NULL has one too, and values that share a name share a folder."""
    if column is None:
        return F.lit(_ALL)
    name = F.regexp_replace(F.col(column).cast("string"), "[^0-9A-Za-z-]", "_")
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("none"))


def latest_parts(spark: SparkSession, path: str) -> list[Row]:
    """Folder and schema of each partition in the newest complete version; none where there is no table.

    Only a missing path means that there is no table: errors on reading one are raised.
    """
    version = _latest_version(spark, path)
    return spark.read.schema(VERSION).json(_version_folder(path, version)).collect() if version else []


def _version_folder(path: str, version: int) -> str:
    return os.path.join(path, "versions", f"{version:09}")


def _latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version that was written to its end; 0 where there is none."""
    if not _exists(spark, os.path.join(path, "versions")):
        return 0
    for version in sorted(map(int, folder_names(spark, os.path.join(path, "versions"))), reverse=True):
        if _exists(spark, os.path.join(_version_folder(path, version), "_SUCCESS")):
            return version
    return 0


def add_version(spark: SparkSession, path: str, parts: list[tuple[str | None, str | None]], columns: str, note: str | None = None) -> None:
    """Make ``parts`` the newest version; this is the moment at which a load takes effect."""
    rows = [(part, folder, columns, note) for part, folder in parts or [(None, None)]]
    folder = _version_folder(path, _latest_version(spark, path) + 1)
    few_rows(spark, rows, VERSION).write.mode("overwrite").json(folder)


def _read_parts(spark: SparkSession, path: str, parts: list[Row], schema: T.StructType) -> DataFrame:
    folders = [os.path.join(path, p.folder) for p in parts if p.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _split(parts: list[Row]) -> tuple[list[Row], list[Row]]:
    """Merged partitions, and logged updates."""
    return [p for p in parts if p.part != LOGGED], [p for p in parts if p.part == LOGGED]


def stored_table(spark: SparkSession, path: str, key: str = "transaction_id", order: str = "ingested_at") -> DataFrame | None:
    """The table as its last complete load left it, or None where there is none.

    Logged updates are merged as they are read.  Only the rows that share a key
    with them are compared; the others are read as they are.
    """
    parts = latest_parts(spark, path)
    if not parts:
        return None
    schema = T.StructType.fromJson(json.loads(parts[0].columns))
    merged, logged = (_read_parts(spark, path, some, schema) if some else None for some in _split(parts))
    if logged is None:
        return merged
    if merged is None:
        return latest_per_key(logged, key, order)
    keys = logged.select(F.col(key).alias("_key")).distinct()
    same = F.col(key).eqNullSafe(F.col("_key"))
    return merged.join(keys, same, "left_anti").unionByName(merge_upsert(merged.join(keys, same, "left_semi"), logged, key, order))


def stored_note(spark: SparkSession, path: str) -> str | None:
    """What the last load left beside the table."""
    parts = latest_parts(spark, path)
    return parts[0].note if parts else None


def _retyped(old: T.StructType, new: T.StructType) -> bool:
    """Whether a column that both have changes its type."""
    types = {f.name.lower(): f.dataType for f in old.fields}
    return any(types.get(f.name.lower(), f.dataType) != f.dataType for f in new.fields)


def upsert_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str = "transaction_id",
    order: str = "ingested_at",
    partition_by: str | None = None,
    note: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``, created if missing, and return the stored table.

    A partition that receives a row, or holds an older version of an updated key,
    is merged into a new folder; the others stay as they are.  One small file then
    names the folders of the new version, so a load that fails at any moment leaves
    the table as it was, and no stored row is ever overwritten.  Read the table with
    :func:`stored_table`.  One load may run at a time.

    The table's columns follow the updates (see :func:`sync_schema`); every
    partition is rewritten only when a column changes its type.  Updates logged
    earlier are merged too.
    """
    run = uuid.uuid4().hex
    staging = os.path.join(path, "staged", run)
    try:
        # Stored first, as the updates are often selected by the table's own high-water mark.
        updates.write.parquet(staging)
        upd = spark.read.schema(updates.schema).parquet(staging)
        old, logged = _split(latest_parts(spark, path))
        if logged:
            schema = T.StructType.fromJson(json.loads(logged[0].columns))
            upd = sync_schema(_read_parts(spark, path, logged, schema), upd.schema).unionByName(upd)
        merged, touched = latest_per_key(upd, key, order), set()
        if old:
            schema = T.StructType.fromJson(json.loads(old[0].columns))
            if _retyped(schema, upd.schema):
                touched = {p.part for p in old}
            else:
                stored = _read_parts(spark, path, old, schema)
                hit = stored.join(upd.select(key).distinct(), key, "left_semi").select(part_name(partition_by).alias("part"))
                # Partition names only: bounded by the number of partitions, not rows.
                touched = {r.part for r in hit.union(upd.select(part_name(partition_by))).distinct().collect()}
            affected = _read_parts(spark, path, [p for p in old if p.part in touched], schema)
            merged = merge_upsert(sync_schema(affected, upd.schema), upd, key, order)

        folder = os.path.join("data", run)
        merged.withColumn("_part", part_name(partition_by)).write.partitionBy("_part").parquet(os.path.join(path, folder))
        written = spark.read.schema("_part string").parquet(os.path.join(path, folder)).distinct().collect()
        parts = {p.part: p.folder for p in old if p.folder and p.part not in touched}
        parts |= {r[0]: os.path.join(folder, f"_part={r[0]}") for r in written}
        add_version(spark, path, list(parts.items()), upd.schema.json(), note)
        return stored_table(spark, path)
    finally:
        remove_folder(spark, staging)


def replace_table(spark: SparkSession, path: str, rows: DataFrame, note: str | None = None) -> DataFrame:
    """Make ``rows`` the whole table at ``path``, and return it as stored.

    The rows are written beside the old ones, which stay in force until the last
    file is there, so a build may read the table that it replaces.
    """
    folder = os.path.join("data", uuid.uuid4().hex)
    rows.write.parquet(os.path.join(path, folder))
    add_version(spark, path, [(_ALL, folder)], rows.schema.json(), note)
    return stored_table(spark, path)


def log_updates(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str = "transaction_id",
    order: str = "ingested_at",
    partition_by: str | None = None,
    note: str | None = None,
) -> None:
    """Add ``updates`` to the table at ``path`` at the cost of their own rows.

    They are stored beside the table, so no stored row or key is read;
    :func:`stored_table` takes them into account.  Once the logged updates exceed
    ``MERGE_SHARE`` of the table, or a column changes its type, they are merged into
    its partitions, so each row is rewritten a few times however many loads there
    are.  ``note`` takes effect together with the updates.
    """
    parts = latest_parts(spark, path)
    merged, logged = _split(parts)
    schema = T.StructType.fromJson(json.loads(parts[0].columns)) if parts else None
    if not merged or _retyped(schema, updates.schema) or _bytes(spark, path, logged) > MERGE_SHARE * _bytes(spark, path, merged):
        upsert_table(spark, path, updates, key, order, partition_by, note)
        return
    folder = os.path.join("data", uuid.uuid4().hex)
    updates.write.parquet(os.path.join(path, folder))
    add_version(spark, path, [*((p.part, p.folder) for p in parts), (LOGGED, folder)], updates.schema.json(), note)


def _bytes(spark: SparkSession, path: str, parts: list[Row]) -> int:
    """Size of the stored files of some partitions."""
    places = [_file_system(spark, os.path.join(path, p.folder)) for p in parts if p.folder]
    return sum(store.getContentSummary(folder).getLength() for store, folder in places)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path, so that any store works."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds."""
    store, folder = _file_system(spark, path)
    return [f.getPath().getName() for f in store.listStatus(folder)]


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of the data files of a folder."""
    store, folder = _file_system(spark, path)
    return [f.getLen() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in the same load."""
    store, hpath = _file_system(spark, path)
    store.delete(hpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    store, hpath = _file_system(spark, path)
    return store.exists(hpath)

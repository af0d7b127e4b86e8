"""Erase the rows that name a customer from any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What must not follow an id, so that a longer id is not taken for it.
ID_END = "(?![A-Za-z0-9])"


def names_customer(table: DataFrame, customer_ids: Sequence[str]) -> Column:
    """Whether any text of a row, binary payloads included, contains one of the ids."""
    texts = [F.col(f.name).cast("string") for f in table.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    wanted = "|".join("\\Q" + i + "\\E" for i in customer_ids)
    # A line break between fields keeps an id from being made up of two of them.
    return F.concat_ws("\n", *texts).rlike(f"({wanted}){ID_END}")


def erase_customers(table: DataFrame, customer_ids: Sequence[str], path: str) -> tuple[int, int]:
    """Write ``table`` to ``path`` without the rows that name a customer; return rows before and rows erased.

    Both counts are taken while the rows are written, so the table is read once.
    """
    if not customer_ids:
        raise ValueError("name at least one customer")
    counts = Observation()
    marked = table.withColumn("_erase", names_customer(table, customer_ids))
    marked = marked.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if("_erase").alias("erased"))
    marked.where("NOT _erase").drop("_erase").write.parquet(path)
    return counts.get["rows"], counts.get["erased"]

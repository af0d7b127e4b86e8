"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import workspace

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def keeper(spark: SparkSession, job: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that stores an intermediate table of one run and returns it as stored.

    The tables lie in the session's shared checkpoint folder, so they cut
    lineage and outlive any executor.
    """
    root = workspace.run_dir(spark, job)

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def pieces(batch: pa.RecordBatch, text_column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes`` of text, so memory follows the longest text rather than the batch size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
        if start < stop:
            yield batch.slice(start, stop - start)


def id_text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[tuple]:
    """Cut (id, text) batches into pieces of about ``max_bytes`` of UTF-8 text; a null text is empty.

    Columns after the text are passed on as they are.
    """
    for batch in batches:
        for piece in pieces(batch, 1, max_bytes):
            yield piece.column(0), [t or b"" for t in piece.column(1).cast(pa.binary()).to_pylist()], *piece.columns[2:]

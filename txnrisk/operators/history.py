"""Type-2 customer history: versions of segment and risk tier over time.

A version is open on ``[valid_from, valid_to)``; the current one has a NULL
``valid_to``.  Change detection is a ``lag`` over one customer's snapshot
rows, whose number is bounded by the number of loads, never by the number
of payments, so busy customers cost no more than quiet ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import RISK_TIERS
from txnrisk.functions import epoch_micros, surrogate_key
from txnrisk.operators import merge
from txnrisk.schemas import HISTORY as HISTORY_SCHEMA
from txnrisk.schemas import HISTORY_COLUMNS

TRACKED = ("customer_segment", "risk_tier")


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Normalise tiers, drop incomplete rows and keep one row per customer and snapshot.

    Tiers compare trimmed and upper-cased; rows without a tier or segment
    are ignored; conflicting rows in one snapshot resolve to the greatest
    (segment, tier).
    """
    rows = snapshots.select(
        "customer_id",
        "snapshot_at",
        F.col("customer_segment"),
        F.upper(F.trim("risk_tier")).alias("risk_tier"),
    ).where(F.col("risk_tier").isNotNull() & F.col("customer_segment").isNotNull() & F.col("customer_id").isNotNull())
    best = F.max(F.struct("customer_segment", "risk_tier")).alias("_v")
    return rows.groupBy("customer_id", "snapshot_at").agg(best).select(
        "customer_id", "snapshot_at", "_v.customer_segment", "_v.risk_tier"
    )


def history_key(customer_id: Column | str, segment: Column | str, tier: Column | str, valid_from: Column | str) -> Column:
    """Surrogate key of a version: customer, segment, tier and ``valid_from`` in epoch microseconds."""
    return surrogate_key([customer_id, segment, tier, epoch_micros(valid_from)])


def versions_from_states(states: DataFrame, first_from: str = "first_from", change_at: str = "effective_at") -> DataFrame:
    """Fold ordered per-customer states into type-2 versions.

    ``states`` has one row per customer and load: ``customer_id``, the
    tracked columns, ``effective_at`` (when the load took effect) and
    ``first_from`` (where a customer's first version starts).  A state that
    equals the previous one changes nothing; a returning value opens a new
    version.
    """
    by_customer = Window.partitionBy("customer_id").orderBy(change_at)
    prev = [F.lag(c).over(by_customer) for c in TRACKED]
    first = F.row_number().over(by_customer) == 1
    changed = first | ~(F.col(TRACKED[0]).eqNullSafe(prev[0]) & F.col(TRACKED[1]).eqNullSafe(prev[1]))
    marked = states.select(
        "customer_id",
        *TRACKED,
        change_at,
        F.when(first, F.col(first_from)).otherwise(F.col(change_at)).alias("valid_from"),
        changed.alias("_changed"),
    )
    opened = marked.where("_changed")
    later = Window.partitionBy("customer_id").orderBy(change_at)
    valid_to = F.lead("valid_from").over(later)
    return opened.select(
        history_key("customer_id", "customer_segment", "risk_tier", "valid_from").alias("customer_sk"),
        "customer_id",
        "customer_segment",
        "risk_tier",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def scd2_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Type-2 history from periodic snapshots, applied in increasing ``snapshot_at`` order."""
    states = clean_snapshots(snapshots).select(
        "customer_id",
        *TRACKED,
        F.col("snapshot_at").alias("effective_at"),
        F.col("snapshot_at").alias("first_from"),
    )
    return versions_from_states(states)


def apply_snapshot(
    history: DataFrame | None,
    snapshot: DataFrame,
    effective_at: datetime | Column,
    first_from: str | None = None,
) -> DataFrame:
    """Fold one snapshot (one row per customer) into stored history.

    A changed customer has its current version closed at ``effective_at`` and
    a new one opened there; an unchanged or absent customer keeps its rows;
    a new customer's first version starts at ``first_from`` (a snapshot
    column, such as ``first_seen_at``) or at ``effective_at``.  The caller
    must apply snapshots with increasing ``effective_at``
    (see :func:`load_snapshot`).
    """
    eff = effective_at if isinstance(effective_at, Column) else F.lit(effective_at).cast("timestamp")
    snap = snapshot.select(
        "customer_id",
        *TRACKED,
        (F.col(first_from) if first_from else eff).alias("_first"),
    )
    if history is None:
        return snap.select(
            history_key("customer_id", "customer_segment", "risk_tier", "_first").alias("customer_sk"),
            "customer_id",
            "customer_segment",
            "risk_tier",
            F.col("_first").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    closed_rows = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current") & F.col("customer_id").isNotNull()).alias("c")
    snap = snap.where(F.col("customer_id").isNotNull()).alias("s")
    joined = current.join(snap, F.col("c.customer_id") == F.col("s.customer_id"), "full_outer")
    in_hist, in_snap = F.col("c.customer_id").isNotNull(), F.col("s.customer_id").isNotNull()
    same = F.col("c.customer_segment").eqNullSafe(F.col("s.customer_segment")) & F.col("c.risk_tier").eqNullSafe(
        F.col("s.risk_tier")
    )
    valid_from = F.when(in_hist, eff).otherwise(F.col("s._first"))
    kept = F.struct(*[F.col(f"c.{n}").alias(n) for n in HISTORY_COLUMNS])
    closed = kept.withField("valid_to", eff).withField("is_current", F.lit(False))
    opened = F.struct(
        history_key("s.customer_id", "s.customer_segment", "s.risk_tier", valid_from).alias("customer_sk"),
        F.col("s.customer_id").alias("customer_id"),
        F.col("s.customer_segment").alias("customer_segment"),
        F.col("s.risk_tier").alias("risk_tier"),
        valid_from.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    # All outcomes come from the one full join: split by outcome, each part would be an inner or
    # one-sided join, for which Spark may gather a growing table on the driver and broadcast it.
    versions = F.when(~in_hist, F.array(opened)).when(in_snap & ~same, F.array(closed, opened)).otherwise(F.array(kept))
    return closed_rows.unionByName(joined.select(F.inline(versions))).select(*HISTORY_COLUMNS)


def load_snapshot(spark: SparkSession, path: str, snapshot: DataFrame, effective_at: datetime, first_from: str | None = None) -> DataFrame:
    """Fold a snapshot into the history stored at ``path``, and return the stored history.

    The effective time of the last load is stored with the history, also when the load
    changed nothing; one that is not later is refused.
    """
    last, micros = merge.stored_note(spark, path), round(effective_at.timestamp() * 1_000_000)
    if last is not None and micros <= int(last):
        raise ValueError(f"effective_at {effective_at} is not after the last load")
    folded = apply_snapshot(merge.stored_table(spark, path), snapshot, effective_at, first_from)
    return merge.replace_table(spark, path, folded, str(micros)).select(*HISTORY_COLUMNS)


def history_from_loads(silver: DataFrame, effective_times: Sequence[datetime]) -> DataFrame:
    """History of the rebuilt dimension after each load, in one pass over Silver.

    Load ``k`` sees the Silver rows ingested before ``effective_times[k]``;
    its snapshot is the dimension rebuilt from them.  A customer's tier can
    only change at a load that brings it new rows, so per customer the job
    aggregates the rows each load adds, accumulates them over loads with a
    window (at most one row per load), and folds the states into versions.
    The first version starts at the customer's ``first_seen_at`` in the
    snapshot where it first appears.
    """
    from txnrisk.functions import customer_segment, risk_tier_from_count

    times = sorted(effective_times)
    load_idx = None
    for i, t in enumerate(times):
        cond = F.col("ingested_at") < F.lit(t).cast("timestamp")
        load_idx = F.when(cond, F.lit(i)) if load_idx is None else load_idx.when(cond, F.lit(i))
    eff = None
    for i, t in enumerate(times):
        cond = F.col("load") == i
        v = F.lit(t).cast("timestamp")
        eff = F.when(cond, v) if eff is None else eff.when(cond, v)
    added = (
        silver.select("customer_id", "transaction_ts", "is_suspicious", load_idx.alias("load"))
        .where(F.col("load").isNotNull())
        .groupBy("customer_id", "load")
        .agg(F.count_if(F.col("is_suspicious")).alias("n_susp"), F.min("transaction_ts").alias("min_ts"))
    )
    upto = Window.partitionBy("customer_id").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = added.select(
        "customer_id",
        customer_segment("customer_id").alias("customer_segment"),
        risk_tier_from_count(F.sum("n_susp").over(upto)).alias("risk_tier"),
        eff.alias("effective_at"),
        F.min("min_ts").over(upto).alias("first_from"),
    )
    return versions_from_states(states)


def tier_changes(history: DataFrame) -> DataFrame:
    """Every version after a customer's first, with the values it replaced."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    steps = history.select(
        "customer_id",
        F.col("valid_from").alias("changed_at"),
        F.lag("customer_segment").over(w).alias("from_segment"),
        F.lag("risk_tier").over(w).alias("from_tier"),
        F.col("customer_segment").alias("to_segment"),
        F.col("risk_tier").alias("to_tier"),
        (F.row_number().over(w) > 1).alias("_later"),
    ).where("_later")
    f_rank = F.when(F.col("from_tier") == RISK_TIERS[0], 0).when(F.col("from_tier") == RISK_TIERS[1], 1).when(
        F.col("from_tier") == RISK_TIERS[2], 2
    )
    t_rank = F.when(F.col("to_tier") == RISK_TIERS[0], 0).when(F.col("to_tier") == RISK_TIERS[1], 1).when(
        F.col("to_tier") == RISK_TIERS[2], 2
    )
    direction = F.when(t_rank > f_rank, "up").when(t_rank < f_rank, "down").otherwise("same")
    return steps.select(
        "customer_id", "changed_at", "from_segment", "from_tier", "to_segment", "to_tier", direction.alias("tier_direction")
    )


def join_as_of(payments: DataFrame, history: DataFrame, ts: str = "transaction_ts") -> DataFrame:
    """Attach the version each payment's customer had at the payment time.

    Equi-join on the customer with the interval as a join condition; a
    customer has only a handful of versions, so the join emits at most one
    match per payment.  Payments without a match keep NULLs.
    """
    h = history.select(
        F.col("customer_id").alias("_hc"), "customer_sk", "customer_segment", "risk_tier", "valid_from", "valid_to"
    )
    cond = (
        (F.col("customer_id") == F.col("_hc"))
        & (F.col("valid_from") <= F.col(ts))
        & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    )
    return payments.join(h, cond, "left").drop("_hc", "valid_from", "valid_to")

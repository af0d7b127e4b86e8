"""Fraud scoring: window statistics, the four weighted rules and the Bronze projection.

Tumbling windows are scored with one aggregate and one join.  The
statistics window (5 minutes) and the velocity window (2 minutes) both nest
in an outer window (their least common multiple, 10 minutes), so a single
``groupBy(customer_id, outer_bucket)`` computes, with conditional
aggregates, the mean, sample deviation and count of every sub-window.  The
aggregate combines map-side before it shuffles, so a very busy customer
costs one partial row per task; the rows then meet their statistics in one
equi-join on ``(customer_id, outer_bucket)``, which adaptive execution may
broadcast when the statistics are small or split when one key is hot.
There is no window function over a whole customer, so no task ever holds
one customer's full history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RULE_NAMES, RiskConfig
from txnrisk.functions import epoch_micros, is_finite_positive, rules_fired
from txnrisk.schemas import BRONZE_COLUMNS, EVENT_COLUMNS

_US, _OUTER, _SUB_S, _SUB_V = "_us", "_outer", "_sub_stats", "_sub_velocity"


def valid_payments(txns: DataFrame) -> DataFrame:
    """Rows that can be scored: ids and time present, amount finite and above zero."""
    return txns.where(
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("transaction_ts").isNotNull()
        & is_finite_positive("amount")
    )


def sample_deviation(amount: Column, over: Callable[[Column], Column] = lambda c: c) -> Column:
    """Sample deviation, exactly 0.0 for equal amounts (merged partial sums can leave a rounding error); NULL for one row.

    ``over`` puts each aggregate over a window.
    """
    least, most = over(F.min(amount)), over(F.max(amount))
    return F.when(least < most, over(F.stddev_samp(amount))).when(over(F.count(amount)) > 1, F.lit(0.0))


def _with_buckets(df: DataFrame, cfg: RiskConfig) -> DataFrame:
    us = epoch_micros("transaction_ts")
    pos = F.pmod(us, F.lit(cfg.outer_us))
    return df.select(
        "*",
        us.alias(_US),
        ((us - pos) / F.lit(cfg.outer_us)).cast("long").alias(_OUTER),
        (pos / F.lit(cfg.stats_us)).cast("int").alias(_SUB_S),
        (pos / F.lit(cfg.velocity_us)).cast("int").alias(_SUB_V),
    )


def _pick(sub: str, names: list[str]) -> Column:
    expr = None
    for i, name in enumerate(names):
        expr = F.when(F.col(sub) == i, F.col(name)) if expr is None else expr.when(F.col(sub) == i, F.col(name))
    return expr


def outer_window_stats(bucketed: DataFrame, cfg: RiskConfig, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One row per customer and outer window with the statistics of every sub-window."""
    n_stats = cfg.outer_us // cfg.stats_us
    n_vel = cfg.outer_us // cfg.velocity_us
    amount = F.col("amount")
    aggs = []
    for i in range(n_stats):
        inside = F.col(_SUB_S) == i
        aggs += [
            F.avg(F.when(inside, amount)).alias(f"_avg{i}"),
            sample_deviation(F.when(inside, amount)).alias(f"_std{i}"),
            F.count_if(inside).alias(f"_n{i}"),
        ]
    aggs += [F.count_if(F.col(_SUB_V) == j).alias(f"_cnt{j}") for j in range(n_vel)]
    return bucketed.groupBy(*by, _OUTER).agg(*aggs)


def with_window_stats(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Add ``avg_amount``, ``std_amount``, ``txn_count_window`` and ``velocity_count``.

    Each row gets the statistics of its own customer's tumbling windows
    (epoch-aligned, half-open, the row itself included).  ``by`` divides the
    rows further, into sets that are scored apart.
    """
    cfg.validate()
    bucketed = _with_buckets(valid, cfg)
    stats = outer_window_stats(bucketed, cfg, by)
    n_stats = cfg.outer_us // cfg.stats_us
    n_vel = cfg.outer_us // cfg.velocity_us
    joined = bucketed.join(stats, [*by, _OUTER], "inner")
    return joined.select(
        *valid.columns,
        _pick(_SUB_S, [f"_avg{i}" for i in range(n_stats)]).alias("avg_amount"),
        _pick(_SUB_S, [f"_std{i}" for i in range(n_stats)]).alias("std_amount"),
        _pick(_SUB_S, [f"_n{i}" for i in range(n_stats)]).alias("txn_count_window"),
        _pick(_SUB_V, [f"_cnt{j}" for j in range(n_vel)]).alias("velocity_count"),
    )


def z_score(amount: Column, mean: Column, std: Column) -> Column:
    """(amount - mean) / std, or 0.0 when the deviation is NULL or zero."""
    return F.when(std > 0, (amount - mean) / std).otherwise(F.lit(0.0))


def high_risk_flag(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Risky country (exact, untrimmed) and card not present; three-valued."""
    return F.col("merchant_country").isin(*cfg.high_risk_countries) & ~F.col("card_present")


def velocity_flag(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """More than ``velocity_max`` payments in the row's velocity window."""
    return F.col("velocity_count") > cfg.velocity_max


def threshold_flag(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Amount strictly above the limit with the card not present."""
    return (F.col("amount") > cfg.amount_limit) & ~F.col("card_present")


def fraud_score(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Weighted sum of the four flags; NULL when any flag is NULL."""
    return (
        F.col("z_score_flag").cast("int") * cfg.weight_z
        + F.col("high_risk_flag").cast("int") * cfg.weight_country
        + F.col("velocity_flag").cast("int") * cfg.weight_velocity
        + F.col("threshold_flag").cast("int") * cfg.weight_threshold
    ).cast("int")


def apply_rules(stats: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows that carry window statistics and project the 22 Bronze columns, then those of ``keep``."""
    z = z_score(F.col("amount"), F.col("avg_amount"), F.col("std_amount"))
    flags = stats.select(
        *EVENT_COLUMNS,
        "ingested_at",
        *keep,
        z.alias("z_score"),
        (z > cfg.z_threshold).alias("z_score_flag"),
        high_risk_flag(cfg).alias("high_risk_flag"),
        velocity_flag(cfg).alias("velocity_flag"),
        threshold_flag(cfg).alias("threshold_flag"),
    )
    score = fraud_score(cfg)
    fired = rules_fired(
        list(zip([F.col(c) for c in ("z_score_flag", "high_risk_flag", "velocity_flag", "threshold_flag")], RULE_NAMES))
    )
    return flags.select(
        *EVENT_COLUMNS,
        "z_score",
        "z_score_flag",
        "high_risk_flag",
        "velocity_flag",
        "threshold_flag",
        score.alias("fraud_score"),
        (score >= cfg.cutoff).alias("is_suspicious"),
        fired.alias("fraud_rules_fired"),
        "ingested_at",
        *keep,
    ).select(*BRONZE_COLUMNS, *keep)


def score_transactions(txns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Score every valid payment with tumbling windows: the Bronze table.

    One row out per valid row in; repeated rows stay and count in their
    windows.  Invalid rows (see :func:`valid_payments`) are left out.
    ``keep`` names other columns to carry along.
    """
    return apply_rules(with_window_stats(valid_payments(txns), cfg), cfg, keep)


def suspicious(bronze: DataFrame) -> DataFrame:
    """Scored rows whose verdict is suspicious; a NULL verdict is not."""
    return bronze.where(F.col("is_suspicious"))


def window_amount_stats(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean, sample deviation and count per customer and tumbling statistics window."""
    start_us = epoch_micros("transaction_ts") - F.pmod(epoch_micros("transaction_ts"), F.lit(cfg.stats_us))
    return (
        valid.groupBy("customer_id", start_us.alias("_start"))
        .agg(
            F.avg("amount").alias("avg_amount"),
            sample_deviation(F.col("amount")).alias("std_amount"),
            F.count(F.lit(1)).alias("txn_count"),
        )
        .select(
            "customer_id",
            F.timestamp_micros("_start").alias("window_start"),
            F.timestamp_micros(F.col("_start") + F.lit(cfg.stats_us)).alias("window_end"),
            "avg_amount",
            "std_amount",
            "txn_count",
        )
    )


def window_velocity_counts(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments per customer and tumbling velocity window, and whether they exceed the limit."""
    start_us = epoch_micros("transaction_ts") - F.pmod(epoch_micros("transaction_ts"), F.lit(cfg.velocity_us))
    counts = valid.groupBy("customer_id", start_us.alias("_start")).agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.select(
        "customer_id",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(cfg.velocity_us)).alias("window_end"),
        "txn_count",
        (F.col("txn_count") > cfg.velocity_max).alias("over_limit"),
    )


def _in_chunks(valid: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Rows with their time ``_us`` and ``_chunk``; those a later chunk's windows reach are copied to it as ``_is_context``.

    A chunk (one hour by default) is the most that one window function sorts, so
    one busy customer is spread over many tasks.
    """
    cfg.validate()
    chunk_us = cfg.trailing_chunk_s * 1_000_000
    reach = max(cfg.stats_us, cfg.velocity_us)
    us = epoch_micros("transaction_ts")
    pos = F.pmod(us, F.lit(chunk_us))
    chunk = ((us - pos) / F.lit(chunk_us)).cast("long")
    chunks = F.when(pos >= chunk_us - reach, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    return valid.select("*", us.alias(_US), F.posexplode(chunks).alias("_is_context", "_chunk"))


def with_trailing_stats(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add trailing-window statistics: rows of the customer in ``(ts - size, ts]``."""
    order = Window.partitionBy("customer_id", "_chunk").orderBy(_US)
    stats_w = order.rangeBetween(-(cfg.stats_us - 1), 0)
    vel_w = order.rangeBetween(-(cfg.velocity_us - 1), 0)
    return _in_chunks(valid, cfg).select(
        *valid.columns,
        "_is_context",
        F.avg("amount").over(stats_w).alias("avg_amount"),
        sample_deviation(F.col("amount"), lambda c: c.over(stats_w)).alias("std_amount"),
        F.count(F.lit(1)).over(stats_w).alias("txn_count_window"),
        F.count(F.lit(1)).over(vel_w).alias("velocity_count"),
    ).where(F.col("_is_context") == 0).drop("_is_context")


def velocity_bursts(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing velocity windows over the limit, one per customer and payment time, with their first and last payment."""
    window = Window.partitionBy("customer_id", "_chunk").orderBy(_US).rangeBetween(-(cfg.velocity_us - 1), 0)
    payment = F.struct("transaction_ts", "transaction_id")
    ends = _in_chunks(valid.select("customer_id", "transaction_id", "transaction_ts"), cfg).select(
        "customer_id",
        "_is_context",
        F.col("transaction_ts").alias("window_end"),
        F.count(F.lit(1)).over(window).alias("payments"),
        F.size(F.collect_set("transaction_id").over(window)).cast("long").alias("transactions"),
        F.min(payment).over(window).alias("_first"),
        F.max(payment).over(window).alias("_last"),
    )
    bursts = ends.where((F.col("_is_context") == 0) & (F.col("payments") > cfg.velocity_max)).dropDuplicates(["customer_id", "window_end"])
    return bursts.select(
        "customer_id", "window_end", "payments", "transactions",
        F.col("_first.transaction_id").alias("first_transaction_id"), F.col("_first.transaction_ts").alias("first_ts"),
        F.col("_last.transaction_id").alias("last_transaction_id"),
    )


def score_trailing(txns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score with rolling windows ending at each payment, so edge-straddling bursts count."""
    return apply_rules(with_trailing_stats(valid_payments(txns), cfg), cfg)

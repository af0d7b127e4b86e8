"""What other rule limits would have decided, for many settings at once.

A rule compares a value with a limit.  How many of the candidate limits a payment
exceeds is enough to know its verdict under each of them, so payments are counted once by
those numbers, and all settings are answered from the few hundred counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.scoring import apply_rules, high_risk_flag, valid_payments, with_window_stats, z_score

Setting = tuple[float, int, float, int]
#: z-score limit, payments allowed in two minutes, amount limit and cutoff.
DEFAULT_SETTINGS: tuple[Setting, ...] = tuple(product((2.5, 3.0, 3.5), (3, 5, 7), (1000.0, 2000.0, 5000.0), (30, 40, 50)))
SETTING = "z_threshold double, velocity_limit int, amount_limit double, cutoff int"


def _exceeded(value: Column, limits: Sequence[float]) -> Column:
    """How many of the limits a value is above."""
    return sum((F.when(value > F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(0))


def backtest_limits(txns: DataFrame, settings: Sequence[Setting] = DEFAULT_SETTINGS, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per setting: payments it finds suspicious, and how they differ from the verdicts under ``cfg``.

    Windows, countries, weights and the treatment of unknown values stay as in ``cfg``.
    """
    limits = [sorted(set(values)) for values in zip(*settings)]
    stats = with_window_stats(valid_payments(txns), cfg)
    values = (z_score(F.col("amount"), F.col("avg_amount"), F.col("std_amount")), F.col("velocity_count"), F.col("amount"))
    places = {f"_over{i}": _exceeded(value, limits[i]) for i, value in enumerate(values)}
    marked = stats.withColumns(places | {"_country": high_risk_flag(cfg), "_absent": ~F.col("card_present")})
    keys = [*places, "_country", "_absent"]
    judged = apply_rules(marked, cfg, keys)
    counts = judged.groupBy(*keys, F.coalesce("is_suspicious", F.lit(False)).alias("now")).agg(F.count("*").alias("n"))
    # One row, whose list has at most a few hundred entries however many payments there are.
    listed = counts.agg(F.collect_list(F.struct(*counts.columns)).alias("counts"))

    offered = F.array(*[F.struct(*[F.lit(v).cast(c.split()[1]).alias(c.split()[0]) for v, c in zip(s, SETTING.split(", "))]) for s in settings])
    each = listed.select("counts", F.inline(offered))

    def above(count: Column, i: int, name: str) -> Column:
        """Whether a value is above the setting's limit: it then exceeds more limits than are lower."""
        return count > F.array_position(F.array(*[F.lit(v) for v in limits[i]]), F.col(name).cast("double" if i != 1 else "int")) - 1

    def suspicious(c: Column) -> Column:
        score = (
            above(c._over0, 0, "z_threshold").cast("int") * cfg.weight_z
            + c._country.cast("int") * cfg.weight_country
            + above(c._over1, 1, "velocity_limit").cast("int") * cfg.weight_velocity
            + (above(c._over2, 2, "amount_limit") & c._absent).cast("int") * cfg.weight_threshold
        )
        return F.coalesce(score >= F.col("cutoff"), F.lit(False))

    def total(test) -> Column:
        return F.aggregate(F.filter("counts", test), F.lit(0).cast("long"), lambda n, c: n + c.n)

    return each.select(
        "z_threshold", "velocity_limit", "amount_limit", "cutoff",
        total(suspicious).alias("suspicious"),
        total(lambda c: suspicious(c) & ~c.now).alias("newly_flagged"),
        total(lambda c: ~suspicious(c) & c.now).alias("no_longer_flagged"),
    )

"""Column expressions shared by the operators."""

from txnrisk.functions.columns import (
    bucket_index,
    bucket_start,
    clean_code,
    customer_segment,
    day_of_week,
    default_rules,
    epoch_micros,
    hour_of_day,
    is_finite_positive,
    lag_minutes,
    off_hours,
    risk_tier_from_count,
    rule_triggered,
    rules_fired,
    surrogate_key,
    truncate_micros,
    utc_date,
)

__all__ = [
    "bucket_index",
    "bucket_start",
    "clean_code",
    "customer_segment",
    "day_of_week",
    "default_rules",
    "epoch_micros",
    "hour_of_day",
    "is_finite_positive",
    "lag_minutes",
    "off_hours",
    "risk_tier_from_count",
    "rule_triggered",
    "rules_fired",
    "surrogate_key",
    "truncate_micros",
    "utc_date",
]

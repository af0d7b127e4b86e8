"""Scalar column expressions.

Calendar arithmetic is done on epoch microseconds (``unix_micros``) so it
never depends on the session time zone and stays inside whole-stage
codegen; a UTC day, hour or tumbling window is an integer division.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, RISK_TIERS

# Text that stands for a NULL part when hashing a surrogate key, so that
# NULL and the empty string hash differently (the common SQL-macro convention).
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp column."""
    return F.unix_micros(_c(ts))


def bucket_index(micros: Column, size_us: int) -> Column:
    """Epoch-aligned bucket number (floor division, exact for negatives too)."""
    size = F.lit(size_us)
    return ((micros - F.pmod(micros, size)) / size).cast("long")


def bucket_start(micros: Column, size_us: int) -> Column:
    """Start of the epoch-aligned bucket holding ``micros``, as a timestamp."""
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)))


def truncate_micros(ts: Column | str, size_us: int) -> Column:
    """Truncate a timestamp to an epoch-aligned multiple of ``size_us``."""
    return bucket_start(epoch_micros(ts), size_us)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_index(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def _local_micros(ts: Column | str, tz: str) -> Column:
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return epoch_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(_c(ts), tz))


def hour_of_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour 0-23 of the timestamp's wall clock in ``tz``."""
    us = _local_micros(ts, tz)
    return (F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def day_of_week(ts: Column | str, tz: str = "UTC") -> Column:
    """Weekday 0 (Sunday) to 6 (Saturday).  1970-01-01 was a Thursday."""
    days = bucket_index(_local_micros(ts, tz), MICROS_PER_DAY)
    return F.pmod(days + F.lit(4), F.lit(7)).cast("int")


def off_hours(ts: Column | str, tz: str = "UTC", first_hour: int = 0, last_hour: int = 4) -> Column:
    """True for hours ``first_hour`` to ``last_hour`` inclusive; false for NULL."""
    return F.coalesce(hour_of_day(ts, tz).between(first_hour, last_hour), F.lit(False))


def lag_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the minute)."""
    return bucket_index(epoch_micros(end), MICROS_PER_MINUTE) - bucket_index(epoch_micros(start), MICROS_PER_MINUTE)


def clean_code(c: Column | str) -> Column:
    """Trim and upper-case a category or country code."""
    return F.upper(F.trim(_c(c)))


def default_rules(c: Column | str) -> Column:
    """A NULL rule list becomes the empty list ``''``."""
    return F.coalesce(_c(c), F.lit(""))


def is_finite_positive(amount: Column | str) -> Column:
    """Amount above zero and finite; NaN and infinities fail (NaN sorts above +inf)."""
    a = _c(amount)
    return (a > F.lit(0.0)) & (a < F.lit(float("inf")))


def rules_fired(flags: Sequence[tuple[Column, str]]) -> Column:
    """Comma-joined names of the true flags, in the given order; '' when none."""
    return F.concat_ws(",", *[F.when(flag, F.lit(name)) for flag, name in flags])


def rule_triggered(rules: Column | str, name: str) -> Column:
    """Whether a comma-joined rule list names ``name`` exactly."""
    return F.array_contains(F.split(_c(rules), ","), name)


def customer_segment(customer_id: Column | str) -> Column:
    """Segment from the id's last two characters as an integer, modulo 3.

    0 is PREMIUM, 1 STANDARD; anything else, including a non-numeric
    suffix, is BASIC.
    """
    suffix = F.right(_c(customer_id), F.lit(2)).try_cast("int")
    rem = suffix % F.lit(3)
    return F.when(rem == 0, "PREMIUM").when(rem == 1, "STANDARD").otherwise("BASIC")


def risk_tier_from_count(suspicious: Column | str, high_at: int = 3, medium_at: int = 1) -> Column:
    """HIGH at ``high_at`` or more suspicious payments, MEDIUM at ``medium_at`` or more, else LOW."""
    n = _c(suspicious)
    low, medium, high = RISK_TIERS
    return F.when(n >= high_at, high).when(n >= medium_at, medium).otherwise(low)


def surrogate_key(parts: Iterable[Column | str]) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts marked."""
    cols = [F.coalesce(_c(p).cast("string"), F.lit(SURROGATE_KEY_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *cols))

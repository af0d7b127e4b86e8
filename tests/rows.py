"""Builders for small made-up payment tables used by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from txnrisk.schemas import TXN

T0 = datetime(2026, 3, 2, 0, 0, tzinfo=timezone.utc)


def payment(i: int, customer="CUST_00000001", amount=10.0, at=T0, country="US", card=True, category="GROCERY", tid=None,
            ingested=None):
    """One landed payment (invented values)."""
    return (
        tid or f"T{i:06d}", customer, f"ACC_{customer}_1", amount, "MERCH_00001", category, country, card, at,
        "192.0.2.1", "0" * 32, None, None, ingested or (at + timedelta(seconds=5) if at else T0),
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, TXN)


def secs(n: float) -> timedelta:
    return timedelta(seconds=n)

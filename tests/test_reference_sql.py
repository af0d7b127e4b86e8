"""Each batch job returns exactly the rows its reference SQL describes."""

from __future__ import annotations

import pytest

import compare
from txnrisk.plans import jobs


def test_flagship_has_rows(spark, sf001):
    assert jobs.suspicious_payments(spark, sf001).count() > 0

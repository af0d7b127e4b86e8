"""Scoring and quality parameters in one frozen object.

The defaults are the production rule set: four weighted rules and a
suspicion cutoff of 40 points.  Every operator takes a ``RiskConfig`` so a
team can tune thresholds without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import gcd

# Merchant categories an event may carry, in the order the event contract lists them.
MERCHANT_CATEGORIES = ("GROCERY", "ELECTRONICS", "TRAVEL", "DINING", "GAS", "ONLINE", "ATM", "OTHER")

# Countries whose card-not-present payments score the high-risk-country rule.
HIGH_RISK_COUNTRIES = ("IR", "KP", "NG", "RU", "UA", "VN")

# Rule names as they appear in fraud_rules_fired, in their fixed order.
RULE_NAMES = ("z_score", "high_risk_country", "velocity", "amount_threshold")

# Customer risk tiers from lowest to highest, and the customer segments.
RISK_TIERS = ("LOW", "MEDIUM", "HIGH")
SEGMENTS = ("BASIC", "STANDARD", "PREMIUM")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class RiskConfig:
    """Rule thresholds, weights and window sizes.

    Window sizes are in seconds.  Tumbling windows are epoch-aligned and
    half-open; the statistics window and the velocity window must nest in
    a common outer window (their least common multiple), which is what lets
    the scorer compute both from one aggregate.
    """

    stats_window_s: int = 300
    velocity_window_s: int = 120
    z_threshold: float = 3.0
    velocity_max: int = 5
    amount_limit: float = 2000.0
    high_risk_countries: tuple[str, ...] = HIGH_RISK_COUNTRIES
    weight_z: int = 40
    weight_country: int = 30
    weight_velocity: int = 20
    weight_threshold: int = 10
    cutoff: int = 40
    watermark: str = "10 minutes"
    # Trailing (rolling) windows are computed in time chunks so that one
    # busy customer is spread over many tasks; a chunk must be at least as
    # long as the longest window.
    trailing_chunk_s: int = 3600
    categories: tuple[str, ...] = field(default=MERCHANT_CATEGORIES)

    @property
    def stats_us(self) -> int:
        return self.stats_window_s * MICROS_PER_SECOND

    @property
    def velocity_us(self) -> int:
        return self.velocity_window_s * MICROS_PER_SECOND

    @property
    def outer_us(self) -> int:
        """Least common multiple of the two tumbling windows, in microseconds."""
        a, b = self.stats_us, self.velocity_us
        return a * b // gcd(a, b)

    @property
    def outer_window(self) -> str:
        return f"{self.outer_us // MICROS_PER_SECOND} seconds"

    def validate(self) -> "RiskConfig":
        if self.stats_window_s <= 0 or self.velocity_window_s <= 0:
            raise ValueError("window sizes must be positive")
        if self.trailing_chunk_s < max(self.stats_window_s, self.velocity_window_s):
            raise ValueError("trailing_chunk_s must be at least the longest window")
        return self


DEFAULT_CONFIG = RiskConfig().validate()

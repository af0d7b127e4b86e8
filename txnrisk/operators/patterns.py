"""Fraud patterns over the fact table: cloned cards and places where card data was stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc_date

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two places in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _with_previous(payments: DataFrame) -> DataFrame:
    """``payments`` with the customer's payment before each as the struct ``previous``.

    Payments are put in order within a customer and day, so that a busy customer is
    spread over many tasks.  A day's first payment then takes the last one of the
    customer's day before; that step has one row per customer and day.
    """
    place = F.struct("transaction_ts", "transaction_id", "latitude", "longitude")
    days = payments.withColumn("_day", utc_date("transaction_ts"))
    inside = days.withColumn("previous", F.lag(place).over(Window.partitionBy("customer_id", "_day").orderBy("transaction_ts", "transaction_id")))
    lasts = days.groupBy("customer_id", "_day").agg(F.max(place).alias("_last"))
    lasts = lasts.select("customer_id", "_day", F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day")).alias("_before"))
    firsts = inside.where(F.col("previous").isNull()).drop("previous").join(lasts, ["customer_id", "_day"]).withColumnRenamed("_before", "previous")
    return inside.where(F.col("previous").isNotNull()).unionByName(firsts).drop("_day")


def impossible_travel(fact: DataFrame, max_speed_kmh: float = 900.0, least_km: float = 1.0) -> DataFrame:
    """Successive card-present payments of one customer that are too far apart for the time between them."""
    located = fact.where(F.col("card_present") & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    pairs = _with_previous(located.select("customer_id", "transaction_id", "transaction_ts", "latitude", "longitude")).where("previous IS NOT NULL")
    km = great_circle_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.unix_micros("transaction_ts") - F.unix_micros("previous.transaction_ts")) / F.lit(3.6e9)
    moved = pairs.withColumn("distance_km", km).withColumn("speed_kmh", F.when(hours > 0, F.col("distance_km") / hours))
    fast = moved.where((F.col("distance_km") > least_km) & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > max_speed_kmh)))
    return fast.select(
        "customer_id", "transaction_id", "transaction_ts", F.col("previous.transaction_id").alias("previous_transaction_id"),
        F.col("previous.transaction_ts").alias("previous_ts"), "distance_km", "speed_kmh",
    )


def first_hits(fact: DataFrame) -> DataFrame:
    """``customer_id, hit_at``: when each customer's first suspicious payment was."""
    return fact.where("is_suspicious").groupBy("customer_id").agg(F.min("transaction_ts").alias("hit_at"))


def purchase_points(fact: DataFrame, hits: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Per merchant, how many customers paid there shortly before their first suspicious payment.

    ``hits`` comes from :func:`first_hits`; store it first, so that a busy customer's
    payments can be split over tasks when they are joined.  ``lift`` compares the
    exposed share with the share of hit customers overall.
    """
    shares = fact.select("customer_id").distinct().join(hits, "customer_id", "left").agg((F.count("hit_at") / F.count("*")).alias("share"))
    visits = fact.where(F.col("merchant_id").isNotNull()).select("merchant_id", "customer_id", "transaction_ts").join(hits, "customer_id", "left")
    before = (F.col("transaction_ts") < F.col("hit_at")) & (F.col("transaction_ts") >= F.col("hit_at") - F.expr(f"INTERVAL {lookback_days * 24} HOURS"))
    pairs = visits.groupBy("merchant_id", "customer_id").agg(F.coalesce(F.bool_or(before), F.lit(False)).alias("exposed"))
    points = pairs.groupBy("merchant_id").agg(F.count("*").alias("customers"), F.count_if("exposed").alias("exposed"))
    share = F.col("exposed") / F.col("customers")
    return points.select("merchant_id", "customers", "exposed", share.alias("exposed_share"), F.try_divide(share, shares.scalar()).alias("lift"))

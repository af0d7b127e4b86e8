"""Declared schemas for every table the jobs read or write.

The event schema is declared once and used both to decode JSON messages
and to check landed tables.  Contract fields are nullable on purpose: NULLs
are reported by the quality checks, not rejected by the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, TS, I, L = T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 fields of one payment event, in wire order.
EVENT_FIELDS = (
    ("transaction_id", S),
    ("customer_id", S),
    ("account_id", S),
    ("amount", D),
    ("merchant_id", S),
    ("merchant_category", S),
    ("merchant_country", S),
    ("card_present", B),
    ("transaction_ts", TS),
    ("ip_address", S),
    ("device_fingerprint", S),
    ("latitude", D),
    ("longitude", D),
)
EVENT = _struct(*EVENT_FIELDS)
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# JSON decoding schema: the timestamp is read as text and converted with an
# explicit ISO-8601-with-offset rule, so malformed times become NULL.
EVENT_WIRE = _struct(*[(n, S if n == "transaction_ts" else t) for n, t in EVENT_FIELDS])

# A landed payment: the event plus its landing time.
TXN = _struct(*EVENT_FIELDS, ("ingested_at", TS))
TXN_COLUMNS = [f.name for f in TXN.fields]

# The raw message log.
MESSAGE = _struct(
    ("msg_id", L), ("partition_id", I), ("enqueued_at", TS), ("partition_key", S), ("body", T.BinaryType())
)

SCORE_FIELDS = (
    ("z_score", D),
    ("z_score_flag", B),
    ("high_risk_flag", B),
    ("velocity_flag", B),
    ("threshold_flag", B),
    ("fraud_score", I),
    ("is_suspicious", B),
    ("fraud_rules_fired", S),
)
BRONZE = _struct(*EVENT_FIELDS, *SCORE_FIELDS, ("ingested_at", TS))
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

DEAD_LETTER = _struct(("raw_body", S), ("dl_reason", S), ("dl_ts", TS))

SILVER = _struct(
    ("transaction_id", S),
    ("customer_id", S),
    ("account_id", S),
    ("amount_usd", MONEY),
    ("merchant_id", S),
    ("merchant_category", S),
    ("merchant_country_code", S),
    ("card_present", B),
    ("transaction_ts", TS),
    ("ip_address", S),
    ("device_fingerprint", S),
    ("latitude", D),
    ("longitude", D),
    ("z_score", D),
    ("fraud_score", I),
    ("is_suspicious", B),
    ("fraud_rules_fired", S),
    ("ingested_at", TS),
    ("dbt_loaded_at", TS),
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

DIM_CUSTOMERS = _struct(
    ("customer_sk", S),
    ("customer_id", S),
    ("customer_segment", S),
    ("risk_tier", S),
    ("valid_from", TS),
    ("valid_to", TS),
    ("is_current", B),
    ("first_seen_at", TS),
    ("last_seen_at", TS),
    ("total_transactions", L),
    ("total_spend_usd", MONEY_SUM),
    ("dbt_loaded_at", TS),
)
DIM_COLUMNS = [f.name for f in DIM_CUSTOMERS.fields]

HISTORY = _struct(
    ("customer_sk", S),
    ("customer_id", S),
    ("customer_segment", S),
    ("risk_tier", S),
    ("valid_from", TS),
    ("valid_to", TS),
    ("is_current", B),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

FACT = _struct(
    ("transaction_id", S),
    ("customer_id", S),
    ("account_id", S),
    ("customer_segment", S),
    ("customer_risk_tier", S),
    ("amount_usd", MONEY),
    ("merchant_id", S),
    ("merchant_category", S),
    ("merchant_country_code", S),
    ("card_present", B),
    ("transaction_ts", TS),
    ("transaction_hour", TS),
    ("transaction_date", TS),
    ("day_of_week", I),
    ("hour_of_day", I),
    ("z_score", D),
    ("fraud_score", I),
    ("is_suspicious", B),
    ("fraud_rules_fired", S),
    ("z_score_triggered", B),
    ("high_risk_country_triggered", B),
    ("velocity_triggered", B),
    ("threshold_triggered", B),
    ("is_off_hours", B),
    ("ip_address", S),
    ("device_fingerprint", S),
    ("latitude", D),
    ("longitude", D),
    ("ingested_at", TS),
    ("dbt_loaded_at", TS),
    ("mart_updated_at", TS),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

CHECK_RESULT = _struct(
    ("check", S), ("column", S), ("evaluated_rows", L), ("failed_rows", L), ("success", B)
)

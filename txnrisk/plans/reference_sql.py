"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the views ``txn_events``,
``hub_messages`` and ``tier_snapshots``, what one job returns.  The tests
run both and compare the rows; the SQL is a second, independent statement
of the rules, not the way the jobs compute them.

Timestamps are handled as UTC wall-clock values and windows as integer
divisions of epoch microseconds, the same convention the jobs use.
"""

# Landed payments with their times as UTC timestamps.
LANDED_PAYMENTS_SQL = """
SELECT * REPLACE (timezone('UTC', transaction_ts) AS transaction_ts, timezone('UTC', ingested_at) AS ingested_at)
FROM txn_events
"""

# Bronze: every valid landed payment scored with the four weighted rules over
# 5-minute (statistics) and 2-minute (count) tumbling windows per customer.
SCORED_PAYMENTS_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL}),
v AS (
  SELECT *, epoch_us(transaction_ts) AS us FROM t
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    AND isfinite(amount) AND amount > 0
),
s AS (SELECT customer_id, us // 300000000 AS sb, avg(amount) AS a, stddev_samp(amount) AS sd FROM v GROUP BY ALL),
c AS (SELECT customer_id, us // 120000000 AS vb, count(*) AS n FROM v GROUP BY ALL),
j AS (
  SELECT v.*, CASE WHEN s.sd > 0 THEN (v.amount - s.a) / s.sd ELSE 0.0 END AS z_score, c.n
  FROM v JOIN s ON v.customer_id = s.customer_id AND v.us // 300000000 = s.sb
         JOIN c ON v.customer_id = c.customer_id AND v.us // 120000000 = c.vb
),
f AS (
  SELECT *, z_score > 3.0 AS z_score_flag,
    merchant_country IN ('IR', 'KP', 'NG', 'RU', 'UA', 'VN') AND NOT card_present AS high_risk_flag,
    n > 5 AS velocity_flag,
    amount > 2000 AND NOT card_present AS threshold_flag
  FROM j
),
g AS (
  SELECT *, CAST(CAST(z_score_flag AS INT) * 40 + CAST(high_risk_flag AS INT) * 30
               + CAST(velocity_flag AS INT) * 20 + CAST(threshold_flag AS INT) * 10 AS INT) AS fraud_score
  FROM f
)
SELECT transaction_id, customer_id, account_id, amount, merchant_id, merchant_category, merchant_country,
  card_present, transaction_ts, ip_address, device_fingerprint, latitude, longitude,
  z_score, z_score_flag, high_risk_flag, velocity_flag, threshold_flag, fraud_score,
  fraud_score >= 40 AS is_suspicious,
  concat_ws(',', CASE WHEN z_score_flag THEN 'z_score' END, CASE WHEN high_risk_flag THEN 'high_risk_country' END,
            CASE WHEN velocity_flag THEN 'velocity' END, CASE WHEN threshold_flag THEN 'amount_threshold' END)
    AS fraud_rules_fired,
  ingested_at
FROM g
"""

# Suspicious payments: the Bronze rows with a suspicious verdict.
SUSPICIOUS_PAYMENTS_SQL = f"SELECT * FROM ({SCORED_PAYMENTS_SQL}) WHERE is_suspicious"

# Bronze as a backfill on 2026-03-16 00:00 UTC would have scored it.
BRONZE_AS_OF_SQL = SCORED_PAYMENTS_SQL.replace(
    "FROM txn_events", "FROM txn_events WHERE ingested_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'"
)

# Amount statistics per customer and 5-minute window.
WINDOW_AMOUNT_STATS_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL}),
v AS (
  SELECT *, epoch_us(transaction_ts) // 300000000 AS b FROM t
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    AND isfinite(amount) AND amount > 0
)
SELECT customer_id, make_timestamp(b * 300000000) AS window_start, make_timestamp((b + 1) * 300000000) AS window_end,
  avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, count(*) AS txn_count
FROM v GROUP BY customer_id, b
"""

# Bronze scored with trailing windows (ts - 5 min, ts] and (ts - 2 min, ts].
TRAILING_SCORED_PAYMENTS_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL}),
v AS (
  SELECT *, epoch_us(transaction_ts) AS us FROM t
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    AND isfinite(amount) AND amount > 0
),
j AS (
  SELECT *,
    avg(amount) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS a,
    stddev_samp(amount) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS sd,
    count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW) AS n
  FROM v
),
k AS (SELECT *, CASE WHEN sd > 0 THEN (amount - a) / sd ELSE 0.0 END AS z_score FROM j),
f AS (
  SELECT *, z_score > 3.0 AS z_score_flag,
    merchant_country IN ('IR', 'KP', 'NG', 'RU', 'UA', 'VN') AND NOT card_present AS high_risk_flag,
    n > 5 AS velocity_flag,
    amount > 2000 AND NOT card_present AS threshold_flag
  FROM k
),
g AS (
  SELECT *, CAST(CAST(z_score_flag AS INT) * 40 + CAST(high_risk_flag AS INT) * 30
               + CAST(velocity_flag AS INT) * 20 + CAST(threshold_flag AS INT) * 10 AS INT) AS fraud_score
  FROM f
)
SELECT transaction_id, customer_id, account_id, amount, merchant_id, merchant_category, merchant_country,
  card_present, transaction_ts, ip_address, device_fingerprint, latitude, longitude,
  z_score, z_score_flag, high_risk_flag, velocity_flag, threshold_flag, fraud_score,
  fraud_score >= 40 AS is_suspicious,
  concat_ws(',', CASE WHEN z_score_flag THEN 'z_score' END, CASE WHEN high_risk_flag THEN 'high_risk_country' END,
            CASE WHEN velocity_flag THEN 'velocity' END, CASE WHEN threshold_flag THEN 'amount_threshold' END)
    AS fraud_rules_fired,
  ingested_at
FROM g
"""

# Silver: Bronze renamed, typed and cleaned, corrupt rows dropped.
SILVER_SQL = f"""
WITH b AS ({SCORED_PAYMENTS_SQL}),
s AS (
  SELECT transaction_id, customer_id, account_id,
    TRY_CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount_usd,
    merchant_id, upper(trim(merchant_category)) AS merchant_category,
    upper(trim(merchant_country)) AS merchant_country_code, card_present, transaction_ts, ip_address,
    device_fingerprint, latitude, longitude, z_score, fraud_score, is_suspicious,
    coalesce(fraud_rules_fired, '') AS fraud_rules_fired, ingested_at,
    TIMESTAMP '2026-04-04 00:00:00' AS dbt_loaded_at
  FROM b
)
SELECT * FROM s
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount_usd > 0 AND length(merchant_country_code) = 2
"""

# The customer dimension rebuilt from all Silver rows.
DIM_CUSTOMERS_SQL = f"""
WITH s AS ({SILVER_SQL}),
a AS (
  SELECT customer_id, min(transaction_ts) AS first_seen_at, max(transaction_ts) AS last_seen_at,
    count(*) AS total_transactions, CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS total_spend_usd,
    count(*) FILTER (WHERE is_suspicious) AS n_susp
  FROM s GROUP BY customer_id
),
d AS (
  SELECT *,
    CASE TRY_CAST(right(customer_id, 2) AS INTEGER) % 3 WHEN 0 THEN 'PREMIUM' WHEN 1 THEN 'STANDARD' ELSE 'BASIC' END
      AS customer_segment,
    CASE WHEN n_susp >= 3 THEN 'HIGH' WHEN n_susp >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
  FROM a
)
SELECT md5(customer_id || '-' || customer_segment || '-' || risk_tier) AS customer_sk, customer_id,
  customer_segment, risk_tier, first_seen_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
  first_seen_at, last_seen_at, total_transactions, total_spend_usd, TIMESTAMP '2026-04-04 00:00:00' AS dbt_loaded_at
FROM d
"""

# The fraud fact table of a full refresh.
FACT_SQL = f"""
WITH s AS ({SILVER_SQL}),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST,
      customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount_usd DESC NULLS LAST, merchant_id DESC NULLS LAST,
      merchant_category DESC NULLS LAST, merchant_country_code DESC NULLS LAST, card_present DESC NULLS LAST,
      transaction_ts DESC NULLS LAST, ip_address DESC NULLS LAST, device_fingerprint DESC NULLS LAST,
      latitude DESC NULLS LAST, longitude DESC NULLS LAST, z_score DESC NULLS LAST, fraud_score DESC NULLS LAST,
      is_suspicious DESC NULLS LAST, fraud_rules_fired DESC NULLS LAST, dbt_loaded_at DESC NULLS LAST) AS rn
    FROM s
  ) WHERE rn = 1
),
d AS ({DIM_CUSTOMERS_SQL})
SELECT l.transaction_id, l.customer_id, l.account_id, d.customer_segment, d.risk_tier AS customer_risk_tier,
  l.amount_usd, l.merchant_id, l.merchant_category, l.merchant_country_code, l.card_present, l.transaction_ts,
  date_trunc('hour', l.transaction_ts) AS transaction_hour, CAST(date_trunc('day', l.transaction_ts) AS TIMESTAMP) AS transaction_date,
  CAST(dayofweek(l.transaction_ts) AS INT) AS day_of_week, CAST(hour(l.transaction_ts) AS INT) AS hour_of_day,
  l.z_score, l.fraud_score, l.is_suspicious, l.fraud_rules_fired,
  list_contains(string_split(l.fraud_rules_fired, ','), 'z_score') AS z_score_triggered,
  list_contains(string_split(l.fraud_rules_fired, ','), 'high_risk_country') AS high_risk_country_triggered,
  list_contains(string_split(l.fraud_rules_fired, ','), 'velocity') AS velocity_triggered,
  list_contains(string_split(l.fraud_rules_fired, ','), 'amount_threshold') AS threshold_triggered,
  coalesce(hour(l.transaction_ts) BETWEEN 0 AND 4, false) AS is_off_hours,
  l.ip_address, l.device_fingerprint, l.latitude, l.longitude, l.ingested_at,
  TIMESTAMP '2026-04-04 00:00:00' AS dbt_loaded_at, TIMESTAMP '2026-04-04 00:00:00' AS mart_updated_at
FROM l LEFT JOIN d ON l.customer_id = d.customer_id AND d.is_current
"""


def flagged_counts_sql(*by: str) -> str:
    """Payments, flagged payments, flagged amount and rate per group of the fact table."""
    keys = ", ".join(by)
    return f"""
SELECT {keys}, count(*) AS transactions, count(*) FILTER (WHERE is_suspicious) AS flagged,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE is_suspicious), 0) AS DECIMAL(28, 2)) AS flagged_amount_usd,
  CAST(count(*) FILTER (WHERE is_suspicious) AS DOUBLE) / count(*) AS flagged_rate
FROM ({FACT_SQL}) GROUP BY {keys}
"""


FLAGGED_COUNTS_DAILY_SQL = flagged_counts_sql("transaction_date")
FLAGGED_COUNTS_BY_CATEGORY_SQL = flagged_counts_sql("merchant_category")
FLAGGED_COUNTS_BY_COUNTRY_SQL = flagged_counts_sql("merchant_country_code")
FLAGGED_COUNTS_BY_TIER_SQL = flagged_counts_sql("customer_risk_tier")
FLAGGED_COUNTS_BY_HOUR_SQL = flagged_counts_sql("day_of_week", "hour_of_day")
FLAGGED_COUNTS_BY_MERCHANT_SQL = flagged_counts_sql("merchant_id")

# How often each rule fires, within suspicious verdicts and alone.
RULE_BREAKDOWN_SQL = f"""
WITH f AS (SELECT *, list_filter(string_split(fraud_rules_fired, ','), lambda x: x <> '') AS rules FROM ({FACT_SQL})),
r AS (SELECT unnest(['z_score', 'high_risk_country', 'velocity', 'amount_threshold']) AS rule)
SELECT r.rule,
  count(f.transaction_id) FILTER (WHERE list_contains(f.rules, r.rule)) AS fired,
  count(f.transaction_id) FILTER (WHERE list_contains(f.rules, r.rule) AND f.is_suspicious) AS fired_suspicious,
  count(f.transaction_id) FILTER (WHERE list_contains(f.rules, r.rule) AND len(f.rules) = 1) AS fired_alone
FROM r CROSS JOIN f GROUP BY r.rule
"""

# Payments, suspicious payments and mean score per combination of fired rules.
RULE_COOCCURRENCE_SQL = f"""
SELECT fraud_rules_fired, count(*) AS payments, count(*) FILTER (WHERE is_suspicious) AS suspicious,
  avg(fraud_score) AS avg_fraud_score
FROM ({FACT_SQL}) GROUP BY fraud_rules_fired
"""

# Payments per score and the share of scored payments at or above each score.
SCORE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT fraud_score, count(*) AS payments FROM ({SCORED_PAYMENTS_SQL}) GROUP BY fraud_score),
tot AS (SELECT sum(payments) AS n FROM c WHERE fraud_score IS NOT NULL)
SELECT fraud_score, payments,
  CASE WHEN fraud_score IS NOT NULL THEN
    CAST((SELECT sum(payments) FROM c c2 WHERE c2.fraud_score >= c.fraud_score) AS DOUBLE) / (SELECT n FROM tot)
  END AS cumulative_share
FROM c
"""

# The 100 most recent suspicious payments.
AUDIT_TRAIL_LATEST_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY transaction_ts DESC, transaction_id ASC) AS INT) AS rank,
    transaction_id, customer_id, transaction_ts, amount_usd, merchant_country_code, fraud_score, fraud_rules_fired,
    customer_risk_tier, ingested_at
  FROM ({FACT_SQL}) WHERE is_suspicious
) WHERE rank <= 100
"""

# Every suspicious payment of the busiest customer, newest first.
CUSTOMER_AUDIT_TRAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_ts DESC, transaction_id ASC) AS INT) AS rank,
  transaction_id, transaction_ts, amount_usd, merchant_category, merchant_country_code, fraud_score,
  fraud_rules_fired, customer_risk_tier
FROM ({FACT_SQL}) WHERE is_suspicious AND customer_id = 'CUST_00000007'
"""

# Raw country values that break the two-character rule.
COUNTRY_CODE_DEFECTS_SQL = f"""
SELECT merchant_country, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  coalesce(length(upper(trim(merchant_country))) = 2, false) AS repaired
FROM ({LANDED_PAYMENTS_SQL}) WHERE merchant_country IS NULL OR length(merchant_country) <> 2
GROUP BY merchant_country
"""

# Transaction ids landed more than once.
DUPLICATE_TRANSACTIONS_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL})
SELECT transaction_id, count(*) AS copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM t t2 WHERE t2.transaction_id = t.transaction_id)) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  coalesce(min(amount) <> max(amount), false) AS amount_changed
FROM t GROUP BY transaction_id HAVING count(*) > 1
"""

# One row per transaction id: the latest landed version.
LATEST_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount DESC NULLS LAST, merchant_id DESC NULLS LAST,
    merchant_category DESC NULLS LAST, merchant_country DESC NULLS LAST, card_present DESC NULLS LAST,
    transaction_ts DESC NULLS LAST, ip_address DESC NULLS LAST, device_fingerprint DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM ({LANDED_PAYMENTS_SQL})
) WHERE rn = 1
"""

# Strict event-contract violations of every landed payment.
# NaN is spelled "neither finite nor infinite": DuckDB folds isnan() from parquet
# column statistics, which leave NaN out, and would miss NaN amounts.
EVENT_CONTRACT_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL}),
v AS (
  SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN merchant_id IS NULL THEN 'missing_merchant_id' END,
    CASE WHEN merchant_category IS NULL THEN 'missing_merchant_category' END,
    CASE WHEN merchant_country IS NULL THEN 'missing_merchant_country' END,
    CASE WHEN card_present IS NULL THEN 'missing_card_present' END,
    CASE WHEN transaction_ts IS NULL THEN 'missing_transaction_ts' END,
    CASE WHEN amount IS NOT NULL AND ((NOT isfinite(amount) AND NOT isinf(amount)) OR NOT amount > 0) THEN 'amount_not_positive' END,
    CASE WHEN merchant_category NOT IN ('GROCERY', 'ELECTRONICS', 'TRAVEL', 'DINING', 'GAS', 'ONLINE', 'ATM', 'OTHER')
      THEN 'unknown_category' END,
    CASE WHEN length(merchant_country) <> 2 THEN 'country_length' END,
    CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_range' END,
    CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_range' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM t
)
SELECT *, len(violations) = 0 AS is_valid FROM v
"""

# Age of the newest landed row on 2026-04-04 00:00 UTC.
SOURCE_FRESHNESS_SQL = f"""
WITH m AS (SELECT max(ingested_at) AS max_loaded_at FROM ({LANDED_PAYMENTS_SQL})),
a AS (SELECT max_loaded_at,
  (epoch_us(TIMESTAMP '2026-04-04 00:00:00') - epoch_us(max_loaded_at)) / 60000000.0 AS age_minutes FROM m)
SELECT max_loaded_at, CAST(age_minutes AS DOUBLE) AS age_minutes,
  CASE WHEN age_minutes <= 30 THEN 'pass' WHEN age_minutes <= 60 THEN 'warn' ELSE 'error' END AS status
FROM a
"""

# Freshness of the fact built on 2026-04-04 00:00, checked at 00:45.
GOLD_FRESHNESS_SQL = f"""
WITH m AS (SELECT max(mart_updated_at) AS max_mart_updated_at FROM ({FACT_SQL})),
l AS (SELECT max_mart_updated_at,
  CAST(epoch_us(TIMESTAMP '2026-04-04 00:45:00') // 60000000 - epoch_us(max_mart_updated_at) // 60000000 AS BIGINT)
    AS lag_minutes FROM m)
SELECT max_mart_updated_at, lag_minutes, coalesce(lag_minutes > 60, true) AS breached FROM l
"""

# Type-2 history from the periodic tier snapshots.
SNAPSHOT_HISTORY_SQL = """
WITH s AS (
  SELECT customer_id, timezone('UTC', snapshot_at) AS snapshot_at, customer_segment, upper(trim(risk_tier)) AS risk_tier
  FROM tier_snapshots
  WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL AND risk_tier IS NOT NULL
),
one AS (
  SELECT customer_id, snapshot_at, max({'s': customer_segment, 't': risk_tier}) AS v FROM s GROUP BY ALL
),
st AS (
  SELECT customer_id, snapshot_at, v.s AS customer_segment, v.t AS risk_tier,
    lag(v) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS prev
  FROM one
),
o AS (SELECT * FROM st WHERE prev IS NULL OR prev <> {'s': customer_segment, 't': risk_tier}),
h AS (
  SELECT customer_id, customer_segment, risk_tier, snapshot_at AS valid_from,
    lead(snapshot_at) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS valid_to
  FROM o
)
SELECT md5(customer_id || '-' || customer_segment || '-' || risk_tier || '-' || CAST(epoch_us(valid_from) AS VARCHAR))
    AS customer_sk,
  customer_id, customer_segment, risk_tier, valid_from, valid_to, valid_to IS NULL AS is_current
FROM h
"""

# Changes of tier or segment in the snapshot history.
TIER_CHANGES_SQL = f"""
WITH h AS ({SNAPSHOT_HISTORY_SQL}),
x AS (
  SELECT customer_id, valid_from AS changed_at,
    lag(customer_segment) OVER w AS from_segment, lag(risk_tier) OVER w AS from_tier,
    customer_segment AS to_segment, risk_tier AS to_tier, row_number() OVER w AS k
  FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, changed_at, from_segment, from_tier, to_segment, to_tier,
  CASE WHEN list_position(['LOW', 'MEDIUM', 'HIGH'], to_tier) > list_position(['LOW', 'MEDIUM', 'HIGH'], from_tier) THEN 'up'
       WHEN list_position(['LOW', 'MEDIUM', 'HIGH'], to_tier) < list_position(['LOW', 'MEDIUM', 'HIGH'], from_tier) THEN 'down'
       ELSE 'same' END AS tier_direction
FROM x WHERE k > 1
"""

# Each landed payment with the history version its customer had at payment time.
PAYMENTS_WITH_TIER_SQL = f"""
WITH t AS ({LANDED_PAYMENTS_SQL}), h AS ({SNAPSHOT_HISTORY_SQL})
SELECT t.transaction_id, t.customer_id, t.transaction_ts, t.ingested_at, h.customer_sk, h.customer_segment, h.risk_tier
FROM t LEFT JOIN h ON t.customer_id = h.customer_id AND h.valid_from <= t.transaction_ts
  AND (h.valid_to IS NULL OR t.transaction_ts < h.valid_to)
"""

# Every message decoded with the first reason it is rejected (NULL when accepted).
PARSED_MESSAGES_SQL = """
WITH m AS (
  SELECT msg_id, timezone('UTC', enqueued_at) AS enqueued_at, decode(body) AS raw_body FROM hub_messages
),
j AS (
  SELECT *, CASE WHEN json_valid(raw_body) AND json_type(CAST(raw_body AS JSON)) = 'OBJECT'
                 AND NOT starts_with(raw_body, chr(65279)) THEN CAST(raw_body AS JSON) END AS js
  FROM m
),
f AS (
  SELECT *,
    CASE WHEN json_type(js, '$.transaction_id') = 'VARCHAR' THEN js ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(js, '$.customer_id') = 'VARCHAR' THEN js ->> '$.customer_id' END AS customer_id,
    CASE WHEN json_type(js, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(js ->> '$.amount' AS DOUBLE)
         WHEN json_type(js, '$.amount') = 'VARCHAR' AND (js ->> '$.amount') IN ('NaN', 'Infinity', '-Infinity')
           THEN CAST(js ->> '$.amount' AS DOUBLE) END AS amount,
    CASE WHEN json_type(js, '$.transaction_ts') = 'VARCHAR'
           AND regexp_matches(js ->> '$.transaction_ts', '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:?\\d{2})$')
         THEN timezone('UTC', TRY_CAST(js ->> '$.transaction_ts' AS TIMESTAMPTZ)) END AS transaction_ts
  FROM j
)
SELECT *, CASE WHEN transaction_id IS NULL THEN 'parse_failure' WHEN customer_id IS NULL THEN 'missing_customer_id'
  WHEN amount IS NULL THEN 'missing_amount' WHEN NOT (isfinite(amount) AND amount > 0) THEN 'invalid_amount'
  WHEN transaction_ts IS NULL THEN 'missing_timestamp' END AS dl_reason
FROM f
"""

# Rejected messages per UTC day of arrival and reason.
DEAD_LETTER_REASONS_DAILY_SQL = f"""
SELECT CAST(enqueued_at AS DATE) AS arrival_date, dl_reason, count(*) AS messages,
  count(DISTINCT raw_body) AS distinct_bodies
FROM ({PARSED_MESSAGES_SQL}) WHERE dl_reason IS NOT NULL GROUP BY ALL
"""

# Ingest health per minute of arrival.
INGEST_METRICS_BY_MINUTE_SQL = f"""
SELECT date_trunc('minute', enqueued_at) AS minute_start, count(*) AS messages,
  count(*) FILTER (WHERE dl_reason IS NULL) AS accepted, count(*) FILTER (WHERE dl_reason IS NOT NULL) AS dead,
  count(*) / 60.0 AS events_per_sec,
  CAST(count(*) FILTER (WHERE dl_reason IS NOT NULL) AS DOUBLE) / count(*) AS dead_letter_rate,
  avg((epoch_us(enqueued_at) - epoch_us(transaction_ts)) / 1000.0) FILTER (WHERE dl_reason IS NULL) AS avg_lag_ms
FROM ({PARSED_MESSAGES_SQL}) GROUP BY ALL
"""

# Bronze check results on the latest 15 minutes of arrivals.
BRONZE_SUITE_SQL = f"""
WITH b AS ({SCORED_PAYMENTS_SQL}),
n AS (SELECT max(ingested_at) AS now FROM b),
x AS (SELECT b.* FROM b, n WHERE b.ingested_at >= n.now - INTERVAL 15 MINUTE),
u AS (SELECT transaction_id, count(*) AS c FROM x WHERE transaction_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT 'not_null' AS "check", 'transaction_id' AS "column", count(*) AS evaluated_rows,
    count(*) FILTER (WHERE transaction_id IS NULL) AS failed_rows FROM x
  UNION ALL SELECT 'not_null', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM x
  UNION ALL SELECT 'not_null', 'amount', count(*), count(*) FILTER (WHERE amount IS NULL) FROM x
  UNION ALL SELECT 'not_null', 'transaction_ts', count(*), count(*) FILTER (WHERE transaction_ts IS NULL) FROM x
  UNION ALL SELECT 'unique', 'transaction_id', coalesce(sum(c), 0), coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM u
  UNION ALL SELECT 'between', 'amount', count(amount), count(*) FILTER (WHERE amount NOT BETWEEN 0.01 AND 1000000) FROM x
  UNION ALL SELECT 'in_set', 'merchant_category', count(merchant_category), count(*) FILTER (WHERE merchant_category
    NOT IN ('GROCERY', 'ELECTRONICS', 'TRAVEL', 'DINING', 'GAS', 'ONLINE', 'ATM', 'OTHER')) FROM x
  UNION ALL SELECT 'length', 'merchant_country', count(merchant_country),
    count(*) FILTER (WHERE length(merchant_country) <> 2) FROM x
  UNION ALL SELECT 'between', 'fraud_score', count(fraud_score), count(*) FILTER (WHERE fraud_score NOT BETWEEN 0 AND 100) FROM x
  UNION ALL SELECT 'row_age', 'ingested_at', count(ingested_at),
    count(*) FILTER (WHERE ingested_at < (SELECT now FROM n) - INTERVAL 2 HOUR) FROM x
),
c AS (
  SELECT "check", "column", evaluated_rows, failed_rows, failed_rows = 0 AS success FROM r
  UNION ALL SELECT 'row_count', '*', count(*), 0, count(*) >= 100 FROM x
)
SELECT "check", "column", CAST(evaluated_rows AS BIGINT) AS evaluated_rows, CAST(failed_rows AS BIGINT) AS failed_rows,
  success FROM c
UNION ALL SELECT 'suite', '*', 11, count(*) FILTER (WHERE NOT success), count(*) FILTER (WHERE NOT success) = 0 FROM c
"""

# Every payment judged anew under each of 81 settings of the rule limits.
RULE_LIMIT_BACKTEST_SQL = f"""
WITH b AS ({SCORED_PAYMENTS_SQL.replace("ingested_at\nFROM g", "ingested_at, n\nFROM g")}),
s AS (
  SELECT * FROM (SELECT CAST(unnest([2.5, 3.0, 3.5]) AS DOUBLE) AS z_threshold)
    CROSS JOIN (SELECT unnest([3, 5, 7]) AS velocity_limit)
    CROSS JOIN (SELECT CAST(unnest([1000, 2000, 5000]) AS DOUBLE) AS amount_limit)
    CROSS JOIN (SELECT unnest([30, 40, 50]) AS cutoff)
),
r AS (
  SELECT s.*, coalesce(is_suspicious, false) AS now,
    coalesce(CAST(z_score > z_threshold AS INT) * 40 + CAST(high_risk_flag AS INT) * 30 + CAST(n > velocity_limit AS INT) * 20
      + CAST(amount > amount_limit AND NOT card_present AS INT) * 10 >= cutoff, false) AS then_flagged
  FROM s LEFT JOIN b ON true
)
SELECT z_threshold, velocity_limit, amount_limit, cutoff, count(*) FILTER (WHERE then_flagged) AS suspicious,
  count(*) FILTER (WHERE then_flagged AND NOT now) AS newly_flagged, count(*) FILTER (WHERE now AND NOT then_flagged) AS no_longer_flagged
FROM r GROUP BY ALL
"""

_NUMBERED_SILVER_SQL = (
    SILVER_SQL.replace("FROM txn_events", "FROM numbered").replace("ingested_at\nFROM g", "ingested_at, row_id\nFROM g").replace("AS dbt_loaded_at\n", "AS dbt_loaded_at, row_id\n")
)

# Every landed row: loaded into the fact table, or the first reason why not.
LANDED_OUTCOMES_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM txn_events),
s AS ({_NUMBERED_SILVER_SQL}),
w AS (
  SELECT row_id, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount_usd DESC NULLS LAST, merchant_id DESC NULLS LAST,
    merchant_category DESC NULLS LAST, merchant_country_code DESC NULLS LAST, card_present DESC NULLS LAST,
    transaction_ts DESC NULLS LAST, ip_address DESC NULLS LAST, device_fingerprint DESC NULLS LAST) AS place
  FROM s
)
SELECT transaction_id, customer_id, timezone('UTC', transaction_ts) AS transaction_ts, timezone('UTC', ingested_at) AS ingested_at,
  CASE WHEN customer_id IS NULL THEN 'missing_customer_id' WHEN amount IS NULL THEN 'missing_amount'
    WHEN NOT isfinite(amount) OR amount <= 0 THEN 'invalid_amount' WHEN transaction_ts IS NULL THEN 'missing_timestamp'
    WHEN round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)), 2) <= 0 THEN 'silver_amount'
    WHEN coalesce(length(upper(trim(merchant_country))), 0) <> 2 THEN 'silver_country'
    WHEN place = 1 THEN 'loaded' ELSE 'superseded' END AS outcome
FROM numbered LEFT JOIN w USING (row_id)
"""

# Dashboard days whose figures a daily load changed, from the whole fact table as it stood after every load.
RESTATED_DAYS_SQL = f"""
WITH s AS ({SILVER_SQL}),
l AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS load_date FROM s),
f AS (
  SELECT l.load_date, s.*, row_number() OVER (PARTITION BY l.load_date, transaction_id ORDER BY ingested_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount_usd DESC NULLS LAST) AS place
  FROM l JOIN s ON CAST(s.ingested_at AS DATE) <= l.load_date
),
d AS (
  SELECT load_date, CAST(date_trunc('day', transaction_ts) AS TIMESTAMP) AS day, count(*) AS n, count(*) FILTER (WHERE is_suspicious) AS hits,
    coalesce(sum(amount_usd) FILTER (WHERE is_suspicious), 0) AS usd
  FROM f WHERE place = 1 GROUP BY ALL
),
x AS (SELECT day, min(load_date) AS first_load FROM d GROUP BY day),
g AS (
  SELECT l.load_date, x.day, coalesce(n, 0) AS n, coalesce(hits, 0) AS hits, coalesce(usd, 0) AS usd
  FROM l JOIN x ON l.load_date >= x.first_load LEFT JOIN d ON d.load_date = l.load_date AND d.day = x.day
),
p AS (
  SELECT *, lag(n) OVER w AS old_n, lag(hits) OVER w AS old_hits, lag(usd) OVER w AS old_usd
  FROM g WINDOW w AS (PARTITION BY day ORDER BY load_date)
)
SELECT load_date, day AS transaction_date, old_n AS old_transactions, n AS new_transactions, old_hits AS old_flagged, hits AS new_flagged,
  CAST(old_usd AS DECIMAL(28, 2)) AS old_flagged_amount_usd, CAST(usd AS DECIMAL(28, 2)) AS new_flagged_amount_usd
FROM p WHERE old_n IS NOT NULL AND (n <> old_n OR hits <> old_hits OR usd <> old_usd)
"""

# Successive card-present payments of a customer more than 1 km apart and faster than 900 km/h.
IMPOSSIBLE_TRAVEL_SQL = f"""
WITH f AS (
  SELECT *, lag(transaction_id) OVER w AS p_id, lag(transaction_ts) OVER w AS p_ts, lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon
  FROM ({FACT_SQL}) WHERE card_present AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)
),
d AS (
  SELECT *, 6371 * 2 * asin(least(1, sqrt(pow(sin(radians(latitude - p_lat) / 2), 2)
    + cos(radians(latitude)) * cos(radians(p_lat)) * pow(sin(radians(longitude - p_lon) / 2), 2)))) AS km,
    (epoch_us(transaction_ts) - epoch_us(p_ts)) / 3.6e9 AS hours
  FROM f WHERE p_id IS NOT NULL
)
SELECT customer_id, transaction_id, transaction_ts, p_id AS previous_transaction_id, p_ts AS previous_ts, km AS distance_km,
  CASE WHEN hours > 0 THEN km / hours END AS speed_kmh
FROM d WHERE km > 1 AND (hours = 0 OR km / hours > 900)
"""

# Merchants by the customers who paid there in the 90 days before their first suspicious payment.
PURCHASE_POINTS_SQL = f"""
WITH f AS ({FACT_SQL}),
h AS (SELECT customer_id, min(transaction_ts) AS hit_at FROM f WHERE is_suspicious GROUP BY customer_id),
t AS (SELECT (SELECT count(*) FROM h) / (SELECT count(DISTINCT customer_id) FROM f) AS share),
m AS (
  SELECT merchant_id, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (WHERE transaction_ts < hit_at AND transaction_ts >= hit_at - INTERVAL 90 DAYS) AS exposed
  FROM f LEFT JOIN h USING (customer_id) WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT merchant_id, customers, exposed, exposed / customers AS exposed_share, exposed / customers / nullif(share, 0) AS lift FROM m, t
"""

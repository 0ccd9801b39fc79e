"""Reference DuckDB SQL for the reports, which the tests compare with the Spark jobs."""

from ledgersift.rules.sql import (
    ADDRESS_FAN_IN,
    ALL_FLAGS,
    DAILY_WITHDRAWAL_COUNTS,
    DEPOSIT_FORWARDING,
    PAYMENTS,
    POINTS,
    RISK_SCORES,
    ROLLING_OUTFLOW,
    TIMED_WITHDRAWALS,
    build_alerts_sql,
    build_scoped_alerts_sql,
)

KPIS = f"""
SELECT * FROM
    (SELECT count(*) AS transactions, count(DISTINCT user_id) AS users FROM transfers),
    (SELECT count(*) AS alerts, count(DISTINCT user_id) AS users_flagged FROM ({ALL_FLAGS}))
"""

ALERTS_BY_RULE = f"""
SELECT rule, count(*) AS n_alerts, (row_number() OVER (ORDER BY count(*) DESC, rule))::INT AS place
FROM ({ALL_FLAGS}) GROUP BY rule
"""

RULE_SUMMARY = f"""
SELECT rule,
       CASE rule WHEN 'LARGE_TRANSACTION' THEN 'Large transaction'
                 WHEN 'STRUCTURING' THEN 'Structuring'
                 WHEN 'RAPID_FIRE' THEN 'Rapid-fire'
                 WHEN 'HIGH_VELOCITY' THEN 'High velocity'
                 WHEN 'SHARED_ADDRESS' THEN 'Shared address'
                 WHEN 'PASS_THROUGH' THEN 'Pass-through' ELSE rule END AS label,
       count(*) AS n_alerts,
       arg_max(severity, {POINTS}) FILTER (WHERE {POINTS} > 0) AS max_severity
FROM (SELECT rule, severity FROM ({ALL_FLAGS})
      UNION ALL SELECT rule_code, severity FROM outside_flags)
GROUP BY rule
"""

TOP_RISK_USERS = f"""
SELECT (row_number() OVER (ORDER BY risk_score DESC, user_id))::INT AS place, *
FROM ({RISK_SCORES}) QUALIFY place <= 8
"""

FLAGGED_VOLUME_ROLLUP = f"""
SELECT (3 - bit_count(grouping(week_start, direction, asset)))::INT AS depth,
       week_start, direction, asset, count(*) AS n_transfers,
       coalesce(sum(amount_usd), 0) AS volume_usd,
       count(DISTINCT user_id) FILTER (WHERE flagged) AS flagged_users,
       coalesce(sum(amount_usd) FILTER (WHERE flagged), 0) AS flagged_usd
FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start,
             user_id IN (SELECT user_id FROM ({ALL_FLAGS})) AS flagged
      FROM transfers WHERE ts IS NOT NULL AND direction IN ('withdrawal', 'deposit'))
GROUP BY ROLLUP (week_start, direction, asset) HAVING count(*) > 0
"""

USER_ACTIVITY_PROFILE = """
SELECT user_id, count(*) AS n_transfers,
       count(*) FILTER (WHERE direction = 'withdrawal') AS n_withdrawals,
       coalesce(sum(amount_usd) FILTER (WHERE direction = 'withdrawal'), 0) AS outflow_usd,
       coalesce(sum(amount_usd) FILTER (WHERE direction = 'deposit'), 0) AS inflow_usd,
       max(amount_usd) AS max_amount_usd,
       count(DISTINCT to_address) FILTER (WHERE direction = 'withdrawal') AS n_addresses,
       count(DISTINCT ts::DATE) AS n_active_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM transfers WHERE user_id IS NOT NULL GROUP BY user_id
"""

SHARED_ADDRESS_PROFILE = f"""
SELECT to_address, count(DISTINCT user_id) AS n_users, count(*) AS n_withdrawals,
       coalesce(sum(amount_usd), 0) AS total_usd, min(ts) AS first_ts, max(ts) AS last_ts,
       first(user_id ORDER BY paid DESC, user_id) AS top_user_id, max(paid) AS top_user_usd,
       to_address IN (SELECT address FROM watched_addresses) AS watched
FROM (SELECT *, coalesce(sum(amount_usd) OVER (PARTITION BY to_address, user_id), 0) AS paid
      FROM ({PAYMENTS}))
GROUP BY to_address HAVING n_users >= 5
"""

SCORE_BREAKDOWN = f"""
SELECT user_id,
       2 * count(*) FILTER (WHERE rule = 'LARGE_TRANSACTION') AS large_points,
       4 * count(*) FILTER (WHERE rule = 'STRUCTURING') AS structuring_points,
       4 * count(*) FILTER (WHERE rule = 'RAPID_FIRE') AS rapid_fire_points,
       4 * count(*) FILTER (WHERE rule = 'HIGH_VELOCITY') AS velocity_points,
       8 * count(*) FILTER (WHERE rule = 'SHARED_ADDRESS') AS shared_points,
       4 * count(*) FILTER (WHERE rule = 'PASS_THROUGH') AS pass_through_points,
       sum({POINTS})::BIGINT AS risk_score, rank() OVER (ORDER BY risk_score DESC) AS score_rank
FROM ({ALL_FLAGS}) GROUP BY user_id
"""

ALERT_TRANSACTIONS = f"""
WITH sent AS ({TIMED_WITHDRAWALS}),
busiest AS (
    SELECT user_id, day FROM ({DAILY_WITHDRAWAL_COUNTS}) WHERE n_withdrawals > 5
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_withdrawals DESC, day) = 1),
peak AS (
    SELECT user_id, ts AS peak_at FROM ({ROLLING_OUTFLOW}) WHERE outflow_usd >= 1000000
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY outflow_usd DESC, ts) = 1),
forwarded AS (
    SELECT user_id, tx_id AS deposit_id, ts AS deposit_at FROM ({DEPOSIT_FORWARDING})
    WHERE ratio BETWEEN 0.8 AND 1.5
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY abs(ratio - 1), ts, tx_id) = 1),
support AS (
    SELECT 'LARGE_TRANSACTION' AS rule, tx_id FROM transfers WHERE amount_usd >= 100000
    UNION
    SELECT 'STRUCTURING', tx_id FROM transfers WHERE amount_usd >= 90000 AND amount_usd < 100000
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
    UNION
    SELECT 'RAPID_FIRE', tx_id FROM sent JOIN busiest USING (user_id) WHERE ts::DATE = day
    UNION
    SELECT 'HIGH_VELOCITY', tx_id FROM sent JOIN peak USING (user_id)
    WHERE ts > peak_at - INTERVAL 24 HOURS AND ts <= peak_at
    UNION
    SELECT 'SHARED_ADDRESS', tx_id FROM ({PAYMENTS}) JOIN ({ADDRESS_FAN_IN}) USING (to_address)
    WHERE n_users >= 5
    UNION
    SELECT 'PASS_THROUGH', deposit_id FROM forwarded
    UNION
    SELECT 'PASS_THROUGH', tx_id FROM sent JOIN forwarded USING (user_id)
    WHERE ts > deposit_at AND ts <= deposit_at + INTERVAL 24 HOURS)
SELECT rule, tx_id, user_id, amount_usd, ts, count(*) AS n_rows
FROM support JOIN transfers USING (tx_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

FIRST_ALERT_TIMES = f"""
WITH tx AS (SELECT * FROM transfers WHERE user_id IS NOT NULL AND ts IS NOT NULL),
first_paid AS (
    SELECT to_address, user_id, min(ts) AS ts FROM tx
    WHERE direction = 'withdrawal' AND to_address IS NOT NULL GROUP BY ALL),
fifth AS (
    SELECT to_address, ts AS shared_at FROM first_paid
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY ts) = 5),
moments AS (
    SELECT user_id, 'LARGE_TRANSACTION' AS rule, ts FROM tx WHERE amount_usd >= 100000
    UNION ALL
    SELECT user_id, 'STRUCTURING', ts FROM tx WHERE amount_usd >= 90000 AND amount_usd < 100000
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts) = 2
    UNION ALL
    SELECT user_id, 'RAPID_FIRE', ts FROM tx WHERE direction = 'withdrawal'
    QUALIFY row_number() OVER (PARTITION BY user_id, ts::DATE ORDER BY ts) = 6
    UNION ALL
    SELECT user_id, 'HIGH_VELOCITY', ts FROM ({ROLLING_OUTFLOW}) WHERE outflow_usd >= 1000000
    UNION ALL
    SELECT user_id, 'SHARED_ADDRESS', greatest(ts, shared_at)
    FROM first_paid JOIN fifth USING (to_address)
    UNION ALL
    SELECT user_id, 'PASS_THROUGH', ts + INTERVAL 24 HOURS FROM ({DEPOSIT_FORWARDING})
    WHERE ratio BETWEEN 0.8 AND 1.5)
SELECT user_id, rule, min(ts) AS triggered_at FROM moments GROUP BY ALL
"""

CASE_FILES = f"""
SELECT user_id, user_name, segment, risk_score, rules,
       coalesce(outside_rules, []) AS outside_rules, coalesce(largest_tx_ids, []) AS largest_tx_ids
FROM (SELECT user_id, sum({POINTS})::BIGINT AS risk_score, list_sort(list(DISTINCT rule)) AS rules
      FROM ({ALL_FLAGS}) GROUP BY user_id)
LEFT JOIN (SELECT user_id, last(user_name ORDER BY booked_at, tx_id) AS user_name
           FROM transfers WHERE user_name IS NOT NULL GROUP BY user_id) USING (user_id)
LEFT JOIN accounts USING (user_id)
LEFT JOIN (SELECT user_id, list_sort(list(DISTINCT rule_code)) AS outside_rules
           FROM outside_flags GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT user_id, list(tx_id ORDER BY amount_usd DESC, tx_id)[1:5] AS largest_tx_ids
           FROM (SELECT DISTINCT * FROM transfers WHERE amount_usd IS NOT NULL)
           GROUP BY user_id) USING (user_id)
"""

INPUT_QUALITY_REPORT = """
SELECT check_name, n_rows, n_rows / nullif((SELECT count(*) FROM transfers), 0) AS share
FROM (UNPIVOT (
    SELECT count(*) - count(user_id) AS null_user,
           count(*) - count(amount_usd) AS null_amount,
           count(*) - count(ts) AS null_ts,
           count(*) - count(*) FILTER (direction IN ('withdrawal', 'deposit')) AS odd_direction,
           count(*) FILTER (amount_usd <= 0) AS nonpositive_amount,
           count(*) FILTER (direction = 'withdrawal' AND to_address IS NULL) AS missing_address,
           count(to_address) FILTER (direction = 'deposit') AS deposit_with_address,
           count(*) FILTER (NOT regexp_full_match(to_address, 'T[1-9A-HJ-NP-Z]{33}'))
               AS malformed_address,
           count(*) - count(DISTINCT tx_id) AS repeated_row,
           count(*) FILTER (booked_at > ts + INTERVAL 24 HOURS) AS booked_late
    FROM transfers
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows)
"""

_DATED_TRANSFERS = "SELECT *, date_trunc('week', ts)::DATE AS scope FROM transfers WHERE ts IS NOT NULL"
LATE_ROW_RESTATEMENT = f"""
SELECT scope AS week_start, user_id, rule,
       count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_final
FROM (SELECT *, true AS on_time FROM ({build_scoped_alerts_sql(_DATED_TRANSFERS + " AND booked_at < scope + 7")})
      UNION ALL SELECT *, false FROM ({build_scoped_alerts_sql(_DATED_TRANSFERS)}))
GROUP BY scope, user_id, rule HAVING n_on_time != n_final
"""

REPEAT_ROW_IMPACT = f"""
WITH delivered AS MATERIALIZED ({ALL_FLAGS}),
once AS MATERIALIZED ({build_alerts_sql("SELECT DISTINCT * FROM transfers")}),
effects AS (
    SELECT DISTINCT user_id, rule, 'spurious' AS effect
    FROM delivered ANTI JOIN once USING (user_id, rule)
    UNION ALL
    SELECT DISTINCT user_id, rule, 'hidden' FROM once ANTI JOIN delivered USING (user_id, rule))
SELECT *,
       (SELECT coalesce(sum({POINTS}), 0)::BIGINT FROM delivered WHERE user_id = e.user_id)
           AS delivered_score,
       (SELECT coalesce(sum({POINTS}), 0)::BIGINT FROM once WHERE user_id = e.user_id)
           AS distinct_score
FROM effects e
"""

HEAVY_ADDRESSES = """
SELECT date_trunc('week', ts)::DATE AS week_start, to_address,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_total,
       count(*) AS est_withdrawals
FROM transfers WHERE direction = 'withdrawal' AND to_address IS NOT NULL AND ts IS NOT NULL
GROUP BY week_start, to_address QUALIFY 500 * est_withdrawals >= week_total
"""

_WHITESPACE_CHARS = "chr(32) || chr(9) || chr(13) || chr(10)"
_NORMALIZED_TRANSFERS = f"""
SELECT * REPLACE (upper(trim(user_id, {_WHITESPACE_CHARS})) AS user_id,
                  lower(trim(direction, {_WHITESPACE_CHARS})) AS direction,
                  nullif(upper(trim(to_address, {_WHITESPACE_CHARS})), '') AS to_address)
FROM transfers
"""
SPELLING_VARIANT_IMPACT = f"""
SELECT user_id, rule, coalesce(a.n, 0) AS n_as_spelled, coalesce(b.n, 0) AS n_tidied
FROM (SELECT upper(trim(user_id, {_WHITESPACE_CHARS})) AS user_id, rule, count(*) AS n
      FROM ({ALL_FLAGS}) GROUP BY 1, 2) a
FULL JOIN (SELECT user_id, rule, count(*) AS n FROM ({build_alerts_sql(_NORMALIZED_TRANSFERS)}) GROUP BY 1, 2) b
    USING (user_id, rule)
WHERE a.n IS DISTINCT FROM b.n
"""

REVIEW_BACKLOG = f"""
SELECT user_id, risk_score, top_rule, waiting_since,
       IF(user_id IN (SELECT user_id FROM case_reviews), 'open', 'unassigned') AS status
FROM ({RISK_SCORES})
LEFT JOIN (SELECT user_id, min(triggered_at) AS waiting_since
           FROM ({FIRST_ALERT_TIMES}) GROUP BY user_id) USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM case_reviews WHERE suspicious IS NOT NULL)
"""

_PAYMENT_AGGREGATES = """count(*) AS n_withdrawals, coalesce(sum(amount_usd), 0) AS total_usd,
           min(ts) AS first_ts, max(ts) AS last_ts"""

CUSTOMER_TRANSFERS = f"""
SELECT user_id, to_address, CASE len(owners) WHEN 1 THEN owners[1] END AS payee_id,
       len(owners) AS n_owners, {_PAYMENT_AGGREGATES}
FROM (SELECT DISTINCT * FROM ({PAYMENTS}))
JOIN (SELECT deposit_address, list(user_id) AS owners FROM accounts GROUP BY deposit_address)
  ON to_address = deposit_address
WHERE owners != [user_id] GROUP BY user_id, to_address, owners
"""

LISTING_LOOKBACK = f"""
SELECT user_id, to_address, {_PAYMENT_AGGREGATES}
FROM (SELECT DISTINCT * FROM ({PAYMENTS}))
WHERE EXISTS (SELECT 1 FROM watched_addresses WHERE address = to_address
              AND listed_at > ts AND listed_at <= ts + INTERVAL 30 DAYS)
  AND NOT EXISTS (SELECT 1 FROM watched_addresses WHERE address = to_address
                  AND coalesce(listed_at <= ts, true) AND coalesce(ts < delisted_at, true))
GROUP BY user_id, to_address
"""

"""DuckDB reference queries for the tuning analyses, used to verify the Spark jobs in tests."""

from ledgersift.rules.sql import (
    ADDRESS_PAYERS,
    ALL_FLAGS,
    DAILY_WITHDRAWAL_COUNTS,
    RISK_SCORES,
    ROLLING_OUTFLOW,
    RULE_ORDER,
    VALID_THRESHOLD_SETS,
    build_alerts_with_limits_sql,
)

_RULES = f"SELECT unnest({RULE_ORDER}) AS rule"

_TRANSFERS_BY_THRESHOLD_SET = (
    f"SELECT *, set_name AS scope FROM transfers, ({VALID_THRESHOLD_SETS})"
)
THRESHOLD_SWEEP = f"""
WITH tried AS (
    SELECT scope AS set_name, rule, user_id, count(*) AS n
    FROM ({build_alerts_with_limits_sql(_TRANSFERS_BY_THRESHOLD_SET)}) GROUP BY ALL),
usual AS (
    SELECT DISTINCT set_name, rule, user_id, true AS flagged FROM ({ALL_FLAGS}), ({VALID_THRESHOLD_SETS}))
SELECT set_name, rule, coalesce(sum(n), 0)::BIGINT AS n_alerts, count(n) AS n_users,
       count(n) FILTER (flagged IS NULL) AS users_gained,
       count(flagged) FILTER (n IS NULL) AS users_lost
FROM (SELECT set_name, rule FROM ({VALID_THRESHOLD_SETS}), ({_RULES}))
LEFT JOIN (SELECT * FROM tried FULL JOIN usual USING (set_name, rule, user_id))
    USING (set_name, rule)
GROUP BY set_name, rule
"""

VOLUME_PEAKS = f"""
SELECT user_id, 'LARGE_TRANSACTION' AS rule, max(amount_usd)::DECIMAL(38, 2) AS measure
FROM transfers WHERE user_id IS NOT NULL AND amount_usd IS NOT NULL GROUP BY user_id
UNION ALL
SELECT user_id, 'RAPID_FIRE', max(n_withdrawals) FROM ({DAILY_WITHDRAWAL_COUNTS}) GROUP BY user_id
UNION ALL
SELECT user_id, 'HIGH_VELOCITY', max(outflow_usd) FROM ({ROLLING_OUTFLOW}) GROUP BY user_id
"""

NEAR_MISS_USERS = f"""
SELECT * FROM ({VOLUME_PEAKS})
WHERE rule = 'LARGE_TRANSACTION' AND measure >= 80000 AND measure < 100000
   OR rule = 'RAPID_FIRE' AND measure = 5
   OR rule = 'HIGH_VELOCITY' AND measure >= 800000 AND measure < 1000000
UNION ALL
SELECT user_id, 'SHARED_ADDRESS', 4 FROM ({ADDRESS_PAYERS}) GROUP BY user_id HAVING max(n_users) = 4
"""

THRESHOLD_CALIBRATION = f"""
SELECT rule, target_percent, n_users, min(measure) AS suggested_limit, max(n_above) AS users_above
FROM (SELECT *, count(*) OVER (PARTITION BY rule) AS n_users,
             rank() OVER (PARTITION BY rule ORDER BY measure DESC) - 1 AS n_above
      FROM ({VOLUME_PEAKS})),
     (SELECT unnest([1, 2, 5, 10]) AS target_percent)
WHERE 100 * n_above <= target_percent * n_users GROUP BY ALL
"""

UNFLAGGED_REVIEW_SAMPLE = f"""
SELECT *, count(*) OVER (PARTITION BY segment) AS stratum_size,
       row_number() OVER (PARTITION BY segment ORDER BY sha256('review:' || user_id)) AS draw_no
FROM (SELECT user_id, coalesce(segment, 'unknown') AS segment
      FROM (SELECT user_id FROM transfers WHERE user_id IS NOT NULL
            EXCEPT SELECT user_id FROM ({ALL_FLAGS}))
      LEFT JOIN accounts USING (user_id))
QUALIFY draw_no <= ceil(stratum_size / 50)
"""

RULE_OVERLAP = f"""
WITH users AS (
    SELECT rule, coalesce(list(DISTINCT user_id) FILTER (user_id IS NOT NULL), []) AS ids
    FROM ({_RULES}) LEFT JOIN ({ALL_FLAGS}) USING (rule) GROUP BY rule)
SELECT a.rule AS rule_a, b.rule AS rule_b, len(a.ids) AS users_a, len(b.ids) AS users_b,
       len(list_intersect(a.ids, b.ids)) AS users_both,
       users_both / nullif(users_a + users_b - users_both, 0) AS jaccard
FROM users a JOIN users b ON a.rule < b.rule
"""

VERDICTS = """
SELECT user_id, bool_or(suspicious) AS confirmed FROM case_reviews
WHERE suspicious IS NOT NULL GROUP BY user_id
"""

RULE_BACKTEST = f"""
SELECT rule, count(user_id) AS n_users, count(confirmed) AS n_reviewed,
       count(*) FILTER (confirmed) AS n_confirmed,
       count(*) FILTER (confirmed AND n_rules = 1) AS n_only_rule,
       n_confirmed / nullif(n_reviewed, 0) AS hit_rate,
       n_confirmed / nullif((SELECT count(*) FROM ({VERDICTS}) WHERE confirmed), 0) AS recall
FROM ({_RULES})
LEFT JOIN (SELECT user_id, rule, count(*) OVER (PARTITION BY user_id) AS n_rules
           FROM ({ALL_FLAGS}) GROUP BY user_id, rule) USING (rule)
LEFT JOIN ({VERDICTS}) USING (user_id)
GROUP BY rule
"""

SCORE_CUTOFF_CURVE = f"""
WITH users AS MATERIALIZED (
    SELECT coalesce(risk_score, 0) AS score, confirmed
    FROM (SELECT DISTINCT user_id FROM transfers WHERE user_id IS NOT NULL)
    LEFT JOIN ({RISK_SCORES}) USING (user_id) LEFT JOIN ({VERDICTS}) USING (user_id))
SELECT cutoff, count(*) AS n_users, count(confirmed) AS n_reviewed,
       count(*) FILTER (confirmed) AS n_confirmed, n_confirmed / nullif(n_reviewed, 0) AS hit_rate,
       n_confirmed / nullif((SELECT count(*) FROM users WHERE confirmed), 0) AS recall
FROM (SELECT DISTINCT score AS cutoff FROM users) JOIN users ON score >= cutoff GROUP BY cutoff
"""

AMOUNT_DRIFT = """
WITH shares AS (
    SELECT asset, date_trunc('week', ts)::DATE AS week_start, low, count(*) AS n,
           (count(*) FILTER (amount_usd >= low AND amount_usd < high) + 0.5) / (n + 3) AS share
    FROM transfers,
         (VALUES (-1e17, 100), (100, 1000), (1000, 10000), (10000, 90000), (90000, 100000),
                 (100000, 1e17)) bins(low, high)
    WHERE asset IS NOT NULL AND amount_usd IS NOT NULL AND ts IS NOT NULL
    GROUP BY asset, week_start, low)
SELECT p.asset, p.week_start, p.n AS n_transfers, q.n AS n_previous,
       sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares p JOIN shares q
  ON p.asset = q.asset AND p.low = q.low AND p.week_start = q.week_start + 7
GROUP BY ALL
"""

SERVICE_ADJUSTED_SCORES = f"""
SELECT user_id, risk_score, risk_score - 8 * count(to_address) AS adjusted_score,
       count(to_address) AS n_services
FROM ({RISK_SCORES})
LEFT JOIN (SELECT * FROM ({ADDRESS_PAYERS}) WHERE n_users >= 25) USING (user_id)
GROUP BY user_id, risk_score
"""

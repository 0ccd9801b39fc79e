"""Reference DuckDB SQL for the rules, which the tests compare with the Spark jobs.

The queries favour readability over performance: windows are interval joins, and money is formatted
with integer arithmetic. They share no code with the jobs.
"""

DEFAULT_LIMITS = """
SELECT 100000::DECIMAL(18, 2) AS large_amount,
       90000::DECIMAL(18, 2) AS band_low, 100000::DECIMAL(18, 2) AS band_high, 2 AS band_min_count,
       5 AS daily_withdrawal_limit,
       1000000::DECIMAL(18, 2) AS velocity_amount, 24 AS velocity_hours,
       5 AS shared_min_users,
       24 AS forward_hours, 50000::DECIMAL(18, 2) AS forward_min_deposit,
       0.8::DOUBLE AS forward_ratio_low, 1.5::DOUBLE AS forward_ratio_high
"""

VALID_THRESHOLD_SETS = """
SELECT * FROM threshold_sets
WHERE COLUMNS(* EXCLUDE (set_name)) > 0
  AND isfinite(forward_ratio_low) AND isfinite(forward_ratio_high)
"""

RULE_ORDER = """['LARGE_TRANSACTION', 'STRUCTURING', 'RAPID_FIRE', 'HIGH_VELOCITY',
                 'SHARED_ADDRESS', 'PASS_THROUGH']"""

POINTS = """CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 4
            WHEN 'CRITICAL' THEN 8 ELSE 0 END"""


def _format_usd_sql(amount: str) -> str:
    cents = f"(abs({amount})::DECIMAL(34, 2) * 100)::HUGEINT"
    dollars = f"(({cents} + 49 + ({cents} // 100) % 2) // 100)::BIGINT"
    return f"(IF({amount} < 0, '$-', '$') || format('{{:,}}', {dollars}))"


def build_alerts_with_limits_sql(source_sql: str) -> str:
    """Build the alerts query over ``source_sql``: transactions with limits and a ``scope``."""
    return f"""
WITH tx AS MATERIALIZED (SELECT * FROM ({source_sql}) WHERE user_id IS NOT NULL),
sent AS (SELECT * FROM tx WHERE direction = 'withdrawal' AND ts IS NOT NULL),
days AS (
    SELECT scope, user_id, daily_withdrawal_limit, ts::DATE AS day, count(*) AS n
    FROM sent GROUP BY ALL),
outflows AS (
    SELECT a.scope, a.user_id, a.ts, coalesce(sum(b.amount_usd), 0) AS outflow
    FROM (SELECT DISTINCT scope, user_id, ts, velocity_hours FROM sent) a
    JOIN sent b ON a.scope = b.scope AND a.user_id = b.user_id
               AND b.ts > a.ts - to_hours(a.velocity_hours) AND b.ts <= a.ts
    GROUP BY ALL),
peaks AS (SELECT scope, user_id, max(outflow) AS peak FROM outflows GROUP BY ALL),
payers AS (
    SELECT *, count(*) OVER (PARTITION BY scope, to_address) AS n
    FROM (SELECT DISTINCT scope, user_id, to_address, shared_min_users FROM tx
          WHERE direction = 'withdrawal' AND to_address IS NOT NULL)),
deposits AS (
    SELECT d.scope, d.user_id, d.tx_id, d.ts, d.amount_usd, d.forward_hours,
           d.forward_ratio_low, d.forward_ratio_high, coalesce(sum(w.amount_usd), 0) AS sent_usd
    FROM (SELECT DISTINCT * FROM tx
          WHERE direction = 'deposit' AND amount_usd >= forward_min_deposit) d
    JOIN sent w ON d.scope = w.scope AND d.user_id = w.user_id
               AND w.ts > d.ts AND w.ts <= d.ts + to_hours(d.forward_hours)
    GROUP BY ALL),
ratios AS (
    SELECT *, sent_usd::DOUBLE / amount_usd::DOUBLE AS ratio, ratio * 100 AS exact,
           IF(exact - floor(exact) = 0.5, 2 * round(exact / 2), round(exact))::BIGINT AS pct
    FROM deposits)

SELECT scope, user_id, 'LARGE_TRANSACTION' AS rule, 'MEDIUM' AS severity,
       count(*) || ' transaction(s) >= ' || {_format_usd_sql("large_amount")} AS detail,
       'max ' || {_format_usd_sql("max(amount_usd)")} || ', total ' || {_format_usd_sql("sum(amount_usd)")} AS evidence
FROM tx WHERE amount_usd >= large_amount GROUP BY scope, user_id, large_amount
UNION ALL
SELECT scope, user_id, 'STRUCTURING', 'HIGH',
       count(*) || ' transactions in the ' || {_format_usd_sql("band_low")} || '-' || {_format_usd_sql("band_high")}
           || ' band (just below threshold)',
       'amounts: ' || array_to_string(
           list({_format_usd_sql("amount_usd")} ORDER BY ts NULLS LAST, tx_id)[1:5], ', ')
FROM tx WHERE amount_usd >= band_low AND amount_usd < band_high
GROUP BY scope, user_id, band_low, band_high, band_min_count HAVING count(*) >= band_min_count
UNION ALL
SELECT scope, user_id, 'RAPID_FIRE', 'HIGH',
       'up to ' || n || ' withdrawals in a single day (> ' || daily_withdrawal_limit || ')',
       'busiest day: ' || day
FROM days WHERE n > daily_withdrawal_limit
QUALIFY row_number() OVER (PARTITION BY scope, user_id ORDER BY n DESC, day) = 1
UNION ALL
SELECT scope, user_id, 'HIGH_VELOCITY', 'HIGH',
       velocity_hours || 'h outflow reached ' || {_format_usd_sql("peak")}
           || ' (>= ' || {_format_usd_sql("velocity_amount")} || ')',
       'total period outflow ' || {_format_usd_sql("sum(amount_usd)")}
FROM sent JOIN peaks USING (scope, user_id) WHERE peak >= velocity_amount
GROUP BY scope, user_id, peak, velocity_hours, velocity_amount
UNION ALL
SELECT scope, user_id, 'SHARED_ADDRESS', 'CRITICAL',
       'withdrew to address used by ' || n || ' distinct users (possible mixer/P2P exchanger)',
       'address ' || left(to_address, 10) || '… shared by ' || n || ' users'
FROM payers WHERE n >= shared_min_users
UNION ALL
SELECT scope, user_id, 'PASS_THROUGH', 'HIGH',
       {_format_usd_sql("amount_usd")} || ' deposit forwarded out within ' || forward_hours || 'h ('
           || {_format_usd_sql("sent_usd")} || ', ' || pct || '%)',
       'deposit at ' || strftime(ts, '%Y-%m-%d %H:%M') || ' -> ' || pct
           || '% sent on (possible layering)'
FROM ratios WHERE ratio BETWEEN forward_ratio_low AND forward_ratio_high
QUALIFY row_number() OVER (PARTITION BY scope, user_id ORDER BY abs(ratio - 1), ts, tx_id) = 1
"""


def build_scoped_alerts_sql(source_sql: str) -> str:
    """Build the alerts query with the default limits, screening each ``scope`` independently."""
    return build_alerts_with_limits_sql(
        f"SELECT * FROM ({source_sql}), ({DEFAULT_LIMITS})"
    )


def build_alerts_sql(source_sql: str) -> str:
    """Build the alerts query over ``source_sql`` with the default limits."""
    return f"SELECT * EXCLUDE (scope) FROM ({build_scoped_alerts_sql(f'SELECT *, 0 AS scope FROM ({source_sql})')})"


def _build_rule_alerts_sql(rule_code: str) -> str:
    return f"SELECT * FROM ({ALL_FLAGS}) WHERE rule = '{rule_code}'"


ALL_FLAGS = build_alerts_sql("SELECT * FROM transfers")
LARGE_TRANSACTIONS = _build_rule_alerts_sql("LARGE_TRANSACTION")
STRUCTURING = _build_rule_alerts_sql("STRUCTURING")
RAPID_FIRE = _build_rule_alerts_sql("RAPID_FIRE")
HIGH_VELOCITY = _build_rule_alerts_sql("HIGH_VELOCITY")
SHARED_ADDRESSES = _build_rule_alerts_sql("SHARED_ADDRESS")
PASS_THROUGH = _build_rule_alerts_sql("PASS_THROUGH")

RISK_SCORES = f"""
SELECT user_id, sum({POINTS})::BIGINT AS risk_score, count(*) AS n_flags,
       last(rule ORDER BY {POINTS}, list_position({RULE_ORDER}, rule)) AS top_rule
FROM ({ALL_FLAGS}) GROUP BY user_id
"""

SCORE_FLAG_TABLE = f"""
SELECT user_id, sum({POINTS})::BIGINT AS risk_score, count(*) AS n_flags,
       last(rule_code ORDER BY {POINTS}, rule_code) AS top_rule
FROM outside_flags WHERE user_id IS NOT NULL GROUP BY user_id
"""

TIMED_WITHDRAWALS = """
SELECT * FROM transfers WHERE direction = 'withdrawal' AND user_id IS NOT NULL AND ts IS NOT NULL
"""

PAYMENTS = """
SELECT * FROM transfers
WHERE direction = 'withdrawal' AND user_id IS NOT NULL AND to_address IS NOT NULL
"""

ADDRESS_PAYERS = f"""
SELECT *, count(*) OVER (PARTITION BY to_address) AS n_users
FROM (SELECT DISTINCT to_address, user_id FROM ({PAYMENTS}))
"""

CUSTOM_RULE_SCREENING = f"""
WITH hits AS (
    SELECT user_id, count(DISTINCT to_address) AS n
    FROM ({TIMED_WITHDRAWALS}) JOIN watched_addresses ON to_address = address
    WHERE coalesce(listed_at <= ts, true) AND coalesce(ts < delisted_at, true)
    GROUP BY user_id)
SELECT user_id, coalesce(risk_score, 0) + 8 * coalesce(n, 0) AS risk_score,
       coalesce(n_flags, 0) + coalesce(n, 0) AS n_flags,
       IF(n > 0, 'WATCHED_ADDRESS', top_rule) AS top_rule, coalesce(n, 0) AS n_watched
FROM ({RISK_SCORES}) FULL JOIN hits USING (user_id)
"""

_ASSIGNED_LIMITS = f"""
SELECT user_id, s.* FROM accounts JOIN ({VALID_THRESHOLD_SETS}) s USING (set_name)
UNION ALL BY NAME
SELECT * FROM (
    SELECT user_id FROM transfers
    EXCEPT SELECT user_id FROM accounts JOIN ({VALID_THRESHOLD_SETS}) USING (set_name)
), ({DEFAULT_LIMITS})
"""
_TRANSFERS_WITH_ACCOUNT_LIMITS = f"""
SELECT *, 0 AS scope FROM transfers JOIN ({_ASSIGNED_LIMITS}) USING (user_id)
"""
ACCOUNT_THRESHOLD_SCREENING = f"""
SELECT user_id, rule, severity, detail, evidence, set_name
FROM ({build_alerts_with_limits_sql(_TRANSFERS_WITH_ACCOUNT_LIMITS)}) JOIN ({_ASSIGNED_LIMITS}) USING (user_id)
"""

DAILY_WITHDRAWAL_COUNTS = f"""
SELECT user_id, ts::DATE AS day, count(*) AS n_withdrawals FROM ({TIMED_WITHDRAWALS}) GROUP BY ALL
"""

ROLLING_OUTFLOW = f"""
WITH sent AS ({TIMED_WITHDRAWALS})
SELECT tx_id, user_id, ts, amount_usd,
       (SELECT coalesce(sum(b.amount_usd), 0) FROM sent b
        WHERE b.user_id = a.user_id AND b.ts > a.ts - INTERVAL 24 HOURS AND b.ts <= a.ts
       )::DECIMAL(38, 2) AS outflow_usd
FROM sent a
"""

ADDRESS_FAN_IN = f"""
SELECT to_address, count(DISTINCT user_id) AS n_users FROM ({PAYMENTS}) GROUP BY to_address
"""

DEPOSIT_FORWARDING = f"""
SELECT *, sent_usd::DOUBLE / amount_usd::DOUBLE AS ratio
FROM (
    SELECT tx_id, user_id, ts, amount_usd,
           (SELECT coalesce(sum(w.amount_usd), 0) FROM ({TIMED_WITHDRAWALS}) w
            WHERE w.user_id = d.user_id AND w.ts > d.ts AND w.ts <= d.ts + INTERVAL 24 HOURS
           )::DECIMAL(38, 2) AS sent_usd
    FROM transfers d
    WHERE direction = 'deposit' AND amount_usd >= 50000 AND user_id IS NOT NULL AND ts IS NOT NULL)
"""

_HOPS_AS_TRANSFERS = """
SELECT hop_id AS tx_id, amount_usd, ts, NULL::VARCHAR AS to_address,
       unnest([payer, payee]) AS user_id, unnest(['withdrawal', 'deposit']) AS direction
FROM (SELECT DISTINCT hop_id, from_address AS payer, to_address AS payee, amount_usd, ts
      FROM chain_hops WHERE from_address != to_address)
"""
CHAIN_ADDRESS_SCREENING = f"""
SELECT * RENAME (user_id AS address) FROM ({build_alerts_sql(_HOPS_AS_TRANSFERS)})
"""
